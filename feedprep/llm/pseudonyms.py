"""Format-preserving pseudonyms for personal data in texts.

Card, account and phone numbers, network addresses, social security numbers,
dates, mail addresses, passwords and access tokens are replaced by others of the
same format. A keyed Feistel network permutes the values of each format: equal
values get equal pseudonyms in every document, different values stay
different, and nothing can be reversed without the key.

Numbers are validated first, so that other numbers stay as they are: a card
or account number must pass its checksum (and its pseudonym passes it again),
each part of an address must fit a byte, and a date must exist. A slashed date
is read day first, or month first where that fails. Ten digits in a row only
count as a phone number if area and exchange codes may begin like that.

All of it is DataFrame functions; only texts with a digit, an ``@`` or
the name of a secret are searched.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.sources.tables import read_table

log = logging.getLogger("feedprep")

#: Session setting that holds the secret key.
KEY_SETTING = "spark.feedprep.pseudonymKey"
ROUNDS = 8

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
TOKEN = r"(?<=(?:token|secret|password|api_key|apikey|TOKEN|SECRET|PASSWORD|API_KEY|APIKEY) ?[=:] ?[\"'])[^\s\"'<>]{8,128}(?=[\"'])"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
GROUP = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = rf"(?<![\w:])(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}:){{2,6}}(?::{GROUP}){{1,5}})(?![\w:])"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?!-?\d)"
DAY_DATE = r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?!/?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
PHONE = r"(?:(?<![\d+])\+\d{1,3}[ .-]?|(?<![\d.+-]))(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ABROAD = r"(?<![\d+])\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\d)"
PLAIN_PHONE = r"(?<![\d.,+/-])[2-9]\d{2}[2-9]\d{6}(?![.,/-]?\d)"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: First fitting pattern wins.
PERSONAL = "|".join([TOKEN, MAIL, ADDRESS, LONG_ADDRESS, ISO_DATE, DAY_DATE, SOCIAL, PHONE, ABROAD, PLAIN_PHONE, ACCOUNT, CARD])

#: Dates from 1900 to 2099 are 73,049 days: a grid of 17 by 4,297.
FIRST_DAY, DAY_GRID = "1900-01-01", (17, 4297)
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
HEX = "0123456789abcdef"
ANY_CASE = LETTERS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What a text must hold to be searched.
HINTS = "[0-9@]|token|secret|password|api_?key|TOKEN|SECRET|PASSWORD|API_?KEY"


def keyed(key: str, kind: str, turn: Column, value: Column) -> Column:
    """A keyed digest of one half in one round, as 64 hex digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string"), F.lit(key)), 256)


def permute(a: Column, b: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Feistel permutation of the pairs below ``sizes``; a struct of both."""
    a_size, b_size = (s.cast("long") for s in sizes)

    def turn(state: Column, i: Column) -> Column:
        def moved(value: Column, by: Column, size: Column) -> Column:
            digest = F.substring(keyed(key, kind, i, by), 1, 15)
            return (value + F.conv(digest, 16, 10).cast("long") % size) % size

        even = i % 2 == 0
        return F.struct(
            F.when(even, moved(state["a"], state["b"], a_size)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(moved(state["b"], state["a"], b_size)).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A number of as many digits, leading zeros included."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = (F.pow(F.lit(10.0), half), F.pow(F.lit(10.0), n - half))
    found = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), sizes, key, kind)
    return F.concat(F.lpad(found["a"].cast("string"), half, F.lit("0")), F.lpad(found["b"].cast("string"), n - half, F.lit("0")))


def permute_letters(text: Column, alphabet: str, key: str, kind: str) -> Column:
    """A text of as many characters; those outside ``alphabet`` stay."""
    half = F.floor(F.length(text) / 2).cast("int")

    def moved(value: Column, digest: Column) -> Column:
        def one(char: Column, i: Column) -> Column:
            step = F.conv(F.substring(digest, i % 60 + 1, F.lit(4)), 16, 10).cast("int")
            at = F.position(char, F.lit(alphabet))
            moved_to = (at - 1 + step) % len(alphabet) + 1
            return F.when((at > 0) & (char != ""), F.substring(F.lit(alphabet), moved_to, F.lit(1))).otherwise(char)

        return F.array_join(F.transform(F.split(value, ""), one), "")

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, moved(state["a"], keyed(key, kind, i, state["b"]))).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(moved(state["b"], keyed(key, kind, i, state["a"]))).alias("b"),
        )

    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    found = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)
    return F.concat(found["a"], found["b"])


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def one(char: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), r"\D", ""))
        return F.when(char.rlike(r"\A\d\z"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(shape, ""), one), "")


def check_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits where every second one, from the right, counts
    double; ``doubled`` is 1 if that starts with the second, 0 with the last."""
    from_right = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == doubled, c.cast("int") * 2).otherwise(c.cast("int")))
    return F.aggregate(from_right, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def remainder_97(text: Column) -> Column:
    """Remainder of an account number's digits by 97, A standing for 10 to Z for 35."""
    digits = F.transform(F.split(text, ""), lambda c: F.when(c.rlike("[A-Z]"), (F.ascii(c) - 55).cast("string")).otherwise(c))
    return F.aggregate(F.split(F.array_join(digits, ""), ""), F.lit(0), lambda total, d: (total * 10 + d.cast("int")) % 97)


def account(value: Column, key: str) -> Column:
    """Another account of the same country and form, with its own check digits."""
    country, body = F.substring(value, 1, 2), F.substring(value, 5, 64)
    packed = F.replace(body, F.lit(" "), F.lit(""))
    moved = refill(body, permute_digits(F.regexp_replace(body, r"\D", ""), key, "account"))
    check = 98 - remainder_97(F.concat(F.replace(moved, F.lit(" "), F.lit("")), country, F.lit("00")))
    found = F.concat(country, F.lpad(check.cast("string"), 2, F.lit("0")), moved)
    valid = remainder_97(F.concat(packed, F.substring(value, 1, 4))) == 1
    return F.when(valid & body.rlike(r"\d\D*\d"), found).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; a number that turns out
    invalid is returned as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    # Up to ten digits after the country code are permuted.
    country = F.greatest(F.length(digits) - 10, F.when(F.startswith(value, F.lit("+")), 1).otherwise(0))
    phone = F.concat(F.substring(digits, F.lit(1), country), permute_digits(F.substring(digits, country + 1, F.lit(10)), key, "phone"))
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.concat(body, ((10 - check_sum(body, 0) % 10) % 10).cast("string"))

    byte = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    net = permute(byte[0] * 256 + byte[1], byte[2] * 256 + byte[3], (F.lit(65536), F.lit(65536)), key, "address")
    address = F.concat_ws(".", *[x.cast("string") for h in ("a", "b") for x in (F.floor(net[h] / 256), net[h] % 256)])

    def date(pattern: str) -> Column:
        day = F.datediff(F.try_to_date(value, pattern), F.lit(FIRST_DAY).cast("date"))
        grid = permute(F.floor(day / DAY_GRID[1]), day % DAY_GRID[1], tuple(F.lit(n) for n in DAY_GRID), key, "date")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (grid["a"] * DAY_GRID[1] + grid["b"]).cast("int"))
        return F.when(day.between(0, DAY_GRID[0] * DAY_GRID[1] - 1), F.date_format(moved, pattern))

    local = permute_letters(F.lower(F.substring_index(value, "@", 1)), LETTERS, key, "mail")

    def whole(pattern: str) -> Column:
        return value.rlike(rf"\A(?:{pattern})\z")

    return (
        F.when(whole(r"[^@]+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"), F.concat(local, F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), F.when(F.array_max(byte) < 256, address).otherwise(value))
        .when(whole(r"\d{4}-\d{2}-\d{2}"), F.coalesce(date("yyyy-MM-dd"), value))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), F.coalesce(date("dd/MM/yyyy"), date("MM/dd/yyyy"), value))
        .when(whole(r"\d{1,2}/\d{1,2}/\d{4}"), F.coalesce(date("d/M/yyyy"), date("M/d/yyyy"), value))
        .when(whole(r"\d{3}-\d{2}-\d{4}"), refill(value, permute_digits(digits, key, "social")))
        .when(whole(r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"), refill(value, phone))
        .when(whole(r"\+\d(?:[ .()/-]{0,2}\d){7,14}|\d{10}"), refill(value, phone))
        .when(whole(r"[A-Z]{2}\d{2}[A-Z0-9 ]{8,42}"), account(value, key))
        .when(whole(r"\d(?:[ -]?\d){12,18}"), F.when(check_sum(digits, 1) % 10 == 0, refill(value, card)).otherwise(value))
        .when(whole("[0-9A-Fa-f:]+"), permute_letters(F.lower(value), HEX, key, "token"))
        .otherwise(permute_letters(value, ANY_CASE, key, "token"))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced."""
    between = F.split(text, PERSONAL, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(between, values, lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    return F.when(text.rlike(HINTS), joined).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the session. Without one a public default applies, with a
    warning: it links values but doesn't protect them."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        log.warning("%s isn't set: anyone can reverse these pseudonyms", KEY_SETTING)
    return key or "feedprep"


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced; all other columns
    and texts without such values stay as they are. Null stays null."""
    return docs.withColumn("text", pseudonymised(F.col("text").cast("string"), key))


def pseudonymise_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's id and text, personal values replaced."""
    return pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"), pseudonym_key(spark))
