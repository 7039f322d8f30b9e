"""Pseudonyms: formats hold, values stay linked and distinct, the rest stays.
All personal values are made up for the tests."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from feedprep.llm.pseudonyms import permute_digits, pseudonymise


def valid_card(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def run(make_docs, *texts, key="secret"):
    rows = pseudonymise(make_docs(enumerate(texts)), key).orderBy("doc_id").collect()
    return [r.text for r in rows]


def test_formats_are_kept(make_docs):
    shapes = {
        "4111111111111111": r"\d{16}",
        "4111-1111-1111-1111": r"\d{4}-\d{4}-\d{4}-\d{4}",
        "+1 (609) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "193.122.221.182": r"\d{1,3}(\.\d{1,3}){3}",
        "2021-02-28": r"\d{4}-\d\d-\d\d",
        "31/12/1999": r"\d\d/\d\d/\d{4}",
        "078-05-1120": r"\d{3}-\d\d-\d{4}",
        "+442079460958": r"\+4\d{11}",
        "+49 30 12345678": r"\+4\d \d\d \d{8}",
        "5552234567": r"\d{10}",
        "03/25/2021": r"\d\d/\d\d/\d{4}",
        "3/5/2021": r"\d{1,2}/\d{1,2}/\d{4}",
        "2001:db8::ff00:42": r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{2}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
        "jo.43@mail4.example.com": r"[a-z0-9]{2}\.[a-z0-9]{2}@mail4\.example\.com",
    }
    got = run(make_docs, *[f"before {v}, after {v}." for v in shapes])
    for (value, shape), text in zip(shapes.items(), got, strict=True):
        found = re.fullmatch(rf"before ({shape}), after (?P<again>{shape})\.", text)
        assert found and found[1] == found["again"] != value, (value, text)
    assert valid_card(got[0][7:23]) and re.sub(r"\D", "", got[1][7:26]) == got[0][7:23]
    assert all(int(p) < 256 for p in got[3][7:].split(",")[0].split("."))
    assert 1900 <= date.fromisoformat(got[4][7:17]).year < 2100
    for text in got[-3:-1]:
        account = text[7:].split(",")[0].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert run(make_docs, *[f"before {v}, after {v}." for v in shapes], key="other") != got


def test_one_number_in_several_forms(make_docs):
    got = run(make_docs, "+1 (609) 555-7713", "+16095557713", "6095557713", "609.555.7713")
    assert len({re.sub(r"\D", "", t)[-10:] for t in got}) == 1


def test_other_texts_stay(make_docs):
    same = [
        "no values",
        None,
        "",
        "4111111111111112 fails its checksum",
        "999.1.1.1 and 1.2.3.4.5",
        "2021-02-30, 12 of 345 at 7:30 @home a@b",
        "version 2.0",
        "12345678901234567890123",
        "1700000000 seconds, 12:30:45, 00:1a:2b:3c:4d:5e, a::b and 31/31/2021",
        "DE88 3704 0044 0532 0130 00 fails its checksum",
        "the password is a secret token",
    ]
    assert run(make_docs, *same) == same


def test_secrets_long_texts_and_edges(make_docs):
    token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"
    word = run(make_docs, 'password = "Tr0ub4dor&p@ss.word"')[0]
    # Only letters and digits are replaced.
    assert re.sub("[A-Za-z0-9]", "x", word) == re.sub("[A-Za-z0-9]", "x", 'password = "Tr0ub4dor&p@ss.word"')
    assert word.startswith('password = "') and "Tr0ub4dor" not in word
    got = run(make_docs, f'token = "{token}"', "x " * 300_000 + "a@b.example", "a@b.example", "a" * 200_000 + "1" * 100_000)
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', got[0]) and token not in got[0]
    assert got[1] == "x " * 300_000 + got[2] and got[2] != "a@b.example"
    assert got[3] == "a" * 200_000 + "1" * 100_000


def test_distinct_values_stay_distinct(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    moved = numbers.select(permute_digits(F.col("n"), "k", "test").alias("m"))
    assert sorted(r.m for r in moved.collect()) == [f"{i:03}" for i in range(1000)]


def test_other_columns_stay(make_docs):
    docs = make_docs([(None, "call +1 (609) 555-7713"), (1, "x"), (1, "x")])
    got = pseudonymise(docs, "k")
    assert got.drop("text").collect() == docs.drop("text").collect()
    assert got.columns == docs.columns
