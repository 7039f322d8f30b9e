"""Text cleaning and lookup expressions used by the feeds.

All are native ``Column`` expressions, so they run inside whole-stage code
generation on the executors (title case uses a higher-order function, which
Spark interprets, and is meant for grouped labels rather than raw rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as Python's str.strip() sees it: Unicode spaces plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def squeeze_whitespace(c: Column | str) -> Column:
    """Cast to text, strip, and collapse every white-space run to one space."""
    return F.trim(F.regexp_replace(_col(c).cast("string"), r"(?U)\s+", " "))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter,
    lower-case all other letters (Unicode letters)."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(titled, "")


def title_strip(c: Column | str) -> Column:
    """Title case, then strip surrounding white space: ``4-NOT SPECIFIED``
    gives ``4-Not Specified``."""
    return strip_ws(title_case(c))


# Ordered literal replacements turning agency state labels into the
# geography names the model uses.
GEOGRAPHY_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("Kuala Lumpur and Selangor", "Kuala Lumpur, Selangor"),
    ("KL", "Kuala Lumpur"),
)


def normalize_geography(
    c: Column | str, replacements: Sequence[tuple[str, str]] = GEOGRAPHY_REPLACEMENTS
) -> Column:
    """Apply case-sensitive substring replacements in order (also inside
    words, so ``KLCC`` becomes ``Kuala LumpurCC``)."""
    out = _col(c)
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def clean_campaign(c: Column | str) -> Column:
    """Delete ``'`` and ``*`` and turn ``_`` into a space."""
    return F.translate(_col(c), "_'*", " ")


# A number cell: optional white space and sign, digits with an optional
# decimal point and fraction (or a point then digits), optional exponent.
NUMBER_TEXT_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_blank_marker(c: Column | str) -> Column:
    """Null, the empty string or exactly ``-``: a cell meaning zero."""
    t = _col(c)
    return t.isNull() | (t == "") | (t == "-")


def is_number_text(c: Column | str) -> Column:
    return _col(c).rlike(NUMBER_TEXT_RE)


def count_or_zero(c: Column | str, what: str = "count") -> Column:
    """Count cell -> ``BIGINT``: blank markers give 0, numbers are truncated
    toward zero (``12.9`` gives 12), anything else raises."""
    t = _col(c)
    number = F.regexp_replace(t, r"^\s+|\s+$", "").cast("double").cast("long")
    return (
        F.when(is_blank_marker(t), F.lit(0).cast("long"))
        .when(is_number_text(t), number)
        .otherwise(F.raise_error(F.concat(F.lit(f"{what}: not a number: "), t)).cast("long"))
    )


def try_count_or_zero(c: Column | str) -> Column:
    """Like :func:`count_or_zero` but null where the cell is junk."""
    t = _col(c)
    number = F.regexp_replace(t, r"^\s+|\s+$", "").cast("double").cast("long")
    return F.when(is_blank_marker(t), F.lit(0).cast("long")).when(is_number_text(t), number)


# Business units mapped to the home-fibre category, compared exactly.
HOME_UNITS = ("Consumer", "Retail", "Retail (Consumer)", "Consumer & Retail")
OFFICE_UNIT = "Retail (SME)"
HOME_CATEGORY = "Fibre to the Home"
OFFICE_CATEGORY = "Fibre to the Office"
OTHER_CATEGORY = "Enterprise, Wholesale, or Public Sector"
HOME_PRODUCT = "All Home Fibre Speeds"
OFFICE_PRODUCT = "All Business Fibre Speeds"
OTHER_PRODUCT = "Enterprise-grade products"


def unit_to_category(c: Column | str) -> Column:
    """Business unit -> event category; exact match, anything else (null
    included) falls to the enterprise category."""
    t = _col(c)
    return (
        F.when(t.isin(*HOME_UNITS), F.lit(HOME_CATEGORY))
        .when(t == OFFICE_UNIT, F.lit(OFFICE_CATEGORY))
        .otherwise(F.lit(OTHER_CATEGORY))
    )


def category_to_product(c: Column | str) -> Column:
    """Event category -> product line."""
    t = _col(c)
    return (
        F.when(t == HOME_CATEGORY, F.lit(HOME_PRODUCT))
        .when(t == OFFICE_CATEGORY, F.lit(OFFICE_PRODUCT))
        .otherwise(F.lit(OTHER_PRODUCT))
    )


def contract_label(c: Column | str) -> Column:
    """Contract months -> label, compared as numbers (so ``24.0`` is 24)."""
    months = _col(c).try_cast("double")
    return (
        F.when(months == 24, F.lit("24 Months"))
        .when(months == 12, F.lit("12 Months"))
        .when(months == 0, F.lit("Contractless"))
        .otherwise(F.lit("Others"))
    )
