"""Column expressions: text cleaning, lookups, number cells and dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedprep.functions import dates, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "raw, label",
    [
        ("4-NOT SPECIFIED", "4-Not Specified"),
        ("W.P. KUALA LUMPUR", "W.P. Kuala Lumpur"),
        ("o'neil e-mail", "O'Neil E-Mail"),
        (" 2gbps a/b ", "2Gbps A/B"),
        ("\tONLINE", "Online"),
        ("Online ", "Online"),
        ("", ""),
        (None, None),
    ],
)
def test_title_strip(spark, raw, label):
    assert one(spark, text.title_strip, raw) == label


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("KL, Johor", "Kuala Lumpur, Johor"),
        ("KLCC", "Kuala LumpurCC"),
        ("KL and Selangor", "Kuala Lumpur and Selangor"),
        ("Kuala Lumpur and Selangor", "Kuala Lumpur, Selangor"),
        ("-", "-"),
        (None, None),
    ],
)
def test_normalize_geography(spark, raw, cleaned):
    assert one(spark, text.normalize_geography, raw) == cleaned


def test_clean_campaign(spark):
    assert one(spark, text.clean_campaign, "*Spring_Sale'24") == "Spring Sale24"


@pytest.mark.parametrize("raw, n", [("-", 0), ("", 0), (None, 0), ("12.9", 12), ("-5", -5), ("12.0", 12), (" 7 ", 7), ("1e3", 1000)])
def test_count_or_zero(spark, raw, n):
    assert one(spark, text.count_or_zero, raw) == n


@pytest.mark.parametrize("junk", ["1,200", "n/a", "  "])
def test_count_or_zero_rejects_junk(spark, junk):
    with pytest.raises(PySparkException):
        one(spark, text.count_or_zero, junk)


@pytest.mark.parametrize("months, label", [(24.0, "24 Months"), (12.0, "12 Months"), (0.0, "Contractless"), (36.0, "Others"), (None, "Others")])
def test_contract_label(spark, months, label):
    assert one(spark, text.contract_label, months, "v double") == label


@pytest.mark.parametrize(
    "unit, category, product",
    [
        ("Consumer", "Fibre to the Home", "All Home Fibre Speeds"),
        ("Retail", "Fibre to the Home", "All Home Fibre Speeds"),
        ("Retail (SME)", "Fibre to the Office", "All Business Fibre Speeds"),
        ("Enterprise", "Enterprise, Wholesale, or Public Sector", "Enterprise-grade products"),
        ("Other", "Enterprise, Wholesale, or Public Sector", "Enterprise-grade products"),
        ("Consumer ", "Enterprise, Wholesale, or Public Sector", "Enterprise-grade products"),
        ("SME", "Enterprise, Wholesale, or Public Sector", "Enterprise-grade products"),
        (None, "Enterprise, Wholesale, or Public Sector", "Enterprise-grade products"),
    ],
)
def test_business_unit_lookups(spark, unit, category, product):
    assert one(spark, text.unit_to_category, unit) == category
    assert one(spark, lambda c: text.category_to_product(text.unit_to_category(c)), unit) == product


@pytest.mark.parametrize(
    "day, sunday",
    [
        (dt.date(2021, 12, 27), dt.date(2022, 1, 2)),
        (dt.date(2022, 1, 2), dt.date(2022, 1, 2)),
        (dt.date(2022, 1, 3), dt.date(2022, 1, 9)),
        (dt.date(1969, 12, 31), dt.date(1970, 1, 4)),
    ],
)
def test_week_ending(spark, day, sunday):
    assert one(spark, dates.week_ending, day, "v date") == sunday
    assert dates.week_ending_of(day) == sunday
    ms = dates.epoch_ms_of(dt.datetime(day.year, day.month, day.day, 23, 59, 59))
    assert one(spark, dates.week_ending_from_epoch_ms, ms, "v long") == sunday


def test_epoch_ms_decoding_ignores_session_time_zone(spark):
    ms = dates.epoch_ms_of(dt.datetime(2022, 1, 2, 23, 30))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kuala_Lumpur", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, dates.from_epoch_ms, ms, "v long") == dt.datetime(2022, 1, 2, 23, 30)
            assert one(spark, dates.from_epoch_ms, 0, "v long") == dt.datetime(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_start_bound_matches_label_filter():
    for start in [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3)]:
        monday_ms = dates.week_start_ms(start)
        monday = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=monday_ms)
        assert monday.weekday() == 0
        assert dates.week_ending_of(monday.date()) >= start
        assert dates.week_ending_of(monday.date() - dt.timedelta(days=1)) < start


@pytest.mark.parametrize(
    "raw, parsed",
    [("2024-01-24 00:00:00", dt.datetime(2024, 1, 24)), ("2024-01-12", dt.datetime(2024, 1, 12)), ("", None), (None, None)],
)
def test_parse_iso_timestamp(spark, raw, parsed):
    assert one(spark, dates.parse_iso_timestamp, raw) == parsed


def test_parse_iso_timestamp_rejects_junk(spark):
    with pytest.raises(PySparkException):
        one(spark, dates.parse_iso_timestamp, "24/01/2024")


def test_parse_dmy_and_decimal(spark):
    assert one(spark, dates.parse_dmy_date, "2/1/2022") == dt.date(2022, 1, 2)
    assert one(spark, dates.parse_dmy_date, "31/12/2023") == dt.date(2023, 12, 31)
    assert str(one(spark, dates.parse_decimal, "99")) == "99.00"
    assert one(spark, dates.parse_decimal, "") is None
    with pytest.raises(PySparkException):
        one(spark, dates.parse_decimal, "ninety")
