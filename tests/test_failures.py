"""Feeds refuse bad input instead of producing wrong rows: missing
columns, junk numbers on kept rows, unparseable dates and values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from feedprep import schemas
from feedprep.errors import MissingColumnsError
from feedprep.plans import earned_media, paid_media, pricing


def plan_rows(spark, reach_values):
    """Made-up agency plan rows for the test: (date, reach) pairs."""
    rows = []
    for i, (day, reach) in enumerate(reach_values):
        rows.append((i, 2024, "Jan", day, "KL", "-", "FTTH", None, "Radio", "Ad", "Pub", "C_1", "Awareness", "Fixed", 10.0, reach, "5"))
    return spark.createDataFrame(rows, schemas.PAID_MEDIA_ROWS)


def test_paid_media_junk_fails_only_on_kept_rows(spark):
    ok = plan_rows(spark, [(dt.datetime(2024, 1, 8), "12.9"), (None, "1,200"), (None, "n/a")])
    got = paid_media.paid_media_feed(ok).collect()
    assert [(r.reach, r.impressions) for r in got] == [(12, 5)]
    bad = plan_rows(spark, [(dt.datetime(2024, 1, 8), "1,200")])
    with pytest.raises(PySparkException, match="reach"):
        paid_media.paid_media_feed(bad).collect()
    with pytest.raises(MissingColumnsError, match="geo_by_city_area_town"):
        paid_media.paid_media_feed(ok.drop("geo_by_city_area_town"))


def test_pricing_and_offers_reject_unparseable_text(spark):
    prices = spark.createDataFrame([("2/1/2022", "Time", "FTTH", "1Gbps", "199.00", "MYR"), ("", "Time", "FTTH", "1Gbps", "", "MYR")], schemas.PRICE_POINTS)
    got = pricing.pricing_feed(prices).collect()
    assert got[0].Date == dt.date(2022, 1, 2) and str(got[0].retail_price) == "199.00"
    assert got[1].Date is None and got[1].retail_price is None
    bad_date = spark.createDataFrame([("2022-01-02", "Time", "FTTH", "1Gbps", "199.00", "MYR")], schemas.PRICE_POINTS)
    with pytest.raises(PySparkException):
        pricing.pricing_feed(bad_date).collect()
    with pytest.raises(MissingColumnsError, match="currency"):
        pricing.pricing_feed(prices.drop("currency"))
    offer = ("2024-01-01", "", "Time", "FTTH", "Promo", "1Gbps", "nationwide", "online", "discount", "months", 3, "99", "MYR", "")
    typed = pricing.offers_feed(spark.createDataFrame([offer], schemas.PROMO_OFFERS)).first()
    assert typed.end_date is None and str(typed.offer_value) == "99.00"
    junk = offer[:11] + ("ninety-nine",) + offer[12:]
    with pytest.raises(PySparkException):
        pricing.offers_feed(spark.createDataFrame([junk], schemas.PROMO_OFFERS)).collect()


def test_earned_media_rejects_junk_dates_and_missing_columns(spark):
    clip = (1, "January", 1, "Print", "24/01/2024", "t", "c", "p", "m", "u", "Positive", 1.0, 2.0, None)
    wide = spark.createDataFrame([clip], schemas.COVERAGE_ROWS)
    with pytest.raises(PySparkException):
        earned_media.earned_media_long(wide).collect()
    with pytest.raises(MissingColumnsError, match="media_name"):
        earned_media.earned_media_long(wide.drop("media_name"))
    blank = spark.createDataFrame([clip[:4] + ("  ",) + clip[5:]], schemas.COVERAGE_ROWS)
    rows = earned_media.earned_media_long(blank).collect()
    assert len(rows) == 3 and all(r.date is None for r in rows)
