"""Strict yyyyMMdd parsing."""

import datetime as dt

import pytest

from recall_lake.functions import dates


def parse(spark, values, strict=False):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(dates.parse_yyyymmdd("t", strict=strict)).collect()]


def test_valid_and_invalid_texts(spark):
    got = parse(spark, ["20260923", "02121207", "00010101", "99991231", None, "", "N/A", "20150230",
                        "2016-05-04", "2026923", " 20260923", "20260923 ", "00001231", "2026092a"])
    assert got[:4] == [dt.date(2026, 9, 23), dt.date(212, 12, 7), dt.date(1, 1, 1), dt.date(9999, 12, 31)]
    assert got[4:] == [None] * 10


def test_strict_mode_fails_on_bad_text(spark):
    assert parse(spark, ["20260101", None], strict=True) == [dt.date(2026, 1, 1), None]
    with pytest.raises(Exception, match="unparseable"):
        parse(spark, ["20260230"], strict=True)


def test_day_argument():
    assert dates.check_day_argument("20190116") == dt.date(2019, 1, 16)
    for bad in ["2026-09-23", "2026923", "20260230", "", None, " 20260923"]:
        with pytest.raises(ValueError):
            dates.check_day_argument(bad)
