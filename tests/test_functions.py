"""Column expressions: money text, flags, dates and zones, on rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.functions import (
    business_date,
    epoch_seconds_to_local,
    last_year_end,
    month_end,
    month_start,
    parse_date_text,
    parse_flag,
    parse_timestamp_text,
    prev_month_end,
    prev_month_start,
    read_money,
    shift_date,
    week_end,
    week_start,
    year_start,
    yyyymm,
)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_read_money_accepts_plain_and_scientific_text(spark):
    values = [" 12.50 ", "1.293541E+08", "177052219", "-1285280.00", "+5", ".5", "5."]
    got = [r[0] for r in one_col(spark, values).select(read_money("v")).collect()]
    assert [float(x) for x in got] == [12.5, 129354100.0, 177052219.0, -1285280.0, 5.0, 0.5, 5.0]


def test_read_money_rejects_other_text(spark):
    values = ["", "N/A", "129,354,054.00", None, "NaN", "Infinity", "1.0d", "0x10", "1 000", "\t5"]
    got = [r[0] for r in one_col(spark, values).select(read_money("v")).collect()]
    assert got == [None] * len(values)


def test_flags_follow_the_token_lists(spark):
    true_tokens = ["True", "TRUE", "true", "1"]
    false_tokens = ["False", "FALSE", "false", "0", "", None]
    got = [r[0] for r in one_col(spark, true_tokens + false_tokens).select(parse_flag("v")).collect()]
    assert got == [True] * 4 + [False] * 6


def test_invalid_flag_fails_in_strict_mode_and_is_null_in_lenient_mode(spark):
    df = one_col(spark, ["yes", " 1", "tRuE", "Y"])
    assert [r[0] for r in df.select(parse_flag("v", strict=False)).collect()] == [None] * 4
    with pytest.raises(PySparkException):
        df.select(parse_flag("v")).collect()


def test_date_text_in_both_padded_forms(spark):
    values = ["2020-01-01", "20200101", None, "2021-7-5", "2021-02-30", "2021-06-25 00:00:00", "x", ""]
    got = [r[0] for r in one_col(spark, values).select(parse_date_text("v", strict=False)).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 1, 1), None, None, None, None, None, None]


def test_strict_date_text_names_the_bad_value(spark):
    with pytest.raises(PySparkException, match="2021-7-5"):
        one_col(spark, ["2021-07-05", "2021-7-5"]).select(parse_date_text("v", name="run_date")).collect()


def test_timestamp_text(spark):
    values = ["2021-07-05 10:11:12", "2021-02-30 00:00:00", "2021-07-05 24:00:00", " 2021-07-05 10:11:12", "2021-07-05"]
    got = [r[0] for r in one_col(spark, values).select(parse_timestamp_text("v")).collect()]
    assert got == [dt.datetime(2021, 7, 5, 10, 11, 12), None, None, None, None]


def test_period_bounds(spark):
    df = spark.createDataFrame([(dt.date(2020, 5, 26),), (dt.date(2021, 7, 31),), (dt.date(2020, 3, 1),)], "d date")
    rows = df.select(
        week_start("d"), week_end("d"), month_start("d"), month_end("d"), prev_month_start("d"), prev_month_end("d"), year_start("d"), last_year_end("d")
    ).collect()
    assert tuple(rows[0]) == (
        dt.date(2020, 5, 25), dt.date(2020, 5, 31), dt.date(2020, 5, 1), dt.date(2020, 5, 31),
        dt.date(2020, 4, 1), dt.date(2020, 4, 30), dt.date(2020, 1, 1), dt.date(2019, 12, 31),
    )
    assert tuple(rows[1][6:]) == (dt.date(2021, 1, 1), dt.date(2020, 12, 31))
    assert tuple(rows[2][4:6]) == (dt.date(2020, 2, 1), dt.date(2020, 2, 29))


def test_month_shift_clamps_then_days(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31),), (dt.date(2021, 2, 28),), (dt.date(2020, 1, 1),)], "d date")
    assert [r[0] for r in df.select(shift_date("d", 1, 0)).collect()] == [dt.date(2020, 2, 29), dt.date(2021, 3, 28), dt.date(2020, 2, 1)]
    assert [r[0] for r in df.select(shift_date("d", 0, 1)).collect()][2] == dt.date(2020, 1, 2)


def test_yyyymm_keeps_null(spark):
    df = spark.createDataFrame([(dt.date(2019, 10, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(yyyymm("d")).collect()] == ["201910", None]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_business_date_ignores_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        ts = dt.datetime(2021, 7, 31, 17, 0, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        got = df.select(business_date("t", "Asia/Saigon").alias("b")).first()["b"]
        assert got == dt.date(2021, 8, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_epoch_seconds_to_wall_clock(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        values = ["1622539916", " 1623218344", "1623200183000", "NaN", None, "", "1.5", "253402300799"]
        got = [r[0] for r in one_col(spark, values).select(epoch_seconds_to_local("v", "Asia/Saigon")).collect()]
        assert got[0] == dt.datetime(2021, 6, 1, 16, 31, 56)
        assert got[1] == dt.datetime(2021, 6, 9, 12, 59, 4)
        assert got[2:] == [None] * 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_money_is_summed_exactly(spark):
    df = one_col(spark, ["0.10"] * 10 + ["0.20"] * 10)
    total = df.agg(F.sum(read_money("v"))).first()[0]
    assert total == Decimal("3.00")


def test_dates_from_any_input_type(spark):
    from daybook.functions import to_date_any

    df = spark.createDataFrame(
        [("20200101", 20200101, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 23, 59)), (None, None, None, None)],
        "s string, i int, d date, t timestamp_ntz",
    )
    row = df.select(*[to_date_any(c, k) for c, k in df.dtypes]).first()
    assert tuple(row) == (dt.date(2020, 1, 1),) * 4
    assert tuple(df.select(*[to_date_any(c, k) for c, k in df.dtypes]).collect()[1]) == (None,) * 4
    with pytest.raises(PySparkException):
        spark.createDataFrame([(20200230,)], "i int").select(to_date_any("i", "int")).collect()


def test_epoch_seconds_from_integers(spark):
    df = spark.createDataFrame([(1622539916,), (None,)], "e bigint")
    got = [r[0] for r in df.select(epoch_seconds_to_local("e", "UTC")).collect()]
    assert got == [dt.datetime(2021, 6, 1, 9, 31, 56), None]


def test_long_digit_strings_are_read_and_line_breaks_are_not(spark):
    texts = ["00000000000000000000001625479871", "1625479871", "1625479871\n5", "9" * 30]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_seconds_to_local("t", "UTC").alias("at"), parse_timestamp_text(F.lit("2021-07-05 10:11:12\n")).alias("broken")).collect()
    assert rows[0]["at"] == rows[1]["at"]
    assert rows[0]["at"] is not None and rows[2]["at"] is None and rows[3]["at"] is None
    assert rows[0]["broken"] is None
