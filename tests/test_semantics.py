"""Arithmetic, date and text rules behave like the source system's SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakestar.functions.codes import GENDER_LABELS, decode
from lakestar.functions.semantics import concat_text, int_div, int_mean, match_key, month_span, percent_text, text_length, year_span


def test_int_div_truncates_toward_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (7, 0), (None, 3)], "a INT, b INT")
    got = [r[0] for r in df.select(int_div("a", "b")).collect()]
    assert got == [-3, 3, None, None]


def test_int_mean_is_truncated_and_skips_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x INT")
    assert df.agg(int_mean("x")).first()[0] == 1
    assert spark.createDataFrame([(None,)], "x INT").agg(int_mean("x")).first()[0] is None


def test_month_span_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 31), dt.date(2020, 2, 1)), (dt.date(2019, 12, 31), dt.date(2021, 1, 1)), (dt.date(2020, 5, 1), dt.date(2020, 5, 31))],
        "a DATE, b DATE",
    )
    assert [r[0] for r in df.select(month_span("a", "b")).collect()] == [1, 13, 0]
    assert [r[0] for r in df.select(year_span("a", "b")).collect()] == [0, 2, 0]


def test_concat_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Doe", "Jane"), (None, "Jane"), (None, None)], "l STRING, f STRING")
    got = [r[0] for r in df.select(concat_text(F.col("l"), ", ", F.col("f"))).collect()]
    assert got == ["Doe, Jane", ", Jane", ", "]


def test_match_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab-1  ",), (" ab-1",), (None,)], "k STRING")
    assert [r[0] for r in df.select(match_key("k")).collect()] == ["AB-1", " AB-1", None]
    assert [r[0] for r in df.select(text_length("k")).collect()] == [4, 5, None]


def test_percent_text_rounds_half_away_and_drops_trailing_zeros(spark):
    rows = [(125, 1000), (70, 1000), (8, 10000), (1, 3), (2, 3), (1, 8), (-1, 8), (-1, 100000), (5, 0), (1, 1)]
    df = spark.createDataFrame(rows, "part BIGINT, whole BIGINT")
    got = [r[0] for r in df.select(percent_text(F.col("part"), F.col("whole"))).collect()]
    assert got == ["12.5%", "7%", "0.08%", "33.33%", "66.67%", "12.5%", "-12.5%", "0%", None, "100%"]


def test_decode_trims_upper_cases_and_falls_back(spark):
    df = spark.createDataFrame([(" f ",), ("m",), ("X",), (None,), ("",)], "g STRING")
    got = [r[0] for r in df.select(decode(F.col("g"), GENDER_LABELS)).collect()]
    assert got == ["Female", "Male", "N/A", "N/A", "N/A"]
    raw = [r[0] for r in df.select(decode(F.col("g"), GENDER_LABELS, F.col("g"))).collect()]
    assert raw == ["Female", "Male", "X", None, ""]


def test_audit_stamp_ignores_session_time_zone(spark):
    from lakestar.functions.semantics import audit_stamp

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert spark.range(1).select(audit_stamp(dt.date(2026, 1, 1))).first()[0] == dt.datetime(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
