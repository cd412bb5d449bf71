"""Quality checks catch seeded faults; orphan checks handle NULL keys both ways."""

from __future__ import annotations

import datetime as dt

from lakestar.plans import quality
from lakestar.sources.schemas import BRONZE_DDL


def test_orphans_ignore_null_children_and_are_not_hidden_by_null_parents(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k BIGINT")
    parent = spark.createDataFrame([(1,), (None,)], "k BIGINT")
    default = [tuple(r) for r in quality.check_orphans(child, "k", parent, "k", "c").collect()]
    assert default == [("c", "2", 1)]
    assert quality.check_orphans(child, "k", parent, "k", "c", null_aware=True).collect() == []


def test_text_orphans_match_ignoring_case_and_trailing_spaces(spark):
    child = spark.createDataFrame([("ab-1 ",), ("AB-1",), ("zz",)], "k STRING")
    parent = spark.createDataFrame([("ab-1",)], "k STRING")
    got = [tuple(r) for r in quality.check_orphans(child, "k", parent, "k", "c", text_key=True).collect()]
    assert got == [("c", "zz", 1)]


def test_whitespace_and_domain_checks(spark):
    df = spark.createDataFrame([("a",), ("a ",), (" b",), (None,), ("a ",)], "v STRING")
    got = sorted(tuple(r) for r in quality.check_whitespace(df, "v", "t.v").collect())
    assert got == [("t.v", " b", 1), ("t.v", "a ", 2)]
    outside = sorted((tuple(r) for r in quality.check_domain(df, "v", "t.v", allowed=["a"]).collect()), key=str)
    assert outside == sorted([("t.v", "a "), ("t.v", " b"), ("t.v", None)], key=str)


def test_date_checks(spark):
    rows = [("SO1", "P", 1, 0, 20200101, 1234, 10, 1, 10), ("SO2", "P", 1, 20600101, 20200101, -20200101, 10, 1, 10)]
    raw = spark.createDataFrame(rows, BRONZE_DDL["crm_sales_details"])
    got = sorted(tuple(r) for r in quality.check_date_range(raw).collect())
    assert got == [("sls_due_dt", -20200101, 1), ("sls_due_dt", 1234, 1), ("sls_order_dt", 0, 1), ("sls_order_dt", 20600101, 1)]
    parsed = spark.createDataFrame([(dt.date(1899, 12, 31), dt.date(2020, 1, 1), dt.date(2060, 1, 1))], "sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE")
    got = sorted(tuple(r)[:2] for r in quality.check_date_bounds(parsed).collect())
    assert got == [("sls_due_dt", dt.date(2060, 1, 1)), ("sls_order_dt", dt.date(1899, 12, 31))]


def test_repeated_lines_and_sales_arithmetic(spark):
    rows = [("SO1", "P", None, None, None, None, 20, 2, 10), ("SO1", "P", None, None, None, None, 20, 2, 10), ("SO2", "P", 1, 1, 1, 1, 25, 2, 10)]
    df = spark.createDataFrame(rows, BRONZE_DDL["crm_sales_details"])
    repeated = quality.check_repeated_lines(df).collect()
    assert len(repeated) == 1 and repeated[0].copies == 2 and repeated[0].sls_ord_num == "SO1"
    assert [tuple(r) for r in quality.arithmetic_faults(df).collect()] == [(25, 2, 10)]


def test_orphans_are_counted_per_key_before_they_are_joined(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(2,), (2,), (None,)], "k long")
    found = quality.check_orphans(child, "k", parent, "k", "made_up")
    assert [tuple(r) for r in found.collect()] == [("made_up", "1", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")
