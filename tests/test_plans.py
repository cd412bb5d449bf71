"""Physical plans stay on the JVM and push work into the scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from lakestar import jobs
from lakestar.plans.gold import Star
from lakestar.plans.history import product_version_revenue
from tests.conftest import data_dir
from tests.test_reference_sql import SILVER_AND_STAR, SOURCE_CASES, STAR_CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Jobs that load or merge tables do their work when called and return a small result.
WRITING_JOBS = {jobs.silver_load, jobs.gold_publish, jobs.upsert_sales_from_extracts}
ALL_JOBS = sorted({job for job, _ in [(job, None) for job in SILVER_AND_STAR.values()] + STAR_CASES + SOURCE_CASES} - WRITING_JOBS, key=lambda j: j.__name__)


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_in_plans(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_dated_queries_push_the_date_filter_into_the_scan(spark, capsys):
    plan = _plan(jobs.seasonality(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


def test_fact_scans_read_only_the_columns_they_need(spark, capsys):
    plan = _plan(jobs.revenue_by_category(spark, data_dir("sf0.001")), capsys)
    fact_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "sales" in line]
    assert fact_scan and all("quantity" not in line and "order_number" not in line for line in fact_scan)


def _held_before_dealt_out(plan: str, *columns: str) -> bool:
    """Whether tasks gather the different values of ``columns`` in what they read, before any shuffle."""
    keys = ", ".join(rf"{c}#\d+L?" for c in columns)
    assert re.search(rf"Exchange hashpartitioning\({keys}, ", plan)
    return bool(re.search(rf"Exchange hashpartitioning\({keys}, .*\n\W*\w*Aggregate", plan))


@pytest.fixture
def facts(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, "A", day, 5), (1, "A", day, 5), (1, "B", day, None), (2, None, day, 1), (None, "A", day, 2)]
    return spark.createDataFrame(rows, "customer_key BIGINT, order_number STRING, order_date DATE, sales INT")


def test_version_revenue_shuffles_the_days_of_products_once(spark, capsys):
    day = dt.date(2020, 1, 1)
    sales = spark.createDataFrame([("A", day, 5, 1), ("B", day, 7, 1)], "sls_prd_key STRING, sls_order_dt DATE, sls_sales INT, sls_quantity INT")
    versions = spark.createDataFrame([(1, "A", day, None)], "prd_id BIGINT, prd_key STRING, prd_start_dt DATE, prd_end_dt DATE")
    revenue = product_version_revenue(sales, versions, versions)
    assert {(r.prd_id, r.version_revenue, r.current_revenue) for r in revenue.collect()} == {(1, 5, 5), (None, 7, 7)}
    revenue.explain()
    ran = capsys.readouterr().out.split("== Initial Plan ==")[0]
    shuffles = re.findall(r"(\w*)Exchange.* hashpartitioning\([^,]*, sls_order_dt#", ran)
    assert len([reused for reused in shuffles if not reused]) == 1
