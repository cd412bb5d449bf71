"""Every job with a reference statement returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from lakestar import jobs
from lakestar.plans import extracts, quality
from tests.conftest import assert_same_rows, data_dir, duck

STAR_CASES = [
    *[(getattr(jobs, name), sql) for name, sql in quality.CHECK_SQL.items()],
    (jobs.quality_summary, quality.QUALITY_SUMMARY_SQL),
]

SOURCE_CASES = [
    (jobs.check_raw_date_range, quality.CHECK_RAW_DATE_RANGE_SQL),
    (jobs.check_repeated_sales_lines, quality.CHECK_REPEATED_SALES_LINES_SQL),
    (jobs.sales_extract_quarantine, extracts.SALES_EXTRACT_QUARANTINE_SQL),
    (jobs.extract_file_summary, extracts.EXTRACT_FILE_SUMMARY_SQL),
    (jobs.extract_set_aside_lines, extracts.EXTRACT_SET_ASIDE_LINES_SQL),
    (jobs.upsert_sales_from_extracts, extracts.UPSERT_SALES_FROM_EXTRACTS_SQL),
]


SILVER_AND_STAR = {
    "silver_customers": jobs.silver_customers,
    "silver_products": jobs.silver_products,
    "silver_sales": jobs.silver_sales,
    "silver_demographics": jobs.silver_demographics,
    "silver_locations": jobs.silver_locations,
    "silver_categories": jobs.silver_categories,
    "dim_customers": jobs.dim_customers,
    "dim_products": jobs.dim_products,
    "fact_sales": jobs.fact_sales,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def published(request, spark):
    """A scale, and DuckDB with its source tables and the silver and star tables made from them."""
    con = duck(request.param)
    for name, job in SILVER_AND_STAR.items():
        con.register(name, job(spark, data_dir(request.param)).toArrow())
    return request.param, con


@pytest.mark.parametrize("job,sql", STAR_CASES, ids=[j.__name__ for j, _ in STAR_CASES])
def test_star_queries_match_reference(spark, published, job, sql):
    scale, con = published
    assert_same_rows(job(spark, data_dir(scale)), con, f"WITH first_one AS (SELECT 1)\n{sql}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SOURCE_CASES, ids=[j.__name__ for j, _ in SOURCE_CASES])
def test_source_queries_match_reference(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)
