"""Approximate measures stay within their stated bounds, and clusters cover every buyer."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestar import jobs
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent(spark):
    sf = data_dir("sf0.01")
    approx = {r.order_month: r for r in jobs.approx_monthly_distinct_customers(spark, sf).collect()}
    sales = jobs.silver_sales(spark, sf).filter(F.col("sls_order_dt").isNotNull())
    exact = sales.groupBy(F.trunc("sls_order_dt", "MM").alias("m")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sls_cust_id").alias("d"))
    for r in exact.collect():
        assert approx[r.m].order_lines == r.n
        assert abs(approx[r.m].approx_customers - r.d) <= 0.05 * r.d


def test_sales_quantiles_within_one_percent_of_rank(spark):
    sf = data_dir("sf0.01")
    star = jobs.star(spark, sf)
    got = {r.category: r for r in jobs.approx_sales_quantiles_by_category(spark, sf).collect()}
    facts = star.fact_sales.filter(F.col("sales").isNotNull()).join(star.dim_products.select("product_key", "category"), "product_key", "left")
    by_category: dict = {}
    for r in facts.select("category", "sales").collect():
        by_category.setdefault(r.category, []).append(r.sales)
    for category, values in by_category.items():
        values.sort()
        n = len(values)
        assert got[category].lines == n
        for q, value in ((0.5, got[category].p50_sales), (0.9, got[category].p90_sales)):
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
