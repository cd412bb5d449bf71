"""Approximate measures with stated error bounds.

Both estimates are mergeable sketches (HyperLogLog++ and a quantile
summary) that Spark aggregates partially on every map task, so a month or
category holding most of the rows never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.plans.gold import Star

# Relative standard deviation of the distinct-count sketch.  A 5% bound is
# five standard deviations away.
DISTINCT_RSD = 0.01

# Quantile accuracy: the rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_customers(silver_sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order month: exact line count and estimated distinct buying customers."""
    dated = silver_sales.filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(F.trunc("sls_order_dt", "MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.approx_count_distinct("sls_cust_id", rsd).alias("approx_customers"),
    )


def approx_sales_quantiles_by_category(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product category: exact line count and estimated median and 90th percentile of line sales."""
    facts = star.fact_sales.filter(F.col("sales").isNotNull()).select("product_key", "sales")
    with_category = facts.join(star.dim_products.select("product_key", "category"), "product_key", "left")
    quantiles = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (
        with_category.groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), quantiles.alias("_q"))
        .select("category", "lines", F.col("_q")[0].cast("int").alias("p50_sales"), F.col("_q")[1].cast("int").alias("p90_sales"))
    )
