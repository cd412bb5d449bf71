"""What sales look like when each line keeps the product version of its order date.

The star joins every sale to the current product.  These plans sum the lines
per product and day first, so that the as-of join sees days instead of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.semantics import match_key
from lakestar.operators.temporal import attach_valid_version


def with_valid_version(lines: DataFrame, versions: DataFrame, product: str, payload: Sequence[str] = ("prd_id", "prd_cost")) -> DataFrame:
    """Lines with ``payload`` columns of the product version valid on ``sls_order_dt``, NULL when none is."""
    return attach_valid_version(
        lines,
        versions,
        line_key=match_key(product),
        line_date=F.col("sls_order_dt"),
        version_key=match_key("prd_key"),
        start="prd_start_dt",
        end="prd_end_dt",
        tiebreak="prd_id",
        payload=payload,
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def _product_days(sales: DataFrame) -> DataFrame:
    days = sales.groupBy(match_key("sls_prd_key").alias("product_number"), "sls_order_dt")
    return days.agg(_total("sls_sales").alias("sales"), _total("sls_quantity").alias("quantity"))


def product_version_revenue(sales: DataFrame, versions: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product version as sold and as the current product is credited with it.

    One more row, with NULL for the version, holds the revenue of lines without
    a valid version and of lines without a current product.
    """
    days = _product_days(sales)
    sold = with_valid_version(days, versions, "product_number", ["prd_id"]).groupBy("prd_id").agg(F.sum("sales").alias("version_revenue"))
    # From the lines, since each task sums them to a row per product; from the days it would shuffle all days again.
    credited = sales.groupBy(match_key("sls_prd_key").alias("product_number")).agg(_total("sls_sales").alias("current_revenue"))
    current = products.select("prd_id").distinct().withColumn("is_current", F.lit(True))
    listed = (
        versions.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")
        .join(current, "prd_id", "left")
        .withColumn("is_current", F.coalesce("is_current", F.lit(False)))
        .join(sold, "prd_id", "left")
        .withColumn("product_number", F.when(F.col("is_current"), match_key("prd_key")))
        .join(credited, "product_number", "left")
        .drop("product_number")
    )
    known = products.select(match_key("prd_key").alias("product_number")).distinct()
    unversioned = sold.filter("prd_id is null").select("version_revenue", F.lit(0).cast("bigint").alias("current_revenue"))
    unlisted = credited.join(known, "product_number", "left_anti").select(F.lit(0).cast("bigint").alias("version_revenue"), "current_revenue")
    rest = unversioned.unionByName(unlisted).agg(F.sum("version_revenue").alias("version_revenue"), F.sum("current_revenue").alias("current_revenue"))
    version, credit = (F.coalesce(c, F.lit(0)) for c in ("version_revenue", "current_revenue"))
    return listed.unionByName(rest, allowMissingColumns=True).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "is_current",
        version.alias("version_revenue"), credit.alias("current_revenue"), (credit - version).alias("misattributed_revenue"),
    )


def product_profitability(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue, cost and margin per product and order year, at the unit cost of each order date."""
    costed = F.col("prd_id").isNotNull()
    days = with_valid_version(_product_days(sales), versions, "product_number").select(
        "product_number",
        F.year("sls_order_dt").alias("order_year"),
        "sales",
        F.when(~costed, F.col("sales")).alias("uncosted"),
        F.when(costed, F.col("quantity") * F.col("prd_cost")).alias("cost"),
    )
    years = days.groupBy("product_number", "order_year").agg(
        _total("sales").alias("revenue"), _total("uncosted").alias("uncosted_revenue"), _total("cost").alias("cost")
    )
    base = F.col("revenue") - F.col("uncosted_revenue")
    return years.withColumn("profit", base - F.col("cost")).withColumn("margin_pct", F.try_divide(100.0 * F.col("profit"), base.cast("double")))
