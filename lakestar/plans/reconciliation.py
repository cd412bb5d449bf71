"""Accounting for revenue from raw order lines to the customer report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.semantics import match_key
from lakestar.operators.cleanse import repaired_sales
from lakestar.plans.gold import Star

BALANCES = (1, 5, 7, 9)


class Unbalanced(RuntimeError):
    """Revenue changed between two layers in a way that no listed change explains."""


def _sum(amount: Column, where: Column | None = None) -> Column:
    counted = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")


def repeated_matches(sales: DataFrame, star: Star) -> DataFrame:
    """Fact rows, and their sales, beyond one per silver line, as found from repeated dimension keys."""
    products = star.dim_products.groupBy(match_key("product_number").alias("product")).agg(F.count("*").alias("p")).filter("p > 1")
    customers = star.dim_customers.groupBy(F.col("customer_id").alias("customer")).agg(F.count("*").alias("c")).filter("c > 1")
    lines = sales.groupBy(match_key("sls_prd_key").alias("product"), F.col("sls_cust_id").alias("customer")).agg(
        F.count("*").alias("lines"), _sum(F.col("sls_sales")).alias("sales")
    )
    extra = F.coalesce("p", F.lit(1)) * F.coalesce("c", F.lit(1)) - 1
    matched = lines.join(products, "product", "left").join(customers, "customer", "left")
    return matched.agg(_sum(F.col("lines") * extra).alias("lines"), _sum(F.col("sales") * extra).alias("sales"))


def revenue_reconciliation(raw: DataFrame, sales: DataFrame, star: Star, customer_report: DataFrame) -> DataFrame:
    """Nine steps from raw to reported revenue: balances, and the changes between them.

    Raises :class:`Unbalanced` when a balance is not the one before it plus the changes.
    """
    s, q, p = (F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price"))
    change = F.coalesce(repaired_sales(s, q, p), F.lit(0)).cast("bigint") - F.coalesce(s, F.lit(0))
    causes = {"missing": s.isNull(), "not positive": s <= 0, "unequal": (s > 0) & (s != q.cast("bigint") * F.abs(p))}
    columns = [F.count("*").alias("lines"), _sum(s).alias("sales")]
    for cause, holds in causes.items():
        columns += [F.count_if(holds).alias(f"{cause} lines"), _sum(change, holds).alias(f"{cause} sales")]
    bronze = raw.agg(*columns).first()
    silver = sales.agg(F.count("*"), _sum(s)).first()
    undated, amount = F.col("order_date").isNull(), F.col("sales")
    fact = star.fact_sales.agg(F.count("*"), _sum(amount), F.count_if(undated), -_sum(amount, undated)).first()
    reported = customer_report.agg(_sum(F.col("total_sales"))).first()[0]
    items = [
        ("bronze", bronze["lines"], bronze["sales"]),
        *[(cause, bronze[f"{cause} lines"], bronze[f"{cause} sales"]) for cause in causes],
        ("silver", *silver),
        ("repeated matches", *repeated_matches(sales, star).first()),
        ("fact", fact[0], fact[1]),
        ("undated", fact[2], fact[3]),
        ("customer report", fact[0] - fact[2], reported),
    ]
    balance = 0
    for step, (item, _, amount) in enumerate(items, 1):
        if step in BALANCES and step > 1 and amount != balance:
            raise Unbalanced(f"{item}: {amount}, but the steps before it come to {balance}")
        balance = amount if step in BALANCES else balance + amount
    rows = [(step, *item) for step, item in enumerate(items, 1)]
    return raw.sparkSession.createDataFrame(rows, "step INT, item STRING, lines BIGINT, sales BIGINT")
