"""Sales with every subtotal over the product hierarchy and the calendar, for drill-down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.operators.joins import broadcast_if_small
from lakestar.plans.gold import Star

PRODUCT_LEVELS = {"all": [], "category": ["category"], "subcategory": ["category", "subcategory"], "product": ["category", "subcategory", "product_name"]}
PERIOD_LEVELS = {"all": [], "year": ["order_year"], "month": ["order_year", "order_month"]}

# Product rows up to which their names are broadcast.
_BROADCAST_ROWS = 200_000


def _group_key(level: str) -> Column:
    """The least product key of a product's group at ``level``; NULL where all names of the group are, as for no product."""
    names = PRODUCT_LEVELS[level]
    return F.when(F.coalesce(*names).isNotNull(), F.min("product_key").over(Window.partitionBy(*names))).alias(f"{level}_group")


def _changed_at(order: list[str]) -> Column:
    """With a customer's rows in ``order``, the place of the first column that differs from the row before.

    It is -1 in the customer's first row, and the number of columns if none differs.
    """
    before = F.lag(F.struct(*order)).over(Window.partitionBy("customer_key").orderBy(*order))
    place = F.when(before.isNull(), -1)
    for i, column in enumerate(order):
        place = place.when(~before[column].eqNullSafe(F.col(column)), i)
    return place.otherwise(len(order))


def _first_purchases(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product group and month, the customers whose first row of each grouping lies there.

    A customer counts in one row only of every group they bought in, so these counts
    add up to different customers.  All groupings share one shuffle, by customer.
    """
    groups = products.select("product_key", *[_group_key(level) for level in PRODUCT_LEVELS if level != "all"])
    bought = facts.filter("customer_key is not null").select("customer_key", "product_key", "order_month").repartition("customer_key")
    rows = bought.join(broadcast_if_small(groups, _BROADCAST_ROWS), "product_key", "left").drop("product_key").withColumn("order_year", F.year("order_month"))
    counts = []
    for depth, level in enumerate(PRODUCT_LEVELS):
        order = [f"{name}_group" for name in list(PRODUCT_LEVELS)[1 : depth + 1]] + PERIOD_LEVELS["month"]
        rows = rows.withColumn(f"{level}_change", _changed_at(order))
        counts += [F.count_if(F.col(f"{level}_change") < depth + len(columns)).alias(f"{level}_{period}") for period, columns in PERIOD_LEVELS.items()]
    return rows.groupBy(F.col("product_group").alias("product_key"), "order_month").agg(*counts)


def sales_subtotals(star: Star) -> DataFrame:
    """One row per product level, period level and combination of the columns they use.

    Columns that a level leaves out are NULL; the two level columns tell such
    subtotals from facts without a product, category or date, which form groups of
    their own.  Facts and customers are added up per product and month before they
    are spread over the groupings.
    """
    facts = star.fact_sales.withColumn("order_month", F.trunc("order_date", "MM"))
    summed = facts.groupBy("product_key", "order_month").agg(
        F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"), F.count("*").alias("order_lines")
    )
    names = star.dim_products.select("product_key", *PRODUCT_LEVELS["product"])
    detailed = summed.unionByName(_first_purchases(facts, names), allowMissingColumns=True)
    detailed = detailed.join(broadcast_if_small(names, _BROADCAST_ROWS), "product_key", "left").withColumn("order_year", F.year("order_month"))
    columns = PRODUCT_LEVELS["product"] + PERIOD_LEVELS["month"]
    groupings = [
        F.struct(
            F.lit(product).alias("product_level"),
            F.lit(period).alias("period_level"),
            *[F.when(F.lit(c in used + dates), F.col(c)).alias(c) for c in columns],
            F.col(f"{product}_{period}").alias("customers"),
        )
        for product, used in PRODUCT_LEVELS.items()
        for period, dates in PERIOD_LEVELS.items()
    ]
    sums = {"total_sales": "total_sales", "total_quantity": "total_quantity", "order_lines": "order_lines", "total_customers": "customers"}
    return (
        detailed.select("total_sales", "total_quantity", "order_lines", F.inline(F.array(*groupings)))
        .groupBy("product_level", "period_level", *columns)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()])
    )
