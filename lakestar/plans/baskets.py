"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    Orders become sets of products, which the catalogue bounds, and equal sets
    are counted once before they are taken apart into pairs.
    """
    lines = sales.select(F.trim("sls_ord_num").alias("order_number"), F.upper(F.trim("sls_prd_key")).alias("product")).dropna()
    orders = lines.groupBy("order_number").agg(F.sort_array(F.collect_set("product")).alias("products"))
    baskets = orders.groupBy("products").agg(F.count("*").alias("orders"))
    single = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    firsts = baskets.select("products", "orders", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"), "orders")
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    all_orders = baskets.agg(F.sum("orders")).scalar()
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
