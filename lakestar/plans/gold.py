"""Gold layer: the star schema of customers, products and sales.

The dimensions are numbered with dense surrogate keys in a global order
(see :mod:`lakestar.operators.keys`); the fact swaps business keys for those
surrogate keys.  Keys shift whenever the data changes, so dimensions and
fact must come from the same run - :class:`Star` bundles them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.semantics import match_key
from lakestar.operators.joins import broadcast_if_small
from lakestar.operators.keys import with_surrogate_key

# Lookup tables at or below this many rows are broadcast to every task (a two-column
# key lookup of that size is about 10 MB).
LOOKUP_BROADCAST_ROWS = 200_000

DIM_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birth_date",
    "create_date",
)

DIM_PRODUCT_COLUMNS = (
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)

FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "ship_date",
    "due_date",
    "sales",
    "quantity",
    "price",
)


@dataclass(frozen=True)
class Star:
    """The published star: sales fact plus customer and product dimensions."""

    fact_sales: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations (unkeyed).

    ERP customer numbers match the CRM key ignoring case and trailing spaces;
    a repeated ERP number yields one row per match.  Gender comes from the
    CRM unless it is unknown, then from the ERP, then 'N/A'.  Customers grow
    with the business, so these joins shuffle on the customer number.
    """
    c = customers.alias("c")
    d = demographics.select(match_key("cid").alias("d_key"), "bdate", "gen").alias("d")
    loc = locations.select(match_key("cid").alias("l_key"), "cntry").alias("l")
    ckey = match_key(F.col("c.cst_key"))
    joined = c.join(d, ckey == F.col("d.d_key"), "left").join(loc, ckey == F.col("l.l_key"), "left")
    gender = F.when(F.col("c.cst_gndr") != "N/A", F.col("c.cst_gndr")).otherwise(F.coalesce(F.col("d.gen"), F.lit("N/A")))
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("d.bdate").alias("birth_date"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1 to N in customer id order (NULL first)."""
    enriched = enrich_customers(customers, demographics, locations)
    return with_surrogate_key(enriched, "customer_key", ["customer_id"]).select(*DIM_CUSTOMER_COLUMNS)


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current silver products with category, subcategory and maintenance (unkeyed).

    The category lookup is joined on the category id ignoring case and
    trailing spaces; a repeated id yields one row per match.  It is
    broadcast only after its size is checked.
    """
    current = products.filter(F.col("prd_end_dt").isNull()).alias("p")
    lookup = categories.select(match_key("id").alias("k_id"), "cat", "subcat", "maintenance")
    lookup = broadcast_if_small(lookup, LOOKUP_BROADCAST_ROWS).alias("k")
    joined = current.join(lookup, match_key(F.col("p.cat_id")) == F.col("k.k_id"), "left")
    return joined.select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("subcategory"),
        F.col("k.maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1 to N by start date then product number (NULL first)."""
    enriched = enrich_products(products, categories)
    return with_surrogate_key(enriched, "product_key", ["start_date", "product_number"]).select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, broadcast_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Silver order lines with product and customer surrogate keys; unmatched lines kept.

    Products match on the product number ignoring case and trailing spaces,
    customers on the id.  A line matching two dimension rows appears twice.
    Only the two key columns of each dimension enter the joins.  The product
    side is broadcast when its size is proven small; the customer side grows
    with the business, so Spark chooses the strategy from its size (adaptive
    execution broadcasts it at runtime when small, else both sides shuffle
    and skewed partitions are split).
    """
    s = sales.alias("s")
    pk = products.select(match_key("product_number").alias("p_match"), "product_key")
    pk = broadcast_if_small(pk, broadcast_rows).alias("p")
    ck = customers.select(F.col("customer_id").alias("c_id"), "customer_key").alias("c")
    joined = s.join(pk, match_key(F.col("s.sls_prd_key")) == F.col("p.p_match"), "left").join(
        ck, F.col("s.sls_cust_id") == F.col("c.c_id"), "left"
    )
    return joined.select(
        F.col("s.sls_ord_num").alias("order_number"),
        F.col("p.product_key").alias("product_key"),
        F.col("c.customer_key").alias("customer_key"),
        F.col("s.sls_order_dt").alias("order_date"),
        F.col("s.sls_ship_dt").alias("ship_date"),
        F.col("s.sls_due_dt").alias("due_date"),
        F.col("s.sls_sales").alias("sales"),
        F.col("s.sls_quantity").alias("quantity"),
        F.col("s.sls_price").alias("price"),
    )


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Dimensions and fact from the six silver tables (keyed by source table name).

    The dimensions come back checkpointed by the key assignment; the fact is
    a lazy plan over them.
    """
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return Star(
        fact_sales=fact_sales(silver["crm_sales_details"], products, customers),
        dim_customers=customers,
        dim_products=products,
    )
