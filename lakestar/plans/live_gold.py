"""Gold as stored views over silver: what silver holds now is what gold shows.

Each relation has the columns, types and rows that publishing it gives
(:mod:`lakestar.plans.gold`, :mod:`lakestar.plans.reports`).  The catalog stores
views as SQL, so they are stated in SQL here.

Surrogate keys are worked out on reading, dense and in order.  Rows are numbered
within bands of their sort order, and each band starts after the rows of those before it, so no
task has to sort a whole dimension.
"""

from __future__ import annotations

import datetime as dt

from lakestar.plans.gold import DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS

#: Customer ids that are numbered together.
BAND = 50_000


def _keyed(columns: tuple[str, ...], rows: str, band: str, first: str = "") -> str:
    """``rows`` with a dense key, named by the first column, in the order ``first`` and then of all columns."""
    key, *rest = columns
    order = ", ".join([*filter(None, [first]), *rest])
    return f"""
WITH banded AS (SELECT *, {band} AS band FROM ({rows})),
starts AS (SELECT band, sum(count(*)) OVER (ORDER BY band) - count(*) AS before FROM banded GROUP BY band)
SELECT before + row_number() OVER (PARTITION BY banded.band ORDER BY {order}) AS {key}, {", ".join(rest)}
FROM banded JOIN starts ON banded.band <=> starts.band"""


def _same_key(a: str, b: str) -> str:
    """Text keys match whatever their case and trailing spaces."""
    return f"upper(rtrim({a})) = upper(rtrim({b}))"


def _months(start: str, end: str) -> str:
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def view_queries(silver: str, gold: str, as_of: dt.date) -> dict[str, str]:
    """The query of each gold view, over the namespaces ``silver`` and ``gold``, in the order to create them."""
    today = f"DATE'{as_of.isoformat()}'"
    people = f"""
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name, cntry AS country,
  cst_marital_status AS marital_status, coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender, bdate AS birth_date, cst_create_date AS create_date
FROM {silver}.crm_cust_info
LEFT JOIN {silver}.erp_cust_az12 AS known ON {_same_key("cst_key", "known.cid")}
LEFT JOIN {silver}.erp_loc_a101 AS place ON {_same_key("cst_key", "place.cid")}"""
    goods = f"""
SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id, cat AS category, subcat AS subcategory,
  maintenance, prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
FROM {silver}.crm_prd_info LEFT JOIN {silver}.erp_px_cat_g1v2 ON {_same_key("cat_id", "id")}
WHERE prd_end_dt IS NULL"""
    lines = f"""
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date, sls_ship_dt AS ship_date, sls_due_dt AS due_date,
  sls_sales AS sales, sls_quantity AS quantity, sls_price AS price
FROM {silver}.crm_sales_details
LEFT JOIN {gold}.dim_products ON {_same_key("sls_prd_key", "product_number")}
LEFT JOIN {gold}.dim_customers ON sls_cust_id = customer_id"""

    def totals(key: str, other: str, counted: str, units: str, more: str = "") -> str:
        """Dated sales per ``key``, before anything is joined to it."""
        return f"""
SELECT {key}, count(DISTINCT order_number) AS total_orders, sum(sales) AS total_sales, sum(quantity) AS {units}, count(DISTINCT {other}) AS {counted},
  {_months("min(order_date)", "max(order_date)")} AS lifespan_months, max(order_date) AS latest_order_date{more}
FROM {gold}.fact_sales WHERE order_date IS NOT NULL GROUP BY {key}"""

    recency = f"{_months('latest_order_date', today)} AS months_since_last_order"
    per_order = "if(total_orders = 0, 0L, total_sales div nullif(total_orders, 0))"
    per_month = "if(lifespan_months = 0, total_sales, total_sales div nullif(lifespan_months, 0))"
    age = f"(year({today}) - year(birth_date))"
    buyers = f"""
SELECT customer_key, customer_number, coalesce(last_name, '') || ', ' || coalesce(first_name, '') AS customer_name,
  CASE WHEN {age} < 20 THEN '< 20' WHEN {age} < 50 THEN concat({age} div 10, '0 - ', {age} div 10, '9') ELSE '>= 50' END AS customer_age_gap,
  if(lifespan_months >= 12 AND total_sales IS NOT NULL, if(total_sales > 5000, 'VIP', 'Regular'), 'New') AS customer_category,
  {recency}, total_orders, total_sales, total_quantity, total_products, lifespan_months, {per_order} AS avg_order_value, {per_month} AS avg_month_spend
FROM ({totals("customer_key", "product_key", "total_products", "total_quantity")}) LEFT JOIN {gold}.dim_customers USING (customer_key)"""
    mean_price = ", round(avg(CAST(sales AS DOUBLE) / nullif(quantity, 0)), 1) AS avg_price"
    sold = f"""
SELECT product_key, product_name, category, subcategory, cost, latest_order_date, {recency},
  if(total_sales > 50000, 'High-Performer', if(total_sales >= 10000, 'Mid-Range', 'Low-Performer')) AS product_performance,
  lifespan_months, total_orders, total_sales, total_quantity_sold, total_customers, avg_price, {per_order} AS avg_order_revenue, {per_month} AS avg_month_revenue
FROM ({totals("product_key", "customer_key", "total_customers", "total_quantity_sold", mean_price)}) LEFT JOIN {gold}.dim_products USING (product_key)"""
    return {
        "dim_customers": _keyed(DIM_CUSTOMER_COLUMNS, people, f"customer_id div {BAND}"),
        "dim_products": _keyed(DIM_PRODUCT_COLUMNS, goods, "start_date", "start_date, product_number"),
        "fact_sales": lines,
        "report_customers": buyers,
        "report_products": sold,
    }
