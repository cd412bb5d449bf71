"""Data-quality checks over the bronze, silver and gold layers.

Each check returns the offending rows (or, for the informational checks,
the values found); an empty result means the check passed.  Checks that
look at big tables aggregate before they join: orphan keys are counted per
distinct child key first, so the anti-join sees one row per key.
:func:`quality_summary` runs every check and reports its violation count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.config import DEFAULT_AS_OF
from lakestar.functions.semantics import as_of_literal, match_key
from lakestar.operators.overlaps import overlapping_periods
from lakestar.plans.gold import Star


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_key(df: DataFrame, key: str, check_name: str) -> DataFrame:
    """Key values held by more than one row, or NULL: (check_name, key_value, row_count)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col(key).isNull()).select(
        F.lit(check_name).alias("check_name"), F.col(key).cast("string").alias("key_value"), "row_count"
    )


def check_duplicate_keys(silver: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL keys of silver customers, products, sales (informational) and demographics."""
    return _union(
        [
            check_key(silver["crm_cust_info"], "cst_id", "customers.cst_id"),
            check_key(silver["crm_prd_info"], "prd_id", "products.prd_id"),
            check_key(silver["crm_sales_details"], "sls_prd_key", "sales.sls_prd_key"),
            check_key(silver["erp_cust_az12"], "cid", "demographics.cid"),
        ]
    )


def check_whitespace(df: DataFrame, col: str, check_name: str) -> DataFrame:
    """Values with leading or trailing spaces: (check_name, value, rows)."""
    c = F.col(col)
    return (
        df.filter(c != F.trim(c))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(check_name).alias("check_name"), "value", "rows")
    )


def check_untrimmed_text(silver: dict[str, DataFrame]) -> DataFrame:
    """Untrimmed values of the silver text columns that should be trimmed."""
    targets = [
        ("crm_cust_info", "cst_firstname", "customers.cst_firstname"),
        ("crm_cust_info", "cst_lastname", "customers.cst_lastname"),
        ("crm_cust_info", "cst_gndr", "customers.cst_gndr"),
        ("crm_sales_details", "sls_ord_num", "sales.sls_ord_num"),
        ("erp_px_cat_g1v2", "cat", "categories.cat"),
        ("erp_px_cat_g1v2", "subcat", "categories.subcat"),
        ("erp_px_cat_g1v2", "maintenance", "categories.maintenance"),
    ]
    return _union([check_whitespace(silver[t], c, n) for t, c, n in targets])


def check_domain(df: DataFrame, col: str, check_name: str, allowed: list[str] | None = None) -> DataFrame:
    """Distinct values of a coded column (NULL included); with ``allowed``, only values outside it."""
    values = df.select(F.col(col).alias("value")).distinct()
    if allowed is not None:
        values = values.filter(F.col("value").isNull() | ~F.col("value").isin(allowed))
    return values.select(F.lit(check_name).alias("check_name"), "value")


def check_code_domains(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of every decoded silver column, so unexpected codes stand out."""
    targets = [
        ("crm_cust_info", "cst_gndr", "customers.cst_gndr"),
        ("crm_cust_info", "cst_marital_status", "customers.cst_marital_status"),
        ("crm_prd_info", "prd_line", "products.prd_line"),
        ("erp_cust_az12", "gen", "demographics.gen"),
        ("erp_loc_a101", "cntry", "locations.cntry"),
    ]
    return _union([check_domain(silver[t], c, n) for t, c, n in targets])


def check_product_key_alignment(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver products whose product number appears in silver sales (case and trailing spaces ignored).

    Sales are reduced to their distinct product match keys before the
    semi-join, so the join never sees individual order lines.
    """
    sold = silver["crm_sales_details"].select(match_key("sls_prd_key").alias("k")).filter(F.col("k").isNotNull()).distinct()
    products = silver["crm_prd_info"]
    return products.join(sold, match_key(products["prd_key"]) == sold["k"], "left_semi").select("prd_id", "prd_key")


def _layered(bronze: DataFrame, silver: DataFrame, rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return rows(bronze).select(F.lit("bronze").alias("layer"), "*").unionByName(
        rows(silver).select(F.lit("silver").alias("layer"), "*")
    )


def check_product_cost(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Product rows with a negative or missing cost, in bronze and silver."""
    return _layered(
        bronze["crm_prd_info"],
        silver["crm_prd_info"],
        lambda df: df.filter(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", F.col("prd_cost").cast("int").alias("prd_cost")),
    )


def check_validity_period(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Product versions whose end date precedes their start date (calendar dates)."""

    def rows(df: DataFrame) -> DataFrame:
        start, end = F.col("prd_start_dt").cast("date"), F.col("prd_end_dt").cast("date")
        return df.filter(end < start).select("prd_id", start.alias("prd_start_dt"), end.alias("prd_end_dt"))

    return _layered(bronze["crm_prd_info"], silver["crm_prd_info"], rows)


def check_date_order(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver order lines ordered after they shipped or after they were due."""
    order = F.col("sls_order_dt")
    return silver["crm_sales_details"].filter((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def check_orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, check_name: str, text_key: bool = False, null_aware: bool = False) -> DataFrame:
    """Child keys without a parent: (check_name, child_key as stored, rows).

    Child rows are counted per stored key first; the join then runs on
    distinct keys.  NULL child keys are never reported.  Text keys match
    ignoring case and trailing spaces.  With ``null_aware`` a NULL parent key
    hides every orphan, as ``NOT IN`` over a subquery does.
    """
    norm = match_key if text_key else (lambda c: F.col(c) if isinstance(c, str) else c)
    per_key = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("_child"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_match", norm(F.col("_child")))
    )
    parents = parent.select(norm(F.col(parent_key)).alias("_match")).filter(F.col("_match").isNotNull()).distinct()
    # Spark would move an anti-join below the counting, and so join every child row.
    orphans = per_key.join(parents.withColumn("_known", F.lit(True)), "_match", "left").filter(F.col("_known").isNull())
    if null_aware:
        has_null_parent = parent.filter(F.col(parent_key).isNull()).limit(1).count() > 0
        if has_null_parent:
            orphans = orphans.limit(0)
    return orphans.select(F.lit(check_name).alias("check_name"), F.col("_child").cast("string").alias("child_key"), "rows")


def check_all_orphans(silver: dict[str, DataFrame]) -> DataFrame:
    """Sales without product or customer; ERP customers without a CRM customer."""
    sales, products, customers = silver["crm_sales_details"], silver["crm_prd_info"], silver["crm_cust_info"]
    return _union(
        [
            check_orphans(sales, "sls_prd_key", products, "prd_key", "sales_product", text_key=True),
            check_orphans(sales, "sls_cust_id", customers, "cst_id", "sales_customer"),
            check_orphans(silver["erp_cust_az12"], "cid", customers, "cst_key", "demographics_customer", text_key=True),
        ]
    )


# Plausible yyyyMMdd integers lie between these bounds (inclusive), as do parsed dates.
RAW_DATE_LOW = 19000101
RAW_DATE_HIGH = 20500101
EARLIEST_PLAUSIBLE_DATE = dt.date(1900, 1, 1)
LATEST_PLAUSIBLE_DATE = dt.date(2050, 1, 1)


def check_date_range(df: DataFrame, cols: tuple[str, ...] = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")) -> DataFrame:
    """Integer dates that are not plausible yyyyMMdd values: (column_name, value, rows)."""
    dates = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in cols]))
    v = F.col("value")
    bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v > RAW_DATE_HIGH) | (v < RAW_DATE_LOW)
    return df.select(dates.alias("date")).select("date.*").filter(bad).groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def check_date_bounds(df: DataFrame, cols: tuple[str, ...] = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")) -> DataFrame:
    """Parsed dates outside the plausible range (column_name, value, rows), for silver sales."""
    low, high = F.lit(EARLIEST_PLAUSIBLE_DATE), F.lit(LATEST_PLAUSIBLE_DATE)
    parts = []
    for c in cols:
        v = F.col(c)
        parts.append(
            df.filter((v < low) | (v > high))
            .groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(c).alias("column_name"), "value", "rows")
        )
    return _union(parts)


def arithmetic_faults(df: DataFrame) -> DataFrame:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q.cast("bigint") * p)
    return df.filter(bad).select("sls_sales", "sls_quantity", "sls_price")


def check_sales_arithmetic(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Lines whose sales is not quantity times price, or with a missing or non-positive figure."""
    rows = _layered(bronze["crm_sales_details"], silver["crm_sales_details"], arithmetic_faults)
    return rows.orderBy(
        "layer", F.col("sls_sales").asc_nulls_first(), F.col("sls_quantity").asc_nulls_first(), F.col("sls_price").asc_nulls_first()
    )


# Birth dates before this are implausible.
EARLIEST_BIRTH_DATE = dt.date(1900, 1, 1)


def check_birth_dates(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1900 or after the as-of date, in bronze and silver."""

    def rows(df: DataFrame) -> DataFrame:
        b = F.col("bdate")
        return df.filter((b < F.lit(EARLIEST_BIRTH_DATE)) | (b > as_of_literal(as_of))).select("bdate").distinct()

    return _layered(bronze["erp_cust_az12"], silver["erp_cust_az12"], rows)


def check_surrogate_key(dim: DataFrame, key: str, relation: str) -> DataFrame:
    """Surrogate keys held by more than one row, or NULL: (relation, key_value, duplicate_count)."""
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
    return counts.filter((F.col("duplicate_count") > 1) | F.col(key).isNull()).select(
        F.lit(relation).alias("relation"), F.col(key).cast("bigint").alias("key_value"), "duplicate_count"
    )


def check_surrogate_keys(star: Star) -> DataFrame:
    return check_surrogate_key(star.dim_customers, "customer_key", "dim_customers").unionByName(
        check_surrogate_key(star.dim_products, "product_key", "dim_products")
    )


def check_star_integrity(star: Star) -> DataFrame:
    """Fact rows that do not link to a product or a customer."""
    f = star.fact_sales
    return f.filter(F.col("product_key").isNull() | F.col("customer_key").isNull()).select(
        "order_number", "product_key", "customer_key", "order_date", "sales"
    )


def check_repeated_lines(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column (NULL equals NULL), with ``copies``.

    Grouping on all columns aggregates partially on every map task, so even
    a line repeated in a large share of the rows ships one row per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def check_version_overlaps(products: DataFrame) -> DataFrame:
    """Pairs of source product versions that claim the same days, with the first and last day they share."""
    pairs = overlapping_periods(products, "prd_key", "prd_id", "prd_start_dt", "prd_end_dt")
    return pairs.withColumnsRenamed({"first_id": "first_prd_id", "second_id": "second_prd_id"})


@dataclass(frozen=True)
class CheckInputs:
    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    star: Star
    as_of: dt.date = DEFAULT_AS_OF


# Checks that list values for a person to read rather than faults.
INFORMATIONAL_CHECKS = ("check_code_domains", "check_product_key_alignment")

CHECKS: dict[str, Callable[[CheckInputs], DataFrame]] = {
    "check_duplicate_keys": lambda i: check_duplicate_keys(i.silver),
    "check_untrimmed_text": lambda i: check_untrimmed_text(i.silver),
    "check_code_domains": lambda i: check_code_domains(i.silver),
    "check_product_key_alignment": lambda i: check_product_key_alignment(i.silver),
    "check_product_cost": lambda i: check_product_cost(i.bronze, i.silver),
    "check_validity_period": lambda i: check_validity_period(i.bronze, i.silver),
    "check_date_order": lambda i: check_date_order(i.silver),
    "check_orphans": lambda i: check_all_orphans(i.silver),
    "check_raw_date_range": lambda i: check_date_range(i.bronze["crm_sales_details"]),
    "check_sales_arithmetic": lambda i: check_sales_arithmetic(i.bronze, i.silver),
    "check_birth_dates": lambda i: check_birth_dates(i.bronze, i.silver, i.as_of),
    "check_surrogate_keys": lambda i: check_surrogate_keys(i.star),
    "check_star_integrity": lambda i: check_star_integrity(i.star),
}


def quality_summary(inputs: CheckInputs) -> DataFrame:
    """One row per check: (check_name, violations, status).

    Every check is reduced to a one-row count and the counts are unioned,
    so the whole summary is a single Spark job.  Status is 'info' for the
    informational checks, else 'pass' when nothing was found and 'fail'
    otherwise.
    """
    parts = []
    for name, check in CHECKS.items():
        count = check(inputs).agg(F.count(F.lit(1)).alias("violations"))
        if name in INFORMATIONAL_CHECKS:
            status: Column = F.lit("info")
        else:
            status = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("fail"))
        parts.append(count.select(F.lit(name).alias("check_name"), "violations", status.alias("status")))
    return _union(parts)


# Reference SQL (DuckDB dialect) over the bronze tables (registered under
# their own names) and the silver and star tables, after a first
# named subquery; tests compare the checks above with them.


def _key_sql(table: str, key: str, name: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count "
        f"FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    )


CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _key_sql("silver_customers", "cst_id", "customers.cst_id"),
        _key_sql("silver_products", "prd_id", "products.prd_id"),
        _key_sql("silver_sales", "sls_prd_key", "sales.sls_prd_key"),
        _key_sql("silver_demographics", "cid", "demographics.cid"),
    ]
)


def _untrimmed_sql(table: str, col: str, name: str) -> str:
    return f"SELECT '{name}' AS check_name, {col} AS value, count(*) AS \"rows\" FROM {table} WHERE {col} <> trim({col}) GROUP BY {col}"


CHECK_UNTRIMMED_TEXT_SQL = "\nUNION ALL\n".join(
    [
        _untrimmed_sql("silver_customers", "cst_firstname", "customers.cst_firstname"),
        _untrimmed_sql("silver_customers", "cst_lastname", "customers.cst_lastname"),
        _untrimmed_sql("silver_customers", "cst_gndr", "customers.cst_gndr"),
        _untrimmed_sql("silver_sales", "sls_ord_num", "sales.sls_ord_num"),
        _untrimmed_sql("silver_categories", "cat", "categories.cat"),
        _untrimmed_sql("silver_categories", "subcat", "categories.subcat"),
        _untrimmed_sql("silver_categories", "maintenance", "categories.maintenance"),
    ]
)

CHECK_CODE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{name}' AS check_name, {col} AS value FROM {table}"
    for table, col, name in [
        ("silver_customers", "cst_gndr", "customers.cst_gndr"),
        ("silver_customers", "cst_marital_status", "customers.cst_marital_status"),
        ("silver_products", "prd_line", "products.prd_line"),
        ("silver_demographics", "gen", "demographics.gen"),
        ("silver_locations", "cntry", "locations.cntry"),
    ]
)

CHECK_PRODUCT_KEY_ALIGNMENT_SQL = """
SELECT prd_id, prd_key FROM silver_products
WHERE upper(rtrim(prd_key)) IN (SELECT upper(rtrim(sls_prd_key)) FROM silver_sales WHERE sls_prd_key IS NOT NULL)
"""

CHECK_PRODUCT_COST_SQL = """
SELECT 'bronze' AS layer, prd_id, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
UNION ALL
SELECT 'silver', prd_id, prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0
"""

CHECK_VALIDITY_PERIOD_SQL = """
SELECT 'bronze' AS layer, prd_id, CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(prd_end_dt AS DATE) AS prd_end_dt
FROM crm_prd_info WHERE CAST(prd_end_dt AS DATE) < CAST(prd_start_dt AS DATE)
UNION ALL
SELECT 'silver', prd_id, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt
"""

CHECK_DATE_ORDER_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

CHECK_ORPHANS_SQL = """
SELECT 'sales_product' AS check_name, sls_prd_key AS child_key, count(*) AS "rows" FROM silver_sales s
WHERE sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key)))
GROUP BY sls_prd_key
UNION ALL
SELECT 'sales_customer', CAST(sls_cust_id AS VARCHAR), count(*) FROM silver_sales s
WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
GROUP BY sls_cust_id
UNION ALL
SELECT 'demographics_customer', cid, count(*) FROM silver_demographics d
WHERE cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid)))
GROUP BY cid
"""

CHECK_RAW_DATE_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS \"rows\" FROM crm_sales_details "
    f"WHERE {c} IS NOT NULL AND ({c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > 20500101 OR {c} < 19000101) "
    f"GROUP BY {c}"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
)

_ARITHMETIC_FAULT_SQL = (
    "sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 "
    "OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price"
)

CHECK_SALES_ARITHMETIC_SQL = f"""
SELECT 'bronze' AS layer, sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_ARITHMETIC_FAULT_SQL}
UNION ALL
SELECT 'silver', sls_sales, sls_quantity, sls_price FROM silver_sales WHERE {_ARITHMETIC_FAULT_SQL}
ORDER BY layer, sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""

CHECK_BIRTH_DATES_SQL = """
SELECT DISTINCT 'bronze' AS layer, bdate FROM erp_cust_az12 WHERE bdate < DATE '1900-01-01' OR bdate > DATE '2026-01-01'
UNION ALL
SELECT DISTINCT 'silver', bdate FROM silver_demographics WHERE bdate < DATE '1900-01-01' OR bdate > DATE '2026-01-01'
"""

CHECK_SURROGATE_KEYS_SQL = """
SELECT 'dim_customers' AS relation, customer_key AS key_value, count(*) AS duplicate_count FROM dim_customers
GROUP BY customer_key HAVING count(*) > 1 OR customer_key IS NULL
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1 OR product_key IS NULL
"""

CHECK_REPEATED_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_STAR_INTEGRITY_SQL = """
SELECT order_number, product_key, customer_key, order_date, sales FROM fact_sales
WHERE product_key IS NULL OR customer_key IS NULL
"""

CHECK_SQL = {
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "check_untrimmed_text": CHECK_UNTRIMMED_TEXT_SQL,
    "check_code_domains": CHECK_CODE_DOMAINS_SQL,
    "check_product_key_alignment": CHECK_PRODUCT_KEY_ALIGNMENT_SQL,
    "check_product_cost": CHECK_PRODUCT_COST_SQL,
    "check_validity_period": CHECK_VALIDITY_PERIOD_SQL,
    "check_date_order": CHECK_DATE_ORDER_SQL,
    "check_orphans": CHECK_ORPHANS_SQL,
    "check_raw_date_range": CHECK_RAW_DATE_RANGE_SQL,
    "check_sales_arithmetic": CHECK_SALES_ARITHMETIC_SQL,
    "check_birth_dates": CHECK_BIRTH_DATES_SQL,
    "check_surrogate_keys": CHECK_SURROGATE_KEYS_SQL,
    "check_star_integrity": CHECK_STAR_INTEGRITY_SQL,
}

QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations, "
    + ("'info'" if name in INFORMATIONAL_CHECKS else "CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END")
    + f" AS status FROM ({sql}) AS found"
    for name, sql in CHECK_SQL.items()
)
