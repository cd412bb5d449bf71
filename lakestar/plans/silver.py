"""Silver layer: cleansed copies of the six bronze tables.

Every function takes a bronze DataFrame and the run's as-of date and returns
the silver DataFrame, stamped with ``dwh_create_date``.  Customers and
products are deduplicated (one shuffle each, aggregated map-side first); the
other four tables are row-by-row projections with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.config import DEFAULT_AS_OF
from lakestar.functions.codes import (
    COUNTRY_NAMES,
    ERP_GENDER_LABELS,
    GENDER_LABELS,
    MAINTENANCE_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
    decode,
)
from lakestar.functions.semantics import as_of_literal, audit_stamp
from lakestar.operators.cleanse import (
    close_validity,
    keep_latest,
    parse_int_dates,
    repair_cost,
    repair_sales_and_price,
    split_product_key,
    standardize_codes,
    strip_key_prefix,
    strip_key_separator,
    trim_columns,
)

# Customers created on or before this date carry a placeholder date and are dropped.
PLACEHOLDER_CREATE_DATE = dt.date(1900, 1, 1)


def clean_customers(crm_cust_info: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest record per customer id, undated records dropped, names trimmed, codes decoded.

    The latest record has the greatest create date (NULL lowest); ties go to
    the greatest key, then names and codes.  All NULL ids form one group.
    The date filter runs after the choice, so a customer whose latest record
    is undated disappears even if an older record was dated.
    """
    latest = keep_latest(
        crm_cust_info,
        keys=["cst_id"],
        order=["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    dated = latest.filter(F.col("cst_create_date") > F.lit(PLACEHOLDER_CREATE_DATE))
    cleaned = trim_columns(dated, ["cst_firstname", "cst_lastname"])
    cleaned = standardize_codes(cleaned, "cst_marital_status", MARITAL_LABELS)
    cleaned = standardize_codes(cleaned, "cst_gndr", GENDER_LABELS)
    return cleaned.select(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        "cst_create_date",
        audit_stamp(as_of).alias("dwh_create_date"),
    )


def _product_columns(df: DataFrame, as_of: dt.date, end: F.Column) -> DataFrame:
    split = split_product_key(df, "prd_key", "cat_id")
    split = repair_cost(split, "prd_cost")
    return split.select(
        "prd_id",
        "cat_id",
        "prd_key",
        F.trim("prd_nm").alias("prd_nm"),
        F.col("prd_cost").cast("int").alias("prd_cost"),
        decode(F.col("prd_line"), PRODUCT_LINE_LABELS).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        end.alias("prd_end_dt"),
        audit_stamp(as_of).alias("dwh_create_date"),
    )


def clean_products(crm_prd_info: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One current row per raw product key (latest start, ties to the highest id).

    The key is split into category id and product number, the name trimmed,
    the cost repaired and the line decoded.  The source end date is not
    trusted and is discarded: the kept row is open-ended.
    """
    current = keep_latest(crm_prd_info, keys=["prd_key"], order=["prd_start_dt", "prd_id"])
    return _product_columns(current, as_of, F.lit(None).cast("date"))


def product_version_history(crm_prd_info: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every product version, each closed the day before the next version of its key starts.

    Versions of a raw key are ordered by start date, ties by id.  The last
    version stays open.  Columns match :func:`clean_products`.
    """
    closed = close_validity(crm_prd_info, ["prd_key"], "prd_start_dt", "_closed_end", tiebreak=["prd_id"])
    return _product_columns(closed, as_of, F.col("_closed_end"))


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def clean_sales(crm_sales_details: DataFrame, as_of: dt.date = DEFAULT_AS_OF, strict_dates: bool = True) -> DataFrame:
    """Order lines with parsed dates and repaired sales and price; no row is dropped.

    Integer dates become DATE (0, NULL or a length other than 8 gives NULL;
    an impossible date fails the job unless ``strict_dates`` is False).
    Sales and price are repaired in one projection from the original values.
    """
    parsed = parse_int_dates(crm_sales_details, SALES_DATE_COLUMNS, strict=strict_dates)
    repaired = repair_sales_and_price(parsed)
    return repaired.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *SALES_DATE_COLUMNS,
        "sls_sales",
        "sls_quantity",
        "sls_price",
        audit_stamp(as_of).alias("dwh_create_date"),
    )


def clean_demographics(erp_cust_az12: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Legacy NAS prefix stripped, future birth dates nulled, gender decoded."""
    stripped = strip_key_prefix(erp_cust_az12, "cid", "NAS")
    return stripped.select(
        "cid",
        F.when(F.col("bdate") > as_of_literal(as_of), F.lit(None).cast("date")).otherwise(F.col("bdate")).alias("bdate"),
        decode(F.col("gen"), ERP_GENDER_LABELS).alias("gen"),
        audit_stamp(as_of).alias("dwh_create_date"),
    )


def clean_locations(erp_loc_a101: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Hyphens removed from customer numbers, country codes expanded, blanks as N/A."""
    stripped = strip_key_separator(erp_loc_a101, "cid", "-")
    trimmed = F.trim(F.col("cntry"))
    blank = trimmed.isNull() | (trimmed == "")
    country = F.when(blank, F.lit("N/A")).otherwise(decode(F.col("cntry"), COUNTRY_NAMES, trimmed))
    return stripped.select("cid", country.alias("cntry"), audit_stamp(as_of).alias("dwh_create_date"))


def clean_categories(erp_px_cat_g1v2: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Category names trimmed; maintenance Y/N decoded, other spellings kept untrimmed."""
    trimmed = trim_columns(erp_px_cat_g1v2, ["cat", "subcat"])
    return trimmed.select(
        "id",
        "cat",
        "subcat",
        decode(F.col("maintenance"), MAINTENANCE_LABELS, F.col("maintenance")).alias("maintenance"),
        audit_stamp(as_of).alias("dwh_create_date"),
    )


SILVER_BUILDERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, keyed by source table name."""
    return {name: build(bronze[name], as_of) for name, build in SILVER_BUILDERS.items()}
