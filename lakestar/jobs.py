"""Runnable jobs: each takes a session and the folder of source tables.

A job reads the six source tables (Parquet, one file per table, named after
the table) and returns the DataFrame its analysis produces; nothing is
collected.  Jobs over silver or gold first write what they need of the
warehouse for that folder - silver tables, the gold star and the reports, each
once per session and source folder - into the cluster's shared folder
(``spark.checkpoint.dir``), and every later job reads the stored Parquet
tables, as analysts would read a published warehouse.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.config import DEFAULT_AS_OF
from lakestar.plans import baskets, clusters, daily, estimates, explore, extracts, forecast, history, quality, reconciliation, reports, silver, subtotals, trends
from lakestar.plans.gold import Star
from lakestar.plans.incremental import refresh_with_extracts
from lakestar.plans.refresh import set_up_live, write_quality_summary
from lakestar.plans.warehouse import Warehouse
from lakestar.session import new_run_folder
from lakestar.sources.schemas import SOURCE_TABLES
from lakestar.sources.tables import read_extract_lines, read_sources, read_table, table_path

AS_OF = DEFAULT_AS_OF

_loaded: dict[tuple, Warehouse] = {}
_lock = threading.Lock()


def _source_version(spark: SparkSession, source_dir: str) -> Decimal:
    """A number that changes with the name, size or time of any source file; no file is opened."""
    files = spark.read.format("binaryFile").load([table_path(source_dir, t) for t in SOURCE_TABLES])
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]


def loaded_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    """The warehouse with silver loaded from ``source_dir``, and gold once a job has needed it.

    Built on first use in a session and reused until a source file changes, so
    the surrogate keys of every job agree.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), as_of, _source_version(spark, source_dir))
    with _lock:
        wh = _loaded.get(key)
        if wh is None:
            wh = _new_warehouse(spark)
            wh.init()
            wh.load_silver(uuid.uuid4().hex, as_of, bronze=read_sources(spark, source_dir))
            _loaded[key] = wh
        return wh


def published_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    """The loaded warehouse with all of gold published: the star and both reports."""
    wh = loaded_warehouse(spark, source_dir, as_of)
    with _lock:
        if not wh.location("gold", "fact_sales"):
            wh.publish_gold(as_of=as_of)
        return wh


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, "warehouse"), name=f"lakestar_{uuid.uuid4().hex[:8]}")


def star(spark: SparkSession, source_dir: str) -> Star:
    """The star alone; the reports are built when a job needs them."""
    wh = loaded_warehouse(spark, source_dir)
    with _lock:
        return wh.star() if wh.location("gold", "fact_sales") else wh.prepare_star()


def _silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return loaded_warehouse(spark, source_dir).silver()


def check_inputs(spark: SparkSession, source_dir: str) -> quality.CheckInputs:
    return quality.CheckInputs(bronze=read_sources(spark, source_dir), silver=_silver(spark, source_dir), star=star(spark, source_dir), as_of=AS_OF)


# -- silver -------------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_customers(read_table(spark, source_dir, "crm_cust_info"), AS_OF)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_products(read_table(spark, source_dir, "crm_prd_info"), AS_OF)


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.product_version_history(read_table(spark, source_dir, "crm_prd_info"), AS_OF)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_sales(read_table(spark, source_dir, "crm_sales_details"), AS_OF)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_demographics(read_table(spark, source_dir, "erp_cust_az12"), AS_OF)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_locations(read_table(spark, source_dir, "erp_loc_a101"), AS_OF)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"), AS_OF)


# -- gold ---------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).fact_sales


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_warehouse(spark, source_dir).table("gold", "report_customers")


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_warehouse(spark, source_dir).table("gold", "report_products")


def customer_report_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_report_by_segment(report_customers(spark, source_dir))


# -- exploration --------------------------------------------------------------


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(star(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_date_range(star(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_age_range(star(spark, source_dir), AS_OF)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.key_metrics(star(spark, source_dir))


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_counts(star(spark, source_dir))


def ordering_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.ordering_customers(star(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_country(star(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_gender(star(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(star(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_category(star(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_customer(star(spark, source_dir))


def quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.quantity_by_country(star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_products(star(spark, source_dir))


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.ranked_products(star(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.bottom_products(star(spark, source_dir))


def fewest_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.fewest_order_customers(star(spark, source_dir))


def most_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.most_order_customers(star(spark, source_dir))


def country_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.country_category_revenue(star(spark, source_dir))


# -- trends and segments ------------------------------------------------------


def seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.seasonality(star(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sales_trend(star(spark, source_dir), "month")


def yearly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sales_trend(star(spark, source_dir), "year")


def monthly_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_running_total(star(spark, source_dir), reset="month")


def cumulative_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cumulative_monthly_sales(star(spark, source_dir))


def yearly_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.yearly_cumulative(star(spark, source_dir))


def product_year_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.product_year_performance(star(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.category_share(star(spark, source_dir))


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cost_segments(star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customer_segments(star(spark, source_dir))


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_sales_by_category(star(spark, source_dir))


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.category_year_over_year(star(spark, source_dir))


def key_metrics_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.key_metrics_by_year(star(spark, source_dir))


# -- quality ------------------------------------------------------------------


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicate_keys(_silver(spark, source_dir))


def check_untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_untrimmed_text(_silver(spark, source_dir))


def check_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_code_domains(_silver(spark, source_dir))


def check_product_key_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_key_alignment(_silver(spark, source_dir))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    i = check_inputs(spark, source_dir)
    return quality.check_product_cost(i.bronze, i.silver)


def check_validity_period(spark: SparkSession, source_dir: str) -> DataFrame:
    i = check_inputs(spark, source_dir)
    return quality.check_validity_period(i.bronze, i.silver)


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_date_order(_silver(spark, source_dir))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_all_orphans(_silver(spark, source_dir))


def check_raw_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_date_range(read_table(spark, source_dir, "crm_sales_details"))


def check_sales_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    i = check_inputs(spark, source_dir)
    return quality.check_sales_arithmetic(i.bronze, i.silver)


def check_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    i = check_inputs(spark, source_dir)
    return quality.check_birth_dates(i.bronze, i.silver, AS_OF)


def check_repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_repeated_lines(read_table(spark, source_dir, "crm_sales_details"))


def check_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_surrogate_keys(star(spark, source_dir))


def check_star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_star_integrity(star(spark, source_dir))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check's violation count and status, also appended to the warehouse's quality table."""
    wh = loaded_warehouse(spark, source_dir)
    return write_quality_summary(wh, uuid.uuid4().hex, AS_OF, check_inputs(spark, source_dir))


# -- history, estimates and segments -------------------------------------------


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines with the product version valid on their order date."""
    sales = _silver(spark, source_dir)["crm_sales_details"]
    versions = silver.product_version_history(read_table(spark, source_dir, "crm_prd_info"), AS_OF)
    return history.with_valid_version(sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales"), versions, "sls_prd_key")


def product_version_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product version against what the current product is credited with."""
    tables, versions = _silver(spark, source_dir), product_version_history(spark, source_dir)
    return history.product_version_revenue(tables["crm_sales_details"], versions, tables["crm_prd_info"])


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per product and order year."""
    return history.product_profitability(_silver(spark, source_dir)["crm_sales_details"], product_version_history(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, for cross-selling."""
    return baskets.products_bought_together(read_table(spark, source_dir, "crm_sales_details"))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every difference in revenue between raw lines, silver, the fact and the customer report."""
    wh = published_warehouse(spark, source_dir)
    raw = read_table(spark, source_dir, "crm_sales_details")
    return reconciliation.revenue_reconciliation(raw, wh.silver()["crm_sales_details"], wh.star(), wh.table("gold", "report_customers"))


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_monthly_distinct_customers(_silver(spark, source_dir)["crm_sales_details"])


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_sales_quantiles_by_category(star(spark, source_dir))


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return clusters.customer_value_clusters(star(spark, source_dir), AS_OF)


# -- extract files ------------------------------------------------------------


def check_extract_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resent order lines that changed more than quantity and sales."""
    return extracts.changed_resends(read_extract_lines(spark, source_dir))


def extract_set_aside_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good extract lines kept out of the daily totals, with why."""
    return extracts.set_aside_lines(read_extract_lines(spark, source_dir))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to ship and late shipments per order month."""
    return trends.shipping_lead_times(star(spark, source_dir))


def customer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per first-order month and how many ordered again 3, 6 and 12 months later."""
    return trends.customer_retention_by_cohort(star(spark, source_dir))


def sales_extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.quarantined_lines(read_extract_lines(spark, source_dir))


def extract_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.extract_file_summary(read_extract_lines(spark, source_dir))


def upsert_sales_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the good extract lines into the CRM sales table, written to a new folder.

    The merged table becomes visible only once its folder is complete.
    """
    target = read_table(spark, source_dir, "crm_sales_details")
    rows = extracts.ingested_rows(read_extract_lines(spark, source_dir))
    folder = new_run_folder(spark, "crm_sales_details")
    extracts.merge_extract_sales(target, rows).write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


# -- layer loads --------------------------------------------------------------


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"), name=f"lakestar_{uuid.uuid4().hex[:8]}")
    wh.init()
    return wh


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the six source tables into a new silver layer; rows per silver table."""
    wh = _fresh_warehouse(spark)
    results = wh.load_silver(uuid.uuid4().hex, AS_OF, bronze=read_sources(spark, source_dir))
    return spark.createDataFrame([(r.table_name, r.rows_written) for r in results], "table_name STRING, rows BIGINT")


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the sources and publish the five gold relations; rows per relation."""
    wh = _fresh_warehouse(spark)
    run_id = uuid.uuid4().hex
    wh.load_silver(run_id, AS_OF, bronze=read_sources(spark, source_dir))
    counts = wh.publish_gold(run_id, AS_OF)
    return spark.createDataFrame(list(counts.items()), "relation STRING, rows BIGINT")


def sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return subtotals.sales_subtotals(star(spark, source_dir))


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.open_orders_by_day(_silver(spark, source_dir)["crm_sales_details"], AS_OF)


def active_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one summary of buyers per day, then answers every period from the stored summaries."""
    folder = new_run_folder(spark, "daily-buyers")
    daily.daily_buyers(_silver(spark, source_dir)["crm_sales_details"]).write.parquet(folder)
    return daily.active_customers(spark.read.parquet(folder))


def check_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_version_overlaps(read_table(spark, source_dir, "crm_prd_info"))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.sales_forecast(star(spark, source_dir))


# -- warehouse upkeep ---------------------------------------------------------


def warehouse_setup_live_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return set_up_live(_new_warehouse(spark), source_dir, AS_OF, "parquet")


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _new_warehouse(spark)
    wh.init()
    wh.load_bronze(source_dir, source_format="parquet", as_of=AS_OF)
    wh.load_silver(as_of=AS_OF)
    wh.publish_gold(as_of=AS_OF)
    return refresh_with_extracts(wh, read_extract_lines(spark, source_dir), AS_OF)
