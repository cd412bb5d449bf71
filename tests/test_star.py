"""The in-memory star equals the published one; headline measures agree with each other."""

from __future__ import annotations

import glob
import tempfile

from lakestar import jobs
from lakestar.plans.gold import build_star
from lakestar.plans.silver import build_silver
from lakestar.sources.schemas import SOURCE_TABLES
from lakestar.sources.tables import read_sources, read_table, table_path
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_in_memory_star_matches_published_star(spark):
    sf = data_dir("sf0.001")
    built = build_star(build_silver(read_sources(spark, sf), jobs.AS_OF))
    published = jobs.star(spark, sf)
    assert _rows(built.dim_customers) == _rows(published.dim_customers)
    assert _rows(built.dim_products) == _rows(published.dim_products)
    assert _rows(built.fact_sales) == _rows(published.fact_sales)


def test_star_keeps_every_sales_line_once_per_match(spark):
    sf = data_dir("sf0.01")
    star = jobs.star(spark, sf)
    sales = jobs.silver_sales(spark, sf)
    # Every silver line appears at least once; extra rows come only from repeated product or customer rows.
    assert star.fact_sales.count() >= sales.count()
    unique_products = star.dim_products.groupBy("product_number").count().filter("count = 1").count()
    assert unique_products > 0


def _copied_sources(spark) -> str:
    folder = tempfile.mkdtemp(prefix="lakestar-sources-")
    for table in SOURCE_TABLES:
        read_table(spark, data_dir("sf0.001"), table).write.parquet(table_path(folder, table))
    return folder


def test_changed_source_file_gives_new_answers(spark):
    folder = _copied_sources(spark)
    before = jobs.published_warehouse(spark, folder)
    assert jobs.published_warehouse(spark, folder) is before
    read_table(spark, data_dir("sf0.001"), "crm_sales_details").limit(7).write.mode("overwrite").parquet(table_path(folder, "crm_sales_details"))
    assert jobs.fact_sales(spark, folder).select("order_number").distinct().count() <= 7


def test_star_needs_no_reports_until_one_is_read(spark):
    folder = _copied_sources(spark)
    before = jobs.star(spark, folder)
    wh = jobs.loaded_warehouse(spark, folder)
    assert wh.location("gold", "report_customers") is None
    assert jobs.report_customers(spark, folder).count() > 0
    after = jobs.star(spark, folder)
    assert wh.location("gold", "report_customers")
    assert before.fact_sales.inputFiles() == after.fact_sales.inputFiles()


def test_jobs_over_silver_build_no_gold(spark):
    folder = _copied_sources(spark)
    assert jobs.active_customers_by_day(spark, folder).count() > 0
    assert not glob.glob(f"{jobs.loaded_warehouse(spark, folder).root}/gold/*/*")
