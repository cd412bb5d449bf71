"""Gold as views shows what publishing gives, and follows silver at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestar import jobs
from lakestar.plans.refresh import set_up_live
from lakestar.plans.warehouse import GOLD_RELATIONS, Warehouse
from lakestar.session import new_run_folder
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def live(request, spark):
    folder = data_dir(request.param)
    wh = Warehouse(spark, new_run_folder(spark, "live"), name=f"live_{request.param.replace('.', '_')}")
    return folder, wh, set_up_live(wh, folder, jobs.AS_OF, "parquet").collect()


def test_setup_reports_every_relation(live):
    _, _, rows = live
    assert len(rows) == 17 and {r.rows_before for r in rows} == {0} and all(r.rows_after > 0 for r in rows)
    assert {(r.layer, r.kind) for r in rows} == {("bronze", "table"), ("silver", "table"), ("gold", "view")}


@pytest.mark.parametrize("relation", GOLD_RELATIONS)
def test_views_equal_what_is_published(spark, live, relation):
    folder, wh, _ = live
    published = jobs.published_warehouse(spark, folder).table("gold", relation)
    shown = wh.table("gold", relation)
    assert [(f.name, f.dataType) for f in shown.schema] == [(f.name, f.dataType) for f in published.schema]
    assert shown.exceptAll(published).isEmpty() and published.exceptAll(shown).isEmpty()


def test_silver_reload_shows_at_once_and_publishing_takes_over(spark, live):
    folder, wh, _ = live
    bronze = {t: wh.table("bronze", t) for t in wh.silver()}
    wh.load_silver(bronze=bronze | {"crm_sales_details": bronze["crm_sales_details"].limit(7)})
    assert wh.table("gold", "fact_sales").select("order_number").distinct().count() <= 7
    again = Warehouse(spark, wh.root, name=f"{wh.name}_again")
    again.init()
    assert {r.kind for r in again.list_tables().filter(F.col("layer") == "gold").collect()} == {"view"}
    again.publish_gold()
    assert {r.kind for r in again.list_tables().filter(F.col("layer") == "gold").collect()} == {"table"}
    again.create_live_gold(replace=True)
    assert again.table("gold", "fact_sales").count() == wh.table("gold", "fact_sales").count()
    again.init(reset=True)
    assert again.list_tables().count() == 0
