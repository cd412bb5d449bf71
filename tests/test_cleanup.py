"""Clean-up removes old copies and nothing that is read or was written by others."""

from __future__ import annotations

from lakestar.plans.cleanup import CopyStore, remove_superseded
from lakestar.plans.warehouse import GOLD_RELATIONS, Warehouse
from lakestar.session import new_run_folder
from lakestar.sources.tables import read_sources
from tests.conftest import data_dir


def _load(wh, folder):
    wh.load_bronze(folder, source_format="parquet")
    wh.load_silver()
    wh.publish_gold()


def test_old_copies_go_and_the_copy_in_use_stays(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "cleanup"), name="cleanup")
    wh.init()
    _load(wh, folder)
    in_use = wh.location("silver", "crm_prd_info")
    _load(wh, folder)
    # Readers go back to the first copy of one table.
    wh._point("silver", "crm_prd_info", in_use)
    for run in wh.audit_log().select("run_id").distinct().collect():
        wh._record_step(run.run_id, "refresh_complete", None, None)
    rows = {(r.layer, r.relation): r for r in remove_superseded(wh).collect()}
    assert len(rows) == 12 + len(GOLD_RELATIONS)
    kept = rows.pop(("silver", "crm_prd_info"))
    assert (kept.copies_before, kept.copies_after, kept.bytes_freed) == (2, 2, 0)
    assert {(r.copies_before, r.copies_after) for r in rows.values()} == {(2, 1)} and min(r.bytes_freed for r in rows.values()) > 0
    for table, source in read_sources(spark, folder).items():
        assert rows["bronze", table].rows == source.count() == wh.table("bronze", table).count()
    assert {r.bytes_freed for r in remove_superseded(wh).collect()} == {0}


def test_copies_of_other_sessions_are_left(spark):
    folder = data_dir("sf0.001")
    first = Warehouse(spark, new_run_folder(spark, "cleanup"), name="others")
    first.init()
    first.load_silver(bronze=read_sources(spark, folder))
    second = Warehouse(spark, first.root, name="others")
    second.init()
    second.load_silver(bronze=read_sources(spark, folder))
    second.publish_gold()
    second._record_step("x", "refresh_complete", None, None)
    remove_superseded(second).collect()
    assert len(CopyStore(second).copies("silver", "crm_sales_details")) == 2
