"""Bronze CSV loads, atomic replacement, refresh, restart and the audit log."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from lakestar.plans.refresh import load_audit_rows, refresh
from lakestar.plans.warehouse import LoadFailed, Warehouse, spread_if_narrow
from lakestar.sources.csv_source import read_source, split_rejects, write_source_csv
from lakestar.sources.schemas import SOURCE_TABLES, bronze_schema
from lakestar.sources.tables import read_table
from tests.conftest import data_dir


def _folder() -> str:
    return tempfile.mkdtemp(prefix="lakestar-wh-test-")


def _warehouse(spark, root=None) -> Warehouse:
    return Warehouse(spark, root or _folder(), name=f"t_{uuid.uuid4().hex[:8]}")


def _stage_sources(spark, scale="sf0.001", leave_out=()):
    folder = _folder()
    for table in SOURCE_TABLES:
        if table not in leave_out:
            write_source_csv(read_table(spark, data_dir(scale), table), f"{folder}/{table}")
    return folder


def test_csv_reader_keeps_spaces_and_rejects_bad_rows(spark):
    folder = _folder()
    path = os.path.join(folder, "prd.csv")
    # Made-up product rows with CRLF endings, an empty field, a padded code and a bad id.
    with open(path, "w", newline="") as fh:
        fh.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n")
        fh.write("1,AB-CD-P1,Pack,,R ,2020-01-01 00:00:00,\r\n")
        fh.write("x2,AB-CD-P2,Tent,5,M,2020-01-01 00:00:00,\r\n")
        fh.write("3,AB-CD-P3,Lamp,5,M\r\n")
    good, counter = split_rejects(read_source(spark, path, bronze_schema("crm_prd_info")), "prd")
    rows = good.collect()
    assert counter.rows_rejected == 2 and counter.rows_loaded == 1
    assert len(rows) == 1 and rows[0].prd_cost is None and rows[0].prd_line == "R " and rows[0].prd_end_dt is None


def test_bronze_load_counts_and_reload_gives_same_tables(spark):
    sources = _stage_sources(spark)
    wh = _warehouse(spark)
    wh.init()
    first = {r.table_name: (r.rows_written, r.rows_rejected) for r in wh.load_bronze(sources)}
    expected = {t: read_table(spark, data_dir("sf0.001"), t).count() for t in SOURCE_TABLES}
    assert first == {t: (n, 0) for t, n in expected.items()}
    before = sorted((tuple(r) for r in wh.table("bronze", "crm_sales_details").collect()), key=str)
    wh.load_bronze(sources)
    assert sorted((tuple(r) for r in wh.table("bronze", "crm_sales_details").collect()), key=str) == before


def test_failed_load_keeps_previous_table_and_is_audited(spark):
    sources = _stage_sources(spark)
    wh = _warehouse(spark)
    wh.init()
    wh.load_bronze(sources)
    before = wh.table("bronze", "erp_loc_a101").count()
    broken = _folder()
    for t in SOURCE_TABLES:
        spark.read.text(f"{sources}/{t}").write.text(f"{broken}/{t}")
    # Eleven rows with a field count that does not fit the schema, more than the limit of ten.
    bad_file = ["cid,cntry"] + [f"CU-{i},X,extra" for i in range(11)]
    spark.createDataFrame([(line,) for line in bad_file], "value STRING").coalesce(1).write.mode("append").text(f"{broken}/erp_loc_a101")
    with pytest.raises(LoadFailed):
        wh.load_bronze(broken, run_id="broken")
    assert wh.table("bronze", "erp_loc_a101").count() == before
    failed = wh.audit_log().filter((F.col("run_id") == "broken") & (F.col("status") == "failed")).collect()
    assert [r.table_name for r in failed] == ["erp_loc_a101"] and failed[0].rows_written == 0 and "rejected" in failed[0].error_message


def _contents(wh: Warehouse) -> dict:
    out = {}
    for layer, tables in (("bronze", SOURCE_TABLES), ("silver", SOURCE_TABLES), ("gold", ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"))):
        for t in tables:
            df = wh.table(layer, t)
            cols = [c for c in df.columns if c != "dwh_create_date"]
            out[(layer, t)] = sorted((tuple(r) for r in df.select(*cols).collect()), key=str)
    return out


def test_refresh_twice_and_restart_give_the_same_warehouse(spark):
    sources = _stage_sources(spark)
    full = _warehouse(spark)
    run = refresh(full, sources)
    audit = load_audit_rows(full, run).collect()
    assert len(audit) == 12 and all(r.status == "success" and r.error_message is None and r.seconds >= 0 for r in audit)
    counts = {(r.layer, r.relation): r.rows for r in full.relation_counts().collect()}
    assert len(counts) == 17
    contents = _contents(full)
    refresh(full, sources)
    assert _contents(full) == contents

    partial = _stage_sources(spark, leave_out=("erp_loc_a101",))
    resumed = _warehouse(spark)
    with pytest.raises(LoadFailed):
        refresh(resumed, partial)
    write_source_csv(read_table(spark, data_dir("sf0.001"), "erp_loc_a101"), f"{partial}/erp_loc_a101")
    run2 = refresh(resumed, partial, resume=True)
    log = load_audit_rows(resumed, run2).collect()
    assert sum(1 for r in log if r.status == "failed") == 1
    assert sum(1 for r in log if r.layer == "bronze" and r.status == "success") == 6
    assert _contents(resumed) == contents
    assert {(r.layer, r.relation): r.rows for r in resumed.relation_counts().collect()} == counts


def test_listing_tables_and_columns(spark):
    wh = _warehouse(spark)
    refresh(wh, _stage_sources(spark))
    listed = {(r.layer, r.relation, r.kind) for r in wh.list_tables().collect()}
    assert len(listed) == 17 and ("gold", "fact_sales", "table") in listed
    cols = [tuple(r) for r in wh.list_columns("gold", "dim_customers").collect()]
    assert cols[0] == (1, "customer_key", "BIGINT") and cols[-1] == (10, "create_date", "DATE")


def test_reset_unregisters_tables_but_keeps_their_files(spark):
    sources = _stage_sources(spark)
    wh = _warehouse(spark)
    wh.init()
    wh.load_bronze(sources, run_id="first")
    location = wh.audit_log().filter(F.col("table_name") == "erp_px_cat_g1v2").first().location
    wh.init(reset=True)
    assert wh.list_tables().count() == 0
    Warehouse(spark, wh.root, name=wh.name).init()
    assert wh.list_tables().count() == 0
    assert spark.read.parquet(location).count() == read_table(spark, data_dir("sf0.001"), "erp_px_cat_g1v2").count()


def test_restart_after_a_stop_inside_silver(spark, monkeypatch):
    from lakestar.plans import warehouse as warehouse_module

    sources = _stage_sources(spark)
    full = _warehouse(spark)
    refresh(full, sources)
    expected = _contents(full)

    def stopped(df, as_of):
        raise RuntimeError("stopped for the test")

    builders = dict(warehouse_module.SILVER_BUILDERS)
    monkeypatch.setitem(warehouse_module.SILVER_BUILDERS, "crm_sales_details", stopped)
    resumed = _warehouse(spark)
    with pytest.raises(LoadFailed):
        refresh(resumed, sources)
    monkeypatch.setitem(warehouse_module.SILVER_BUILDERS, "crm_sales_details", builders["crm_sales_details"])
    run = refresh(resumed, sources, resume=True)
    log = load_audit_rows(resumed, run).collect()
    done_twice = [r.table_name for r in log if r.status == "success" and r.layer == "silver" and r.table_name in ("crm_cust_info", "crm_prd_info")]
    assert sorted(done_twice) == ["crm_cust_info", "crm_prd_info"]
    assert _contents(resumed) == expected


def test_defined_tables_are_typed_and_empty(spark):
    wh = _warehouse(spark)
    wh.init()
    wh.define_tables("bronze")
    wh.define_tables("silver")
    assert wh.table("bronze", "crm_sales_details").schema == bronze_schema("crm_sales_details")
    silver_sales = wh.table("silver", "crm_sales_details")
    assert silver_sales.count() == 0
    assert dict(silver_sales.dtypes)["sls_order_dt"] == "date" and dict(silver_sales.dtypes)["dwh_create_date"] == "timestamp_ntz"


def test_source_file_named_by_path_with_dates_alone_and_blank_lines(spark):
    sources = _stage_sources(spark, leave_out=("crm_prd_info",))
    path = os.path.join(_folder(), "products of the day.csv")
    # Made-up product rows: dates without a time, and two lines that hold nothing.
    with open(path, "w", newline="") as fh:
        fh.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n")
        fh.write("1,AB-CD-P1,Pack,5,R ,2020-01-01,2020-12-31\r\n\r\n")
        fh.write("2,AB-CD-P1,Pack,6,R ,2021-01-01,\r\n  \r\n")
    wh = _warehouse(spark)
    wh.init()
    results = {r.table_name: r for r in wh.load_bronze(sources, paths={"crm_prd_info": path})}
    assert (results["crm_prd_info"].rows_written, results["crm_prd_info"].rows_rejected) == (2, 2)
    assert [str(r.prd_start_dt) for r in wh.table("bronze", "crm_prd_info").orderBy("prd_id").collect()] == ["2020-01-01 00:00:00", "2021-01-01 00:00:00"]


def test_gold_switches_with_one_record(spark, monkeypatch):
    sources = _stage_sources(spark)
    wh = _warehouse(spark)
    refresh(wh, sources)
    point = Warehouse._point

    def stops_half_way(self, layer, table, location):
        if layer == "gold" and table == "fact_sales":
            raise RuntimeError("stopped for the test")
        point(self, layer, table, location)

    monkeypatch.setattr(Warehouse, "_point", stops_half_way)
    with pytest.raises(RuntimeError):
        wh.publish_gold("stopped")
    monkeypatch.undo()
    reader = Warehouse(spark, wh.root, name=wh.name)
    reader.init()
    for rel in ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"):
        assert all("/stopped-" in f for f in reader.table("gold", rel).inputFiles())
        assert all("/stopped-" in f for f in spark.table(reader.qualified("gold", rel)).inputFiles())


def test_resumed_run_stores_its_quality_summary_once(spark, monkeypatch):
    sources = _stage_sources(spark)
    wh = _warehouse(spark)
    record = Warehouse._record_step

    def stops_before_summary_step(self, run_id, step, location, as_of):
        if step == "quality_summary":
            raise RuntimeError("stopped for the test")
        record(self, run_id, step, location, as_of)

    monkeypatch.setattr(Warehouse, "_record_step", stops_before_summary_step)
    with pytest.raises(RuntimeError):
        refresh(wh, sources)
    monkeypatch.undo()
    refresh(wh, sources, resume=True)
    assert spark.read.parquet(f"{wh.ops_root}/quality_summary").count() == 13


def test_only_narrow_sources_are_shuffled_before_writing(spark):
    cores = spark.sparkContext.defaultParallelism
    for parts, shuffled in ((1, True), (cores, False)):
        source = spark.range(0, 100, 1, parts)
        plan = spread_if_narrow(source.select(F.col("id") + 1), source)._jdf.queryExecution().toString()
        assert ("RebalancePartitions" in plan) == shuffled


def test_source_files_are_written_compressed_and_read_back_whole(spark):
    table, folder = read_table(spark, data_dir("sf0.001"), "crm_sales_details"), f"{_folder()}/sales"
    write_source_csv(table, folder)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)
    good, _ = split_rejects(read_source(spark, folder, bronze_schema("crm_sales_details")), "sales")
    assert good.exceptAll(table).isEmpty() and table.exceptAll(good).isEmpty()


def test_tables_are_stored_with_strong_compression(spark):
    wh = _warehouse(spark)
    location, rows = wh.write_version(spark.range(10), "silver", "numbers", "run")
    assert rows == 10
    assert all(f.endswith(".zstd.parquet") for f in os.listdir(location) if f.startswith("part-"))
