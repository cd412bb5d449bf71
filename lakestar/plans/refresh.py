"""A whole warehouse refresh: bronze, silver, gold and the quality summary.

A refresh has a run id.  Each table load records itself in the load audit
log, so a refresh that stopped part way can be resumed: loads that already
succeeded in the run are skipped, a silver table is rebuilt when its bronze
table was reloaded, and gold is republished when any silver table was
reloaded (or gold was never published in the run).  Tables are replaced
only after their new folder is complete, so a stop never leaves a
half-written table visible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.config import DEFAULT_AS_OF
from lakestar.plans import quality
from lakestar.plans.warehouse import Warehouse
from lakestar.sources.schemas import SOURCE_TABLES


def check_inputs(wh: Warehouse, as_of: dt.date) -> quality.CheckInputs:
    bronze = {t: wh.table("bronze", t) for t in SOURCE_TABLES}
    return quality.CheckInputs(bronze=bronze, silver=wh.silver(), star=wh.star(), as_of=as_of)


def write_quality_summary(wh: Warehouse, run_id: str, as_of: dt.date, inputs: quality.CheckInputs | None = None) -> DataFrame:
    """Run every check and store the summary with its as-of date in the run's folder of the quality table.

    A run that is resumed replaces its summary.  ``inputs`` defaults to the warehouse's own bronze, silver and gold tables.
    """
    summary = quality.quality_summary(inputs or check_inputs(wh, as_of))
    folder = f"{wh.ops_root}/quality_summary/run_id={run_id}"
    summary.select(F.lit(as_of).alias("as_of"), "*").write.mode("overwrite").parquet(folder)
    return wh.spark.read.parquet(folder).drop("as_of")


def refresh(wh: Warehouse, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_id: str | None = None,
            resume: bool = False, source_format: str = "csv", reset: bool = False,
            paths: dict[str, str] | None = None) -> str:
    """Run (or resume) a refresh from source files to gold and the quality summary; return its run id.

    With ``resume`` and no ``run_id`` the most recent unfinished run is
    resumed; if there is none a new run starts.  ``paths`` names the source
    files of tables that are not at ``<source_dir>/<table>``.  Any load error is recorded
    in the audit log and raised.
    """
    wh.init(reset=reset)
    if run_id is None and resume:
        run_id = wh.unfinished_run()
    run_id = run_id or uuid.uuid4().hex
    done = wh._completed(run_id)
    steps = wh._steps_done(run_id)

    bronze = wh.load_bronze(source_dir, run_id, source_format, as_of, skip={k: v for k, v in done.items() if k[0] == "bronze"}, paths=paths)
    reloaded_bronze = {r.table_name for r in bronze if not r.skipped}
    silver_skip = {k: v for k, v in done.items() if k[0] == "silver" and k[1] not in reloaded_bronze}
    silver = wh.load_silver(run_id, as_of, skip=silver_skip)
    reloaded_silver = any(not r.skipped for r in silver)
    if reloaded_silver or "gold_publish" not in steps:
        wh.publish_gold(run_id, as_of)
    if reloaded_silver or "quality_summary" not in steps:
        write_quality_summary(wh, run_id, as_of)
        wh._record_step(run_id, "quality_summary", f"{wh.ops_root}/quality_summary", as_of)
    wh._record_step(run_id, "refresh_complete", None, as_of)
    return run_id


def load_audit_rows(wh: Warehouse, run_id: str) -> DataFrame:
    """The bronze and silver load records of one run (failed attempts included)."""
    return (
        wh.audit_log()
        .filter(F.col("run_id") == run_id)
        .select("layer", "table_name", "rows_written", "seconds", "status", "error_message")
    )


def set_up_live(wh: Warehouse, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, source_format: str = "csv") -> DataFrame:
    """Define an empty warehouse whose gold follows silver, then load bronze and silver.

    Returns a row per relation: its kind, its columns, and its rows before and after the loads.
    """
    wh.init()
    for layer in ("bronze", "silver"):
        wh.define_tables(layer)
    wh.create_live_gold(as_of)
    # Counted now: a plan would count the tables as they are when it runs.
    counted = wh.relation_counts()
    before = wh.spark.createDataFrame(counted.collect(), counted.schema).withColumnRenamed("rows", "rows_before")
    run_id = uuid.uuid4().hex
    wh.load_bronze(source_dir, run_id, source_format, as_of)
    wh.load_silver(run_id, as_of)
    after = wh.relation_counts().withColumnRenamed("rows", "rows_after")
    return wh.column_lists().join(before, ["layer", "relation"]).join(after, ["layer", "relation"])
