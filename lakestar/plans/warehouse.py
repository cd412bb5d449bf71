"""The warehouse: bronze, silver and gold layers stored as Parquet tables.

Each layer is a catalog namespace whose tables point at Parquet folders
under the warehouse root.  A table is replaced by writing a brand-new
folder and only then repointing the table, so a failed load never leaves a
half-written table visible and the previous version stays readable.

Every bronze and silver table load appends one row to the load audit log
(layer, table, rows, seconds, status, error, and the folder it wrote).  The
log is the durable record of a refresh: a restart reads it to skip loads
that already succeeded in the same run and to re-register tables in a new
session.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakestar.config import DEFAULT_AS_OF, RunSettings
from lakestar.plans import gold as gold_plans
from lakestar.plans import reports as report_plans
from lakestar.plans.live_gold import view_queries
from lakestar.plans.silver import SILVER_BUILDERS
from lakestar.sources.csv_source import count_blank_lines, read_source, split_rejects
from lakestar.sources.schemas import SOURCE_TABLES, bronze_schema
from lakestar.sources.tables import read_table

LAYERS = ("bronze", "silver", "gold")
GOLD_RELATIONS = ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products")

AUDIT_SCHEMA = (
    "run_id STRING, layer STRING, table_name STRING, rows_written BIGINT, seconds DOUBLE, "
    "status STRING, error_message STRING, location STRING, as_of DATE, logged_at TIMESTAMP_NTZ"
)
STEP_SCHEMA = (
    "run_id STRING, step STRING, status STRING, location STRING, as_of DATE, logged_at TIMESTAMP_NTZ"
)


class LoadFailed(RuntimeError):
    """A table load failed; the error has been recorded in the audit log."""


@dataclass
class LoadResult:
    layer: str
    table_name: str
    rows_written: int
    rows_rejected: int
    seconds: float
    location: str
    skipped: bool = False


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def spread_if_narrow(df: DataFrame, source: DataFrame) -> DataFrame:
    """Spread ``df`` evenly before it is written if its ``source`` is read by fewer tasks than there are cores.

    A source of many parts gives as many files by itself, without a shuffle of all rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if source.rdd.getNumPartitions() < cores else df


class Warehouse:
    """A bronze/silver/gold warehouse rooted at a shared folder.

    ``name`` prefixes the three catalog namespaces (``<name>_bronze`` ...),
    so several warehouses can live in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "lakestar", settings: RunSettings | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.settings = settings or RunSettings()
        self._gold_folder: str | None = None
        # Folder and row counts of a written star that waits for its reports.
        self._prepared: tuple[str, dict[str, int]] | None = None
        #: Folders of the table copies that this object wrote.
        self.written: list[str] = []

    # -- namespaces and tables -------------------------------------------------

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    @property
    def ops_root(self) -> str:
        return f"{self.root}/_ops"

    def init(self, reset: bool = False) -> None:
        """Create the three namespaces and register the tables of earlier loads.

        With ``reset`` the layers start empty: their tables are dropped from
        the catalog (the tables are external, so their folders stay where
        they are) and the log records the reset, so that no later session
        registers earlier loads again.
        """
        for layer in LAYERS:
            ns = self.namespace(layer)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.root}/{layer}'")
            if reset:
                for t in self.spark.catalog.listTables(ns):
                    if not t.isTemporary:
                        self._drop(layer, t.name)
        if reset:
            self._record_step(uuid.uuid4().hex, "reset", None, DEFAULT_AS_OF)
        self._register_from_log()

    def _is_view(self, layer: str, relation: str) -> bool:
        name = self.qualified(layer, relation)
        return self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "VIEW"

    def _drop(self, layer: str, relation: str) -> None:
        kind = "VIEW" if self._is_view(layer, relation) else "TABLE"
        self.spark.sql(f"DROP {kind} IF EXISTS {self.qualified(layer, relation)}")

    def gold_is_live(self) -> bool:
        """Whether gold is views over silver."""
        return self._is_view("gold", "fact_sales")

    def create_live_gold(self, as_of: dt.date = DEFAULT_AS_OF, replace: bool = False) -> None:
        """Make the five gold relations views over the silver tables, which must exist.

        Any later load of silver then shows in gold at once, without publishing.
        Gold relations that exist are left alone unless ``replace`` is set.
        ``as_of`` is the day on which the reports' ages and spans end.
        """
        for relation, query in view_queries(self.namespace("silver"), self.namespace("gold"), as_of).items():
            if replace:
                self._drop("gold", relation)
            if not self.spark.catalog.tableExists(self.qualified("gold", relation)):
                self.spark.sql(f"CREATE VIEW {self.qualified('gold', relation)} AS {query}")
        if self.gold_is_live():
            self._gold_folder = None
            self._record_step(uuid.uuid4().hex, "live_gold", None, as_of)

    def define_tables(self, layer: str, run_id: str = "defined") -> None:
        """Register the six typed tables of a bronze or silver layer, empty, where none exists yet.

        Silver schemas are those the cleansing produces from the declared
        bronze schemas, so the two can never drift apart.
        """
        for table in SOURCE_TABLES:
            if self.spark.catalog.tableExists(self.qualified(layer, table)):
                continue
            empty = self.spark.createDataFrame([], bronze_schema(table))
            if layer == "silver":
                empty = SILVER_BUILDERS[table](empty, DEFAULT_AS_OF)
            location, _ = self.write_version(empty, layer, table, run_id)
            self._point(layer, table, location)

    def _point(self, layer: str, table: str, location: str) -> None:
        """Register ``layer.table`` at ``location``, repointing it if it exists."""
        if layer == "silver":
            self._prepared = None
        name = self.qualified(layer, table)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def table(self, layer: str, table: str) -> DataFrame:
        """A relation of the warehouse; gold relations all come from one publication.

        The publication is the one recorded when this object last called
        :meth:`init` or published gold itself.
        """
        if layer == "gold" and self._gold_folder:
            return self.spark.read.parquet(f"{self._gold_folder}/{table}")
        return self.spark.table(self.qualified(layer, table))

    def location(self, layer: str, relation: str) -> str | None:
        """The folder that readers of a relation see; None for a view and a relation that doesn't exist."""
        if layer == "gold" and self._gold_folder:
            return f"{self._gold_folder}/{relation}"
        name = self.qualified(layer, relation)
        if not self.spark.catalog.tableExists(name) or self._is_view(layer, relation):
            return None
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first().data_type

    def write_parquet(self, df: DataFrame, location: str, label: str) -> int:
        """Write ``df`` as Parquet to a new folder and return the rows written."""
        obs = Observation(f"rows_{label}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(location)
        self.written.append(location)
        return int(obs.get["rows"])

    def write_version(self, df: DataFrame, layer: str, table: str, run_id: str) -> tuple[str, int]:
        """Write ``df`` to a new folder for ``layer.table``; return (folder, rows written)."""
        location = f"{self.root}/{layer}/{table}/{run_id}-{uuid.uuid4().hex[:8]}"
        return location, self.write_parquet(df, location, f"{layer}_{table}")

    # -- audit log -------------------------------------------------------------

    def _append(self, rows: list[tuple], schema: str, table: str) -> None:
        self.spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{self.ops_root}/{table}")

    def read_ops(self, table: str, schema: str) -> DataFrame:
        """One of the warehouse's own logs; empty if nothing was recorded yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.ops_root}/{table}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def audit_log(self) -> DataFrame:
        """Every recorded table load, all runs."""
        return self.read_ops("load_audit_log", AUDIT_SCHEMA)

    def steps_log(self) -> DataFrame:
        """Recorded refresh steps (gold publish, quality summary, completion), all runs."""
        return self.read_ops("refresh_steps", STEP_SCHEMA)

    def _record(self, run_id: str, result: LoadResult | None, layer: str, table: str, seconds: float, error: str | None, as_of: dt.date) -> None:
        if error is None and result is not None:
            row = (run_id, layer, table, result.rows_written, seconds, "success", None, result.location, as_of, _now())
        else:
            row = (run_id, layer, table, 0, seconds, "failed", error, None, as_of, _now())
        self._append([row], AUDIT_SCHEMA, "load_audit_log")

    def _record_step(self, run_id: str, step: str, location: str | None, as_of: dt.date) -> None:
        self._append([(run_id, step, "success", location, as_of, _now())], STEP_SCHEMA, "refresh_steps")

    def _since_reset(self, log: DataFrame) -> DataFrame:
        """Records of a log that no reset followed."""
        reset = self.steps_log().filter(F.col("step") == "reset").agg(F.max("logged_at")).first()[0]
        return log if reset is None else log.filter(F.col("logged_at") > F.lit(reset).cast("timestamp_ntz"))

    def _completed(self, run_id: str) -> dict[tuple[str, str], str]:
        """(layer, table) -> folder of the loads that succeeded in ``run_id``."""
        done = (
            self._since_reset(self.audit_log())
            .filter((F.col("run_id") == run_id) & (F.col("status") == "success"))
            .select("layer", "table_name", "location", "logged_at")
            .collect()
        )
        latest: dict[tuple[str, str], tuple] = {}
        for r in done:
            key = (r.layer, r.table_name)
            if key not in latest or r.logged_at > latest[key][1]:
                latest[key] = (r.location, r.logged_at)
        return {k: v[0] for k, v in latest.items()}

    def _steps_done(self, run_id: str) -> dict[str, str | None]:
        rows = self._since_reset(self.steps_log()).filter(F.col("run_id") == run_id).select("step", "location").collect()
        return {r.step: r.location for r in rows}

    def _register_from_log(self) -> None:
        """Point every table at the folder of its latest successful load (new sessions)."""
        latest = (
            self._since_reset(self.audit_log())
            .filter(F.col("status") == "success")
            .groupBy("layer", "table_name")
            .agg(F.max_by("location", "logged_at").alias("location"))
            .collect()
        )
        for r in latest:
            if not self.spark.catalog.tableExists(self.qualified(r.layer, r.table_name)):
                self._point(r.layer, r.table_name, r.location)
        steps = self._since_reset(self.steps_log()).filter(F.col("step").isin("gold_publish", "live_gold"))
        gold = steps.orderBy(F.desc("logged_at")).first()
        self._gold_folder = gold.location if gold else None
        if self._gold_folder:
            self._point_gold()
        elif gold:
            self.define_tables("silver")
            self.create_live_gold(gold.as_of)

    def _point_gold(self) -> None:
        """Point the five gold tables of the catalog at the recorded publication."""
        for rel in GOLD_RELATIONS:
            if self._is_view("gold", rel):
                self._drop("gold", rel)
            self._point("gold", rel, f"{self._gold_folder}/{rel}")

    def unfinished_run(self) -> str | None:
        """The most recent run that started but never completed, if any."""
        started = self._since_reset(self.audit_log()).groupBy("run_id").agg(F.max("logged_at").alias("t"))
        finished = self.steps_log().filter(F.col("step") == "refresh_complete").select("run_id")
        pending = started.join(finished, "run_id", "left_anti").orderBy(F.col("t").desc()).limit(1).collect()
        return pending[0].run_id if pending else None

    # -- table loads -----------------------------------------------------------

    def _load(self, run_id: str, layer: str, table: str, build: Callable[[], tuple[DataFrame, Callable[[], int]]], as_of: dt.date) -> LoadResult:
        start = time.perf_counter()
        try:
            df, rejected = build()
            location, rows = self.write_version(df, layer, table, run_id)
            rejects = rejected()
            if rejects > self.settings.max_rejects:
                raise LoadFailed(f"{layer}.{table}: {rejects} rows rejected, more than {self.settings.max_rejects}")
            self._point(layer, table, location)
            result = LoadResult(layer, table, rows, rejects, time.perf_counter() - start, location)
        except Exception as exc:
            self._record(run_id, None, layer, table, time.perf_counter() - start, f"{type(exc).__name__}: {exc}", as_of)
            raise LoadFailed(f"{layer}.{table} failed: {exc}") from exc
        self._record(run_id, result, layer, table, result.seconds, None, as_of)
        return result

    def switch(self, run_id: str, load: LoadResult, as_of: dt.date) -> None:
        """Make a written copy the one that readers see, and record its load."""
        self._point(load.layer, load.table_name, load.location)
        self._record(run_id, load, load.layer, load.table_name, load.seconds, None, as_of)

    def load_bronze(self, source_dir: str, run_id: str | None = None, source_format: str = "csv", as_of: dt.date = DEFAULT_AS_OF, skip: dict | None = None,
                    paths: dict[str, str] | None = None) -> list[LoadResult]:
        """Load the six source tables into bronze, replacing each after a successful read.

        ``source_format`` 'csv' reads ``<source_dir>/<table>`` as comma-separated
        files with a header (rejects counted, more than ``max_rejects`` fail the
        table); 'parquet' reads ``<source_dir>/<table>.parquet``.  ``paths`` names the
        comma-separated file, or folder of files, of any table kept elsewhere.
        """
        run_id = run_id or uuid.uuid4().hex
        skip = skip or {}
        results = []
        for table in SOURCE_TABLES:
            if ("bronze", table) in skip:
                results.append(LoadResult("bronze", table, -1, 0, 0.0, skip[("bronze", table)], skipped=True))
                continue

            def build(table: str = table):
                if source_format == "csv":
                    path = (paths or {}).get(table, f"{source_dir}/{table}")
                    good, counter = split_rejects(read_source(self.spark, path, bronze_schema(table)), table)
                    return good, lambda: counter.rows_rejected + count_blank_lines(self.spark, path)
                return read_table(self.spark, source_dir, table), lambda: 0

            results.append(self._load(run_id, "bronze", table, build, as_of))
        return results

    def load_silver(self, run_id: str | None = None, as_of: dt.date = DEFAULT_AS_OF, skip: dict | None = None, bronze: dict[str, DataFrame] | None = None) -> list[LoadResult]:
        """Cleanse the six bronze tables into silver, one table at a time.

        ``bronze`` may supply the input tables directly (for example source
        Parquet read in place); by default the bronze layer is read.
        """
        run_id = run_id or uuid.uuid4().hex
        skip = skip or {}
        results = []
        for table, clean in SILVER_BUILDERS.items():
            if ("silver", table) in skip:
                results.append(LoadResult("silver", table, -1, 0, 0.0, skip[("silver", table)], skipped=True))
                continue
            source = bronze[table] if bronze is not None else self.table("bronze", table)

            def build(clean=clean, source=source):
                return spread_if_narrow(clean(source, as_of), source), lambda: 0

            results.append(self._load(run_id, "silver", table, build, as_of))
        return results

    def silver(self) -> dict[str, DataFrame]:
        return {t: self.table("silver", t) for t in SOURCE_TABLES}

    def star(self) -> gold_plans.Star:
        return gold_plans.Star(
            fact_sales=self.table("gold", "fact_sales"),
            dim_customers=self.table("gold", "dim_customers"),
            dim_products=self.table("gold", "dim_products"),
        )

    def prepare_star(self, run_id: str | None = None) -> gold_plans.Star:
        """Write the star from silver without publishing it, for work that needs no reports.

        :meth:`publish_gold` adds the reports to it.  It is written once, and again after silver has changed.
        """
        if self._prepared is None:
            folder, counts = self._new_gold_folder(run_id or uuid.uuid4().hex), {}
            self._write_star(self.silver(), self._gold_writer(folder, counts))
            self._prepared = folder, counts
        folder, _ = self._prepared
        return gold_plans.Star(**{rel: self.spark.read.parquet(f"{folder}/{rel}") for rel in ("fact_sales", "dim_customers", "dim_products")})

    def publish_gold(self, run_id: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, int]:
        """Build the star and both reports from silver and replace the five gold relations together.

        Dimensions are written first, then the fact is built over the written
        dimensions, then the reports over the written star - all in one new
        folder.  One log record then makes that folder the published one; the
        catalog's tables follow, and :meth:`init` completes that after a stop.
        """
        run_id = run_id or uuid.uuid4().hex
        star = self.prepare_star(run_id)
        (folder, counts), self._prepared = self._prepared, None
        self._write_reports(star, as_of, self._gold_writer(folder, counts))
        self._publish(run_id, folder, as_of)
        return counts

    def replace_gold(self, run_id: str, as_of: dt.date, relations: Callable[[Callable[[DataFrame, str], DataFrame]], None]) -> dict[str, int]:
        """Replace the five gold relations together by what ``relations`` writes; return their rows.

        It is given a function that writes a DataFrame as a relation and returns the written table.
        """
        folder, counts = self._new_gold_folder(run_id), {}
        relations(self._gold_writer(folder, counts))
        self._publish(run_id, folder, as_of)
        return counts

    def _new_gold_folder(self, run_id: str) -> str:
        return f"{self.root}/gold/{run_id}-{uuid.uuid4().hex[:8]}"

    def _gold_writer(self, folder: str, counts: dict[str, int]) -> Callable[[DataFrame, str], DataFrame]:
        def write(df: DataFrame, rel: str) -> DataFrame:
            counts[rel] = self.write_parquet(df, f"{folder}/{rel}", f"gold_{rel}")
            return self.spark.read.parquet(f"{folder}/{rel}")

        return write

    def _publish(self, run_id: str, folder: str, as_of: dt.date) -> None:
        self._record_step(run_id, "gold_publish", folder, as_of)
        self._gold_folder = folder
        self._point_gold()

    # The two dimensions are independent, and so are the two reports: each
    # pair is built and written as concurrent Spark jobs.

    def _write_star(self, silver: dict[str, DataFrame], write: Callable[[DataFrame, str], DataFrame]) -> None:
        with ThreadPoolExecutor(max_workers=2) as pool:
            customers_job = pool.submit(
                lambda: write(
                    gold_plans.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
                    "dim_customers",
                )
            )
            products_job = pool.submit(
                lambda: write(gold_plans.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), "dim_products")
            )
            customers, products = customers_job.result(), products_job.result()
        write(gold_plans.fact_sales(silver["crm_sales_details"], products, customers, self.settings.broadcast_rows), "fact_sales")

    def _write_reports(self, star: gold_plans.Star, as_of: dt.date, write: Callable[[DataFrame, str], DataFrame]) -> None:
        with ThreadPoolExecutor(max_workers=2) as pool:
            report_jobs = [
                pool.submit(lambda: write(report_plans.report_customers(star, as_of), "report_customers")),
                pool.submit(lambda: write(report_plans.report_products(star, as_of), "report_products")),
            ]
            for job in report_jobs:
                job.result()

    # -- listings --------------------------------------------------------------

    def list_tables(self) -> DataFrame:
        """Relations of the three layers with their layer and kind ('table' or 'view')."""
        rows = []
        for layer in LAYERS:
            for t in self.spark.catalog.listTables(self.namespace(layer)):
                if t.isTemporary:
                    continue
                kind = "view" if (t.tableType or "").upper() == "VIEW" else "table"
                rows.append((layer, t.name, kind))
        return self.spark.createDataFrame(rows, "layer STRING, relation STRING, kind STRING")

    def list_columns(self, layer: str, relation: str) -> DataFrame:
        """Columns of one relation: 1-based ordinal, name and Spark SQL type."""
        schema = self.table(layer, relation).schema
        rows = [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(schema.fields)]
        return self.spark.createDataFrame(rows, "ordinal INT, column_name STRING, data_type STRING")

    def column_lists(self) -> DataFrame:
        """Every relation with its kind and its columns in order, as 'name TYPE' joined by commas."""
        rows = []
        for r in self.list_tables().collect():
            fields = self.table(r.layer, r.relation).schema.fields
            rows.append((*r, ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in fields)))
        return self.spark.createDataFrame(rows, "layer STRING, relation STRING, kind STRING, column_list STRING")

    def relation_counts(self) -> DataFrame:
        """Row count of every stored relation, as (layer, relation, rows).

        Counts come from the audit log for bronze and silver and from a scan
        for gold, all combined in one DataFrame.
        """
        parts = []
        for layer in LAYERS:
            for t in self.spark.catalog.listTables(self.namespace(layer)):
                if t.isTemporary:
                    continue
                parts.append(
                    self.table(layer, t.name).agg(F.count(F.lit(1)).alias("rows")).select(
                        F.lit(layer).alias("layer"), F.lit(t.name).alias("relation"), "rows"
                    )
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
