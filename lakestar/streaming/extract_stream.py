"""Streaming ingestion of daily sales extract files.

Extract files land as Parquet in a landing folder (one row per delivered
file line: file_name, arrived_at, line_no, line).  A Structured Streaming
query reads the folder, oldest file first and a bounded number of files per
micro-batch, and adds each batch's lines to three tables: good lines, bad lines
with their reason, and good lines that are late or undated.

Batch ``n`` writes only to its own ``batch_id=n`` folders, in overwrite mode,
and nothing stored before is touched.  A batch repeated after a failure thus
replaces its own output, and the query's checkpoint neither loses nor repeats a
file.  No line is remembered in streaming state: readers take each
(file_name, line_no) once and the latest copy of each order line with grouped
aggregates, so a file may be delivered again at any time.

:meth:`ExtractStream.compact` gathers the batches so far in one new folder,
each line once, to keep the number of files and repeated lines down.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.plans import extracts
from lakestar.sources.extracts import classify_lines, good_lines, latest_per_line
from lakestar.sources.schemas import BRONZE_DDL, EXTRACT_LINES_DDL, SALES_COLUMNS

LINE_DDL = "file_name STRING, line_no INT, arrived_at TIMESTAMP_NTZ"
TABLES = {
    "ingested": f"{BRONZE_DDL['crm_sales_details']}, {LINE_DDL}",
    "quarantine": f"{LINE_DDL}, line STRING, reason STRING",
    "set_aside": f"{BRONZE_DDL['crm_sales_details']}, {LINE_DDL}, order_date DATE",
}
COMPACTION_DDL = "last_batch BIGINT, location STRING"


@dataclass
class ExtractStream:
    """Incremental ingestion of the extract files landing in ``landing_dir``.

    All tables and the streaming checkpoint live under ``state_root``.
    """

    spark: SparkSession
    landing_dir: str
    state_root: str
    files_per_batch: int = 8
    late_after_days: int = extracts.LATE_AFTER_DAYS

    def path(self, table: str) -> str:
        return f"{self.state_root.rstrip('/')}/{table}"

    # -- stored tables -----------------------------------------------------

    def _read(self, path: str, ddl: str) -> DataFrame:
        """The table at ``path``, empty while nothing has been written there."""
        try:
            return self.spark.read.schema(ddl).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ddl)

    def _compacted(self) -> tuple[int, str | None]:
        """The last batch that a compaction holds, and its folder."""
        log = self._read(self.path("compactions"), COMPACTION_DDL)
        latest = log.agg(F.max(F.struct("last_batch", "location")).alias("c")).first().c
        return (latest.last_batch, latest.location) if latest else (-1, None)

    def _batches(self, table: str) -> DataFrame:
        return self._read(self.path(table), f"{TABLES[table]}, batch_id BIGINT")

    def _lines(self, table: str) -> DataFrame:
        """Stored lines of a table, each (file_name, line_no) once."""
        last_batch, location = self._compacted()
        stored = self._batches(table).filter(F.col("batch_id") > last_batch).drop("batch_id")
        if location:
            stored = stored.unionByName(self._read(f"{location}/{table}", TABLES[table]))
        rest = [c for c in stored.columns if c not in ("file_name", "line_no")]
        once = stored.groupBy("file_name", "line_no").agg(F.min(F.struct("arrived_at", *[c for c in rest if c != "arrived_at"])).alias("_line"))
        return once.select("file_name", "line_no", *[F.col(f"_line.{c}").alias(c) for c in rest])

    def ingested(self) -> DataFrame:
        """Good lines ingested so far, typed, with file_name, line_no and arrived_at."""
        return self._lines("ingested").select(*SALES_COLUMNS, "file_name", "line_no", "arrived_at")

    def quarantine(self) -> DataFrame:
        """Bad lines with the first rule that each failed."""
        return self._lines("quarantine").select("file_name", "line_no", "line", "reason")

    def set_aside(self) -> DataFrame:
        """Good lines that were late or undated, kept out of the daily totals."""
        return self._lines("set_aside").select(*SALES_COLUMNS, "file_name", "line_no", "arrived_at", "order_date")

    def daily_totals(self) -> DataFrame:
        """Sales, units, lines and distinct orders per order date of the latest on-time copies."""
        used, _ = extracts.split_on_time(self.ingested(), self.late_after_days)
        return extracts.daily_totals(latest_per_line(used))

    def lines_by_day(self) -> DataFrame:
        """Lines and sales of every output per day: order date for the totals, else the day of arrival."""
        sales = F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("sales")
        out = self.daily_totals().select(F.lit("daily_totals").alias("output"), F.col("order_date").alias("day"), F.col("order_lines").alias("lines"), sales)
        for table in TABLES:
            amount = F.lit(0) if table == "quarantine" else F.coalesce(F.sum("sls_sales"), F.lit(0))
            days = self._lines(table).groupBy(F.col("arrived_at").cast("date").alias("day"))
            counted = days.agg(F.count("*").alias("lines"), amount.cast("bigint").alias("sales"))
            out = out.unionByName(counted.select(F.lit(table).alias("output"), "day", "lines", "sales"))
        return out

    # -- writing -------------------------------------------------------------

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its own folders of the three tables."""
        classified = classify_lines(batch).persist()
        try:
            good = good_lines(classified)
            _, aside = extracts.split_on_time(good, self.late_after_days)
            bad = classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "arrived_at", "line", "reason")
            for table, rows in {"ingested": good, "quarantine": bad, "set_aside": aside}.items():
                rows.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    def compact(self) -> None:
        """Gather all batches but the last, which a restart may write again, in one new folder.

        Readers switch to it with the record written at the end.  Call it while no stream runs.
        """
        newest = self._batches("ingested").agg(F.max("batch_id")).first()[0]
        last_batch, location = self._compacted()
        if newest is None or newest - 1 <= last_batch:
            return
        folder = self.path(f"compacted/{uuid.uuid4().hex}")
        for table, ddl in TABLES.items():
            stored = self._batches(table).filter(F.col("batch_id").between(last_batch + 1, newest - 1)).drop("batch_id")
            if location:
                stored = stored.unionByName(self._read(f"{location}/{table}", ddl))
            stored.dropDuplicates(["file_name", "line_no"]).write.parquet(f"{folder}/{table}")
        self.spark.createDataFrame([(newest - 1, folder)], COMPACTION_DDL).write.mode("append").parquet(self.path("compactions"))

    def run_available(self) -> None:
        """Process every file in the landing folder, then stop (restartable)."""
        source = (
            self.spark.readStream.schema(EXTRACT_LINES_DDL)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing_dir)
        )
        query = (
            source.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
