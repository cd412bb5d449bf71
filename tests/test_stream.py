"""The extract stream: restartable, no line twice, totals equal the batch computation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakestar.plans import extracts
from lakestar.sources.tables import read_extract_lines
from lakestar.streaming.extract_stream import ExtractStream
from tests.conftest import data_dir


class StopsAfterWriting(ExtractStream):
    """A stream that stops once it has written its second batch, before Spark records the progress."""

    def write_batch(self, batch, batch_id):
        super().write_batch(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")


def _land(lines, folder, months):
    for month in months:
        part = lines.filter(F.trunc(F.col("arrived_at").cast("date"), "MM") == F.lit(month))
        part.repartition(3, "file_name").write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stopped_stream_resumes_and_matches_batch(spark):
    lines = read_extract_lines(spark, data_dir("sf0.001"))
    months = [r.m for r in lines.select(F.trunc(F.col("arrived_at").cast("date"), "MM").alias("m")).distinct().orderBy("m").collect()]
    landing = tempfile.mkdtemp(prefix="lakestar-landing-")
    state = tempfile.mkdtemp(prefix="lakestar-stream-")
    _land(lines, landing, months[:3])
    with pytest.raises(StreamingQueryException):
        StopsAfterWriting(spark, landing, state, files_per_batch=2).run_available()
    stream = ExtractStream(spark, landing, state, files_per_batch=2)
    stream.run_available()
    before = stream.lines_by_day()
    counted = _rows(before)
    stream.compact()
    assert stream._compacted()[0] >= 1
    assert _rows(stream.lines_by_day()) == counted

    _land(lines, landing, months[3:])
    # A file delivered again later must not add its lines twice.
    lines.filter(F.col("file_name") == lines.first().file_name).write.mode("append").parquet(landing)
    stream.run_available()
    stream.compact()

    assert _rows(stream.ingested()) == _rows(extracts.ingested_rows(lines))
    assert _rows(stream.quarantine()) == _rows(extracts.quarantined_lines(lines))
    assert _rows(stream.daily_totals()) == _rows(extracts.daily_sales_from_extracts(lines))
    assert stream.set_aside().count() == extracts.set_aside_lines(lines).count()


def test_nothing_landed_yet_reads_as_empty(spark):
    stream = ExtractStream(spark, tempfile.mkdtemp(prefix="lakestar-landing-"), tempfile.mkdtemp(prefix="lakestar-stream-"))
    stream.compact()
    assert stream.lines_by_day().count() == 0


def test_readers_run_without_python(spark):
    stream = ExtractStream(spark, tempfile.mkdtemp(prefix="lakestar-landing-"), tempfile.mkdtemp(prefix="lakestar-stream-"))
    plan = stream.daily_totals()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
