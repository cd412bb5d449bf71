"""Dense surrogate keys: 1 to N in the global order under any partitioning and skew."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestar.operators.keys import sort_spec, with_surrogate_key


def _expected(df, order):
    return df.select(F.row_number().over(Window.orderBy(*sort_spec(df, order))).alias("k"), *df.columns)


def test_keys_are_dense_and_follow_order_with_nulls_and_a_hot_key(spark):
    # A third of the rows share one id; NULL ids sort first.
    rows = [(7, f"n{i % 5}", i % 3) for i in range(300)] + [(i, f"n{i}", 0) for i in range(600)] + [(None, "z", 1), (None, "a", 2)]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, v INT").repartition(13)
    keyed = with_surrogate_key(df, "k", ["id"])
    got = sorted(tuple(r) for r in keyed.collect())
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(tuple(r) for r in _expected(df, ["id"]).collect())
    assert [r[1:] for r in got] == [r[1:] for r in expected]


def test_keys_do_not_depend_on_input_partitioning(spark):
    rows = [(i % 37, f"x{i % 11}") for i in range(500)]
    base = spark.createDataFrame(rows, "id INT, s STRING")
    a = sorted(tuple(r) for r in with_surrogate_key(base.repartition(1), "k", ["id"]).collect())
    b = sorted(tuple(r) for r in with_surrogate_key(base.repartition(9, "s"), "k", ["id"]).collect())
    assert a == b


def test_empty_input(spark):
    df = spark.createDataFrame([], "id INT")
    assert with_surrogate_key(df, "k", ["id"]).collect() == []


def test_no_single_partition_exchange_over_the_rows(spark, capsys):
    df = spark.range(1000).withColumn("g", F.col("id") % 7)
    keyed = with_surrogate_key(df, "k", ["g"])
    keyed.explain()
    plan = capsys.readouterr().out
    # The rows meet the per-range offsets in a broadcast join; only the tiny
    # offsets table passes through a single partition.
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
