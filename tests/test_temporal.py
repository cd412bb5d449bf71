"""The version valid on a date, checked against a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakestar.operators.temporal import attach_valid_version


def _brute(lines, versions):
    out = []
    for key, day in lines:
        best = None
        for vkey, start, vid, end, cost in versions:
            if key is None or day is None or vkey is None or start is None or vkey.upper() != key.upper().rstrip():
                continue
            if start <= day and (end is None or day <= end):
                if best is None or (start, vid) > (best[0], best[1]):
                    best = (start, vid, cost)
        out.append((key, day, best[1] if best else None, best[2] if best else None))
    return sorted(out, key=str)


def test_versions_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.date(2020, 1, 1)
    versions = []
    for k in range(6):
        start = base
        for v in range(rng.randint(1, 4)):
            end = start + dt.timedelta(days=rng.randint(10, 60))
            versions.append((f"P{k}", start, k * 10 + v, end if v < 3 else None, rng.randint(1, 99)))
            start = end - dt.timedelta(days=rng.randint(-5, 5))
    versions.append((None, base, 999, None, 1))
    lines = [(rng.choice(["P0", "p1 ", "P2", "P5", "Q9", None]), base + dt.timedelta(days=rng.randint(-5, 200))) for _ in range(200)]
    lines.append(("P0", None))
    vdf = spark.createDataFrame(versions, "prd_key STRING, start DATE, prd_id BIGINT, end DATE, cost INT")
    ldf = spark.createDataFrame(lines, "k STRING, d DATE")
    got = attach_valid_version(
        ldf, vdf, F.upper(F.rtrim("k")), F.col("d"), F.upper(F.rtrim("prd_key")), "start", "end", "prd_id", ["prd_id", "cost"],
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(lines, versions)
