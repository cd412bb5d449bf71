"""Overlapping validity periods against a comparison of every pair, on versions made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from lakestar.plans.quality import check_version_overlaps

SCHEMA = "prd_id long, prd_key string, prd_start_dt date, prd_end_dt date"


def test_overlaps_match_every_pair(spark):
    rng = random.Random(22)

    def day():
        return None if rng.random() < 0.15 else dt.date(2019, 12, 20) + dt.timedelta(rng.randrange(400))

    rows = [(i, rng.choice(["A", "a", "B", "C", None]), day(), day()) for i in range(150)]
    rows += [(200, "Z", dt.date(1, 1, 1), None), (201, "Z", dt.date(9999, 12, 31), None), (202, "Z", dt.date(9999, 12, 31), dt.date(9999, 12, 31))]
    expected = set()
    for a, b in itertools.combinations(rows, 2):
        if a[1] is None or a[1] != b[1] or not (a[2] and b[2]):
            continue
        start, ends = max(a[2], b[2]), [x for x in (a[3], b[3]) if x]
        if all(x[3] is None or x[3] >= x[2] for x in (a, b)) and all(start <= end for end in ends):
            expected.add((a[1], a[0], b[0], start, min(ends, default=None)))
    found = [tuple(r) for r in check_version_overlaps(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 200
