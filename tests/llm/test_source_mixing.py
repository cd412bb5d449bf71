"""The mix of a corpus in which one domain is scarce, on a small table made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakestar.llm import source_mixing


def test_scarce_domain_is_repeated_to_meet_its_share(spark):
    rng = random.Random(14)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) + ("" if i % 10 else "&&&") for _ in range(60)) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    domains = docs.select("doc_id", F.when(F.col("doc_id") % 10 > 0, "good").otherwise("poor").alias("domain"))
    rows = source_mixing.mixing_rates(docs, domains, {"good": 0.5, "poor": 0.5}).collect()
    used = {d: sum(r.tokens * r.copies for r in rows if (r.doc_id % 10 > 0) == (d == "good")) for d in ("good", "poor")}
    assert used["good"] == pytest.approx(900 * 60, rel=0.02) and used["poor"] == pytest.approx(900 * 60, rel=0.02)
