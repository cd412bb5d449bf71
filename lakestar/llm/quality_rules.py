"""Quality rules whose cutoffs come with a limit on wrongly rejected documents.

Each rule rejects a document when one share (of symbols, capitals, repeated
words and so on) exceeds a cutoff.  Cutoffs are learned per stratum, by default
per language, from documents labelled good or bad:

* a cutoff is *certified* when an exact binomial test shows, on the labelled
  good documents, that it rejects at most ``max_false_rejection / rules`` of them;
* cutoffs are tested from the laxest to the strictest and testing stops at the
  first failure, which needs no correction between cutoffs; the error level is
  divided by the number of strata times rules, which corrects for those;
* of the certified cutoffs the one that rejects most bad documents for the
  fewest good ones is taken.

With too few labels nothing is certified, and the rule then rejects nothing.
Only a histogram per stratum and rule reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.columns import free_name
from lakestar.llm.text_statistics import text_statistics

#: Each rule's share, as counts of the text statistics: part and whole.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

#: Shares are compared in steps of one thousandth.
STEPS = 1000

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Cutoffs:
    """Largest accepted share per stratum and rule, in steps; ``STEPS`` accepts all."""

    by_stratum: dict[str, dict[str, int]]


def _share(stats: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.floor(F.least(stats[part] * STEPS / F.greatest(stats[whole], F.lit(1)), F.lit(STEPS))).cast("int")


def base_failed(stats: Column) -> Column:
    """Too short, or mostly made of repeated passages."""
    return (stats["n_words"] < MIN_WORDS) | (stats["n_repeat_words"] * 100 > stats["n_words"] * MAX_REPEAT_PERCENT)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - i + 1) / i) + np.log(p / (1 - p)))]) + n * np.log1p(-p)
    top = logs.max()
    return float(min(1.0, np.exp(top) * np.exp(logs - top).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, error: float, good_cost: float) -> int:
    """The best certified cutoff for one rule, from histograms over the steps 0 to ``STEPS``."""
    n = int(good.sum())
    rejected_good = n - np.cumsum(good)
    rejected_bad = bad.sum() - np.cumsum(bad)
    certified = []
    for cutoff in range(STEPS - 1, -1, -1):
        k = int(rejected_good[cutoff])
        if certified and k == rejected_good[certified[-1]]:
            certified.append(cutoff)
        elif n and k <= limit * n and binomial_tail(k, n, limit) <= error:
            certified.append(cutoff)
        else:
            break
    if not certified:
        return STEPS
    gain = rejected_bad[certified] - good_cost * rejected_good[certified]
    if gain.max() <= 0:
        return STEPS
    best = np.flatnonzero(gain == gain.max())
    return certified[best[len(best) // 2]]


def fit_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    good_cost: float = 20.0,
) -> Cutoffs:
    """Learn cutoffs from the documents that ``labels`` (doc_id, quality) marks 1 or 0.

    A document with several labels counts as good only if all say so; null
    labels are left out.  Documents that fail the base rules are not used.
    """
    marks = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    stats = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), text_statistics(F.col("text")).alias("stats"))
    shares = F.array(*[F.struct(F.lit(r).alias("rule"), _share(F.col("stats"), r).alias("step")) for r in RULES])
    rows = (
        stats.filter(~base_failed(F.col("stats")))
        .select("doc_id", F.coalesce("stratum", F.lit("")).alias("stratum"), shares.alias("shares"))
        .join(marks, "doc_id")
        .select("stratum", "good", F.inline("shares"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum(F.when(F.col("good") >= 1, 1).otherwise(0)).alias("good"), F.count("*").alias("all"))
        .collect()
    )
    counts: dict[tuple[str, str], np.ndarray] = {}
    for r in rows:
        table = counts.setdefault((r.stratum, r.rule), np.zeros((2, STEPS + 1), np.int64))
        table[:, r.step] += (r.good, r["all"] - r.good)
    out: dict[str, dict[str, int]] = {}
    for (name, rule), (good, bad) in counts.items():
        cutoff = choose_cutoff(good, bad, max_false_rejection / len(RULES), error / len(counts), good_cost)
        out.setdefault(name, {})[rule] = cutoff
    return Cutoffs(out)


def judge(docs: DataFrame, cutoffs: Cutoffs, stratum: str = "lang") -> DataFrame:
    """Add the column ``stats`` (text statistics), ``base_failed`` and ``kept`` to each document.

    Columns of ``docs`` with these names are replaced.  A null or empty text has
    no words and fails.  A stratum without learned cutoffs has only the base rules.
    """
    stats = F.col("stats")
    name = free_name(docs, "stratum")
    judged = docs.withColumn(name, F.coalesce(F.col(stratum).cast("string"), F.lit(""))).withColumn(
        "stats", text_statistics(F.col("text"))
    )
    passed = F.lit(True)
    for rule in RULES:
        pairs = [F.lit(x) for s, c in sorted(cutoffs.by_stratum.items()) if c.get(rule, STEPS) < STEPS for x in (s, c[rule])]
        if pairs:
            passed &= _share(stats, rule) <= F.coalesce(F.create_map(*pairs)[F.col(name)], F.lit(STEPS))
    failed = base_failed(stats)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & passed).drop(name)


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass the rules, with the columns they came with."""
    text, group = docs["text"], docs[stratum]
    name = free_name(docs, "verdict")
    cutoffs = fit_cutoffs(docs, labels, stratum)
    plain = docs.select(F.struct("*").alias(name), text.alias("text"), group.alias(stratum))
    return judge(plain, cutoffs, stratum).filter("kept").select(f"{name}.*")
