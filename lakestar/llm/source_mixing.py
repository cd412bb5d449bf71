"""Sampling rates that bring a corpus to target shares of its domains.

A document need not belong to one domain.  A classifier, learned from a table of
labelled documents, gives each document its chances of being in every domain.
Rates, the expected number of times each document is used, are then fitted by
projected-gradient least squares: they stay at or above zero, the expected tokens
of each domain meet its target, and among all such rates they stay close to one.
Steps are scaled by the curvature and projected after they are added up, which
meets the targets in a few steps even where domains are hard to tell apart.

The classifier sees a few binned measures of a text, so documents fall into a
bounded number of cells with the same chances and hence the same rate.  Every
gradient step is one small sum over cells, whatever the size of the corpus.  A
cell's chances are the shares of domains among its labelled documents, blended
with naive Bayes estimates where those are few.

All of it is built-in Spark SQL functions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.columns import free_name
from lakestar.session import shared_root

#: Upper ends of the bins of each measure; a last bin holds the rest.
BINS = {
    "symbols": (0.002, 0.02, 0.1),
    "capitals": (0.05, 0.15, 0.5),
    "variety": (0.1, 0.25, 0.45, 0.7),
}

#: Bins of the number of different words of a text that tell of a domain.
TELLING_BINS = (0.5, 1.5, 4.5)

#: Labelled documents whose words are counted, and telling words kept per domain.
SAMPLE_DOCS = 5000
TELLING_WORDS = 40

#: Labelled documents that the naive Bayes estimate of a cell counts for.
PRIOR_DOCS = 5

#: Gradient steps at most; how strongly rates are drawn to one; and the share of
#: all tokens by which a domain may miss its target.
STEPS = 60
PULL = 1e-6
MISS = 1e-4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """Words that tell domains apart, and log chances by domain, measure and bin."""

    domains: list[str]
    telling: dict[str, list[str]]
    priors: dict[str, float]
    chances: dict[tuple[str, str, int], float]


def _words(text: Column) -> Column:
    return F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"[\x20\x09-\x0D]+")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it stands in the result."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _binned(value: Column, edges: tuple[float, ...]) -> Column:
    return _once(value, lambda v: sum(((v > edge).cast("int") for edge in edges), F.lit(0)))


def _measures(telling: dict[str, list[str]]) -> dict[str, tuple[float, ...]]:
    """All measures and their bins."""
    return BINS | {f"telling_{i}": TELLING_BINS for i in range(len(telling))}


def measure(docs: DataFrame, telling: dict[str, list[str]]) -> DataFrame:
    """Tokens (words) and the bins of each document: the columns of ``docs``, tokens, and one per measure.

    The measures leave a generator of one row each, across which Spark does not
    copy expressions, so that each text is taken apart once however often they are used.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))

    def measures(words: Column, different: Column) -> Column:
        n = F.size(words)
        values = {
            "symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")) / chars,
            "capitals": F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) / chars,
            "variety": F.size(different) / F.greatest(n, F.lit(1)) * F.least(F.lit(1.0), F.sqrt(n / 200)),
        }
        for i, known in enumerate(telling.values()):
            values[f"telling_{i}"] = F.size(F.array_intersect(different, F.split(F.lit(" ".join(known)), " ")))
        tokens = F.when(F.trim(text) == "", 0).otherwise(n).cast("bigint").alias("tokens")
        return F.struct(tokens, *[_binned(values[k], edges).alias(k) for k, edges in _measures(telling).items()])

    row = _once(_words(F.col("text")), lambda words: _once(F.array_distinct(words), lambda different: measures(words, different)))
    return docs.select("*", F.inline(F.array(row)))


def telling_words(labelled: DataFrame) -> dict[str, list[str]]:
    """For each domain, words that stand in many of its documents and hardly in others.

    ``labelled`` has text and domain.
    """
    sizes = {r.domain: r["count"] for r in labelled.groupBy("domain").count().collect()}
    word = F.explode(F.array_distinct(_words(F.col("text")))).alias("word")
    counted = labelled.select("domain", word).groupBy("word").pivot("domain", sorted(sizes)).count().na.fill(0)
    share = {domain: F.col(f"`{domain}`") / size for domain, size in sizes.items()}
    tells = {
        domain: (F.col(f"`{domain}`") >= 5) & (own > 20 * F.greatest(F.lit(0.0), F.lit(0.0), *[o for d, o in share.items() if d != domain]))
        for domain, own in share.items()
    }
    telling = counted.filter(reduce(or_, tells.values(), F.lit(False)) & (F.length("word") > 0)).checkpoint()
    found = {
        domain: [r.word for r in telling.filter(tells[domain]).orderBy(share[domain].desc(), "word").limit(TELLING_WORDS).collect()]
        for domain in sizes
    }
    return {domain: words for domain, words in sorted(found.items()) if words}


def fit_domains(docs: DataFrame, labels: DataFrame) -> tuple[DomainModel, DataFrame, DataFrame]:
    """The model, the measures (doc_id, tokens and bins) of every document, and labelled documents by cell.

    ``labels`` has doc_id and domain; null domains are left out, and of several
    labels the smallest counts.
    """
    marks = labels.filter("domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    plain = docs.select("doc_id", "text")
    sampled = marks.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)
    telling = telling_words(plain.join(F.broadcast(sampled), "doc_id"))
    measures = _measures(telling)
    measured = measure(plain, telling).drop("text").checkpoint()
    bins = measured.join(marks, "doc_id")
    rows = (
        bins.select("domain", F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), F.col(k).alias("bin")) for k in measures])).alias("m"))
        .groupBy("domain", "m.measure", "m.bin")
        .count()
        .collect()
    )
    sizes: dict[str, int] = {}
    for r in rows:
        sizes[r.domain] = sizes.get(r.domain, 0) + r["count"] / len(measures)
    seen = {(r.domain, r.measure, r.bin): r["count"] for r in rows}
    total = sum(sizes.values())
    chances = {
        (d, m, b): math.log((seen.get((d, m, b), 0) + 0.1) / (sizes[d] + 0.1 * (len(edges) + 1)))
        for d in sizes
        for m, edges in measures.items()
        for b in range(len(edges) + 1)
    }
    model = DomainModel(sorted(sizes), telling, {d: math.log(n / total) for d, n in sizes.items()}, chances)
    seen_in_cell = F.array(*[F.count_if(F.col("domain") == d) for d in model.domains]).alias("labelled")
    return model, measured, bins.groupBy(*measures).agg(seen_in_cell)


def domain_chances(model: DomainModel) -> Column:
    """Array of each domain's chance, in the order of ``model.domains``, from the measures' bins."""
    measures = _measures(model.telling)
    logs = []
    for d in model.domains:
        terms = [F.element_at(F.array(*[F.lit(model.chances[d, m, b]) for b in range(len(edges) + 1)]), F.col(m) + 1) for m, edges in measures.items()]
        logs.append(sum(terms, F.lit(model.priors[d])))
    scores = F.array(*logs)
    weights = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _blended(chances: Column, labelled: Column) -> Column:
    """Domain shares among a cell's labelled documents, with the estimated chances as prior."""
    total = F.aggregate(labelled, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return F.when(labelled.isNull(), chances).otherwise(F.zip_with(chances, labelled, lambda p, n: (n + PRIOR_DOCS * p) / (total + PRIOR_DOCS)))


def _rate(moved: np.ndarray) -> Column:
    """The rate of a cell, from the sum of all steps by domain."""
    along = sum((F.col("chances")[i] * float(m) for i, m in enumerate(moved)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 - along)


def _used(cells: DataFrame, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain, and how they answer to a step: a matrix over the cells in use."""
    k = len(moved)
    rated = cells.select("held", "chances", _rate(moved).alias("rate"))
    p = [F.col("chances")[i] for i in range(k)]
    tokens = [F.sum(F.col("held") * F.col("rate") * p[i]) for i in range(k)]
    answers = [F.sum(F.when(F.col("rate") > 0, F.col("held") * p[i] * p[j])) for i in range(k) for j in range(k)]
    row = np.array([x or 0.0 for x in rated.agg(*tokens, *answers).first()], float)
    return row[:k], row[k:].reshape(k, k)


def _fit_steps(cells: DataFrame, domains: list[str], shares: dict[str, float]) -> np.ndarray:
    """The sum of gradient steps, by domain, after which the mix has its target shares."""
    moved = np.zeros(len(domains))
    held, answers = _used(cells, moved)
    goal = np.array([shares.get(d, 0.0) for d in domains])
    total = next((h / g for g, h in sorted(zip(goal, held, strict=True), reverse=True) if g > 0 and h > 0), 0.0)
    if not total:
        return moved
    pull = np.diag(PULL * np.maximum(held, 1.0))
    missed = held - total * goal
    size = 1.0
    for _ in range(STEPS):
        if np.abs(missed).max() <= MISS * total:
            return moved
        step = np.linalg.solve(answers + pull, missed - pull @ moved)
        tried = moved + size * step
        used, tried_answers = _used(cells, tried)
        left = used - total * goal
        if np.linalg.norm(left - pull @ tried) < np.linalg.norm(missed - pull @ moved):
            moved, missed, answers, size = tried, left, tried_answers, min(1.0, 2 * size)
        elif size < 1e-3:
            break
        else:
            size /= 4
    _log.warning("No rates give the mix its target shares; tokens off target by domain: %s", dict(zip(domains, missed.tolist(), strict=True)))
    return moved


def fit_rates(model: DomainModel, measured: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Chances by domain and the rate of each combination of bins.

    The domain with the largest share is used whole and sets the size of the mix.
    Others are cut down to their share of it, or repeated if they hold less.
    Domains without a share have the target zero.  Without labels there are no
    domains, and every rate is one.  Where no rates meet the targets, the nearest
    ones are taken and a warning is logged.
    """
    bins = list(_measures(model.telling))
    cells = measured.groupBy(*bins).agg(F.sum("tokens").alias("held"))
    if model.domains:
        # Both sides have one row for each combination of bins at most.
        cells = cells.join(F.broadcast(labelled), bins, "left").withColumn("chances", _blended(domain_chances(model), F.col("labelled"))).drop("labelled")
    else:
        cells = cells.withColumn("chances", F.array().cast("array<double>"))
    cells = cells.coalesce(1).checkpoint()
    moved = _fit_steps(cells, model.domains, shares) if model.domains else np.zeros(0)
    by_domain = F.map_from_arrays(F.array(*map(F.lit, model.domains)).cast("array<string>"), F.col("chances"))
    return cells.withColumn("rate", _rate(moved)).withColumn("chances", by_domain).drop("held").checkpoint()


def _with_rates(measured: DataFrame, model: DomainModel, rates: DataFrame) -> DataFrame:
    """Add chances, rate and copies, the rate rounded up or down at random by doc_id."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    # One row for each combination of bins: the table cannot outgrow a broadcast.
    joined = measured.join(F.broadcast(rates), list(_measures(model.telling)))
    return joined.withColumn("copies", F.floor(F.col("rate") + draw))


def mixing_rates(docs: DataFrame, labels: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Rates that bring ``docs`` (doc_id, text) to target ``shares`` of tokens by domain.

    Columns: doc_id, tokens (words), chances (by domain), rate and copies.  A null
    or empty text has no tokens; repeated rows are rated alike.
    """
    shared_root(docs.sparkSession)
    model, measured, labelled = fit_domains(docs, labels)
    rated = _with_rates(measured, model, fit_rates(model, measured, labelled, shares))
    return rated.select("doc_id", "tokens", "chances", "rate", "copies")


def sample_mixed(docs: DataFrame, labels: DataFrame, shares: dict[str, float]) -> DataFrame:
    """The documents that the mix uses, with their rate and number of copies as last columns."""
    shared_root(docs.sparkSession)
    rate, copies = free_name(docs, "rate"), free_name(docs, "copies")
    model, measured, labelled = fit_domains(docs, labels)
    source = measure(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), model.telling)
    used = _with_rates(source, model, fit_rates(model, measured, labelled, shares)).filter("copies > 0")
    return used.select("doc.*", F.col("rate").alias(rate), F.col("copies").alias(copies))
