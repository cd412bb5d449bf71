"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import (
    chat_format,
    decontamination,
    fingerprints,
    hard_negatives,
    html_text,
    language_id,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    token_counts,
    whitening,
)
from lakestar.llm.columns import held_out, scaled_vector
from lakestar.sources.tables import table_path

#: Shares of tokens that the mixed corpus aims at.
DOMAIN_SHARES = {"good": 0.98, "poor": 0.01, "toxic": 0.01}

#: Quality scores from here on count as good.
GOOD_SCORE = 0.3

#: Embeddings are compared as whole multiples of one over this.
SCORE_SCALE = 256


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Size and digests of each formatted conversation, read back from its training text."""
    formatted = chat_format.format_conversations(messages).select(
        "conv_id", chat_format.formatted_text(F.col("segments")).alias("formatted"), chat_format.loss_text(F.col("segments")).alias("loss")
    )
    turns = chat_format.read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    docs, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    scored = quality_classifier.quality_scores(docs, labels, held_out(F.col("doc_id")))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select("doc_id", F.col("excluded").alias("held_out"), "score", good.alias("predicted"))


def domain_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents by domain: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is used in a corpus with target shares of good, poor and toxic text."""
    docs, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    return source_mixing.mixing_rates(docs, domain_labels(labels), DOMAIN_SHARES)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.contamination(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.duplicate_classes(_read(spark, source_dir, "documents")).select("doc_id", "class_id")


def token_recounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of each document before and after its secrets are taken out."""
    ranks = token_counts.read_ranks()
    docs = _read(spark, source_dir, "documents").select(
        "doc_id", "text", token_counts.token_tree(F.col("text"), ranks).alias("tree"), secret_scan.redaction_edits(F.col("text")).alias("edits")
    )
    after = token_counts.recount(F.col("text"), F.col("tree"), F.col("edits"), ranks)
    return docs.withColumn("after", after).select(
        "doc_id",
        F.col("tree.n_tokens").alias("n_tokens"),
        F.size("edits").alias("n_edits"),
        F.col("after.n_tokens").alias("n_tokens_after"),
        F.col("after.encoded_chars").alias("encoded_chars"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    docs = _read(spark, source_dir, "documents")
    model = language_id.fit_languages(docs, held_out(F.col("doc_id")))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    cutoffs = quality_rules.fit_cutoffs(docs, labels)
    judged = quality_rules.judge(docs.select("doc_id", "text", "lang"), cutoffs)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"stats.{c}" for c in counts], "base_failed", "kept")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the strong ones, and all spans."""
    docs = _read(spark, source_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    strong = F.filter("found", lambda s: s["kind"].isin(*secret_scan.STRONG))
    return docs.select("doc_id", *map(count, secret_scan.STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, source_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_fingerprints(docs: DataFrame, sought: Column) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they and the next documents' are.

    ``docs`` has doc_id, text, edited and next_id.  Where ``sought`` holds for a
    doc_id, ``n_near`` counts the other documents within the search's radius; elsewhere it is null.
    """
    kept = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    described = docs.select(
        "doc_id",
        "next_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))),
    )
    prints = fingerprints.fingerprints(described, [*kept, "is_edited"])
    side = [F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint"))).alias(name) for edited, name in ((False, "own"), (True, "edited"))]
    paired = prints.groupBy(*kept).agg(*side).checkpoint()

    copies = paired.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("copies"))
    wanted = paired.filter(sought).select(F.col("own").alias("fingerprint"))
    found = fingerprints.within_radius(wanted, copies).join(copies.withColumnRenamed("fingerprint", "found"), "found")
    near = found.groupBy(F.col("sought").alias("own")).agg((F.sum("copies") - 1).alias("n_near"))
    following = paired.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("next"))
    return (
        paired.join(following, "next_id", "left")
        .join(near, "own", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprints.as_hex(F.col("own")).alias("fingerprint"),
            fingerprints.as_hex(F.col("edited")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
            F.when(sought, F.col("n_near")).alias("n_near"),
        )
    )


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector (vec_id, vector) along the main components of all of them, one row for each component."""
    fitted = whitening.fit_whitening(vectors)
    projected = vectors.withColumn("found", fitted.project(F.col("vector"))).filter("found is not null")
    return projected.select("vec_id", F.col("found.deviation").alias("deviation"), F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained).cast("array<double>"), "place").alias("explained"),
        F.lit(fitted.identity_error(vectors)).alias("identity_error"),
    )


def embedding_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the anchors among ``embeddings`` (vec_id, label, embedding)."""
    vectors = embeddings.select("vec_id", "label", scaled_vector(F.col("embedding"), SCORE_SCALE).alias("vector"))
    return hard_negatives.hard_negatives(vectors, is_anchor)
