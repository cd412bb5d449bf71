"""Operators on whole corpora, against brute force on small tables made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakestar.llm import components, decontamination, near_duplicates, quality_classifier, quality_rules, secret_scan, source_mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)], SCHEMA)


def test_components_match_union_by_hand(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (8, 7), (6, 6), (2, 1), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {2: 1, 3: 1, 4: 1, 5: 1, 8: 7, 9: 7}


def test_near_copies_share_a_class(spark):
    rng = random.Random(5)
    base, other = _words(rng, 120), _words(rng, 120)
    edited = base[:60] + ["changed"] + base[61:]
    moved = base[60:] + base[:60]
    texts = [" ".join(base), " ".join(other), " ".join(edited), " ".join(base), None, "", " ", "hi", "hi", " ".join(base[:60] + other[:60]), " ".join(moved)]
    docs = _docs(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    kept = near_duplicates.keep_first_copies(docs.unionByName(docs.filter("doc_id = 0")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10]
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    item, long_item, text = _words(rng, 40), _words(rng, 300), _words(rng, 200)
    changed = item[:2] + ["changed"] + item[3:]
    texts = [" ".join(text), " ".join(text[:90] + item + text[90:]), " ".join(text[:5] + [w.upper() + "," for w in changed]), " ".join(item[:20]), None, "", " ".join(long_item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item)), (3, None), (4, "too short")], "item_id long, text string")
    docs = _docs(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.contamination(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (6, 2)} and found[1, 1].first_word == 90 and found[2, 1].similarity >= 0.8
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [0, 3, 4, 5]
    assert decontamination.contamination(docs, benchmark.limit(0)).count() == 0


def test_copies_are_linked_whatever_else_shares_their_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_sketch", lambda text: F.array(F.lit(7).cast("long")))
    rng = random.Random(13)
    originals = [_words(rng, 80) for _ in range(10)]
    docs = _docs(spark, [" ".join(t) for o in originals for t in (o, [*o[:40], "changed", *o[41:]])])
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: i - i % 2 for i in range(20)}


def test_edit_in_a_repeated_line_keeps_the_link():
    rng = random.Random(11)
    line, rest = _words(rng, 8), _words(rng, 60)
    text = rest[:10] + line * 20 + rest[10:]
    edited = text[:12] + ["changed"] + text[13:]
    pair = pa.record_batch([[b"a"], [b"b"], [" ".join(text)], [" ".join(edited)]], ["a", "b", "text_a", "text_b"])
    assert [links.num_rows for links in near_duplicates._linked(iter([pair]))] == [1]


def test_alignment_matches_the_textbook_table(monkeypatch):
    monkeypatch.setattr(near_duplicates, "ALIGNED_BITS", 7)
    rng = random.Random(12)
    for _ in range(200):
        x, y = (rng.choices(range(5), k=rng.randint(0, 30)) for _ in range(2))
        row = [0] * (len(y) + 1)
        for a in x:
            before, row = row, [0]
            for j, b in enumerate(y):
                row.append(before[j] + 1 if a == b else max(before[j + 1], row[j]))
        assert near_duplicates.common_length(np.array(x), np.array(y)) == row[-1]


def test_band_keeps_every_similar_pair(monkeypatch):
    monkeypatch.setattr(near_duplicates, "ALIGNED_BITS", 16)
    rng, linked = random.Random(14), 0
    for _ in range(1500):
        x = rng.choices(range(rng.choice([4, 30, 1000])), k=rng.randint(1, 120))
        y = list(x)
        for _ in range(rng.randint(0, 12)):
            at = rng.randint(0, len(y))
            y[at : at + rng.randint(0, 3)] = rng.choices(range(30), k=rng.randint(0, 4))
        x, y = np.array(x, int), np.array(y, int)
        common = near_duplicates.common_length(x, y)
        similarity = common / (len(x) + len(y) - common)
        linked += similarity >= 0.8
        assert near_duplicates.aligned_similarity(x, y) == (similarity if similarity >= 0.8 else 0.0)
    assert 300 < linked < 1400


def test_large_groups_of_edited_copies_equal_brute_force(spark):
    rng = random.Random(15)
    base = _words(rng, 90)
    copies = []
    for _ in range(300):
        text = list(base)
        for at in rng.sample(range(90), rng.randint(0, 5)):
            text[at] = "".join(rng.choices("xyz", k=6))
        copies.append(text)
    texts = [" ".join(t) for t in copies]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(_docs(spark, texts)).collect()}
    shingles = [np.array([hash(tuple(t[i : i + 5])) for i in range(86)]) for t in copies]
    root = list(range(300))
    for a, b in itertools.combinations(range(300), 2):
        if root[a] != root[b] and near_duplicates.common_length(shingles[a], shingles[b]) * 1.8 >= 0.8 * 172 - 1e-9:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root)) and 1 < len(set(root)) < 200


def _found(items, texts):
    index = decontamination.BenchmarkIndex(list(range(len(items))), [" ".join(i) for i in items])
    matches = []
    for words in decontamination.folded(pa.array([" ".join(t) for t in texts])):
        found = index.search(words)
        matches += [found.get(i, []) for i in range(len(words))]
    return matches


def test_copies_with_a_word_more_or_less_are_found():
    rng = random.Random(8)
    items, around = [_words(rng, 45 + i) for i in range(30)], _words(rng, 50)
    longer = [around + i[:12] + ["added"] + i[12:] + around for i in items]
    shorter = [around + i[:12] + i[13:] + around for i in items]
    for i, (more, less) in enumerate(zip(_found(items, longer), _found(items, shorter), strict=True)):
        n = len(items[i]) - 4
        assert more == [{"item_id": i, "similarity": pytest.approx((n - 4) / (n + 5)), "first_word": 50, "n_words": n + 5}]
        assert less == [{"item_id": i, "similarity": pytest.approx((n - 5) / (n + 4)), "first_word": 50, "n_words": n + 3}]


def test_every_copy_that_is_similar_enough_is_found():
    rng = random.Random(9)
    items = [_words(rng, 100) for _ in range(400)]
    copies = [i[:20] + ["changed"] + i[21:60] + ["again"] + i[61:] for i in items]
    assert [[m["item_id"] for m in found] for found in _found(items, copies)] == [[i] for i in range(400)]


def test_best_region_matches_brute_force():
    rng = random.Random(10)
    for _ in range(300):
        item, text = (rng.choices(range(rng.randint(2, 9)), k=n) for n in (rng.randint(1, 9), 20))
        best = 0.0
        for lo, hi in itertools.combinations(range(21), 2):
            a, b = Counter(item), Counter(text[lo:hi])
            best = max(best, (a & b).total() / (a | b).total())
        found, first, size = decontamination.Item(np.array(item, np.uint64)).best_region(np.array(text, np.uint64))
        a, b = Counter(item), Counter(text[first : first + size])
        assert found == (best if best >= 0.8 else 0.0) == (a & b).total() / (a | b).total()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    texts = [" ".join(_words(rng, 60)) if i % 3 else " ".join(w + "&&&" for w in _words(rng, 60)) for i in range(3000)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(3000)] + [(1, None)], "doc_id long, quality int")
    return docs, labels


def test_rules_reject_what_labels_call_bad(labelled):
    docs, labels = labelled
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(3000) if i % 3}
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == 3000
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0


def test_scores_separate_held_out_documents(labelled):
    docs, labels = labelled
    held_out = F.col("doc_id") % 5 == 0
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(docs, labels, held_out).collect()}
    assert len(scores) == 3002 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(0, 3000, 5))
    assert quality_classifier.quality_scores(docs.limit(5), labels.limit(0), held_out).count() == 5


def test_mix_meets_its_shares_and_keeps_the_main_domain(labelled):
    docs, labels = labelled
    domains = labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))
    rows = source_mixing.mixing_rates(docs, domains, {"good": 0.9, "poor": 0.1}).collect()
    used = {d: sum(r.tokens * r.rate * r.chances[d] for r in rows) for d in ("good", "poor")}
    assert used["poor"] / sum(used.values()) == pytest.approx(0.1, abs=0.01)
    assert all(r.copies >= 1 for r in rows if r.doc_id < 3000 and r.doc_id % 3 and r.rate >= 1)
    assert {r.rate for r in source_mixing.mixing_rates(docs.limit(3), domains.limit(0), {"good": 1.0}).collect()} == {1.0}


def test_redaction_keeps_all_documents(spark):
    # A password made up for the test.
    docs = _docs(spark, ["password=hunter22 é", "clean", None])
    rows = {r.doc_id: (r.text, r.n_chars) for r in secret_scan.redact_secrets(docs).collect()}
    assert rows == {0: ("[SECRET] é", 10), 1: ("clean", 5), 2: (None, 0)}
