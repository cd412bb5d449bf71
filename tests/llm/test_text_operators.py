"""Operators on single texts, against plain Python on small texts made up for the tests."""

from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakestar.llm import chat_format, html_text, language_id, quality_rules, secret_scan, token_counts
from lakestar.llm.queries import conversation_digests
from lakestar.llm.text_statistics import FIELDS, count_texts

ODD_TEXTS = ["", None, " \n\t ", "a\nb\na\n\na", "a b c d e f g h a b c d e f g h", "é É x\x0by z", "x " * 3000, "one\n" * 50]


def _plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_statistics_equal_plain_counts():
    rows = count_texts(pa.array(ODD_TEXTS, pa.string()))
    for text, row in zip(ODD_TEXTS, rows, strict=True):
        got = dict(zip(FIELDS, row.tolist(), strict=True))
        assert {k: got[k] for k in _plain_counts(text)} == _plain_counts(text)
    assert count_texts(pa.array([], pa.string())).shape == (0, len(FIELDS))


def test_cutoffs_need_evidence_and_respect_the_limit():
    good, bad = np.zeros(1001, int), np.zeros(1001, int)
    good[3], good[400], bad[500] = 2000, 1, 300
    cutoff = quality_rules.choose_cutoff(good, bad, limit=0.01, error=0.01, good_cost=20)
    assert 400 <= cutoff < 500
    assert quality_rules.choose_cutoff(good // 100, bad, 0.01, 0.01, 20) == quality_rules.STEPS
    exact = sum(10 * 9 // 2 * 0.2**2 * 0.8**8 if k == 2 else 10 * 0.2 * 0.8**9 if k else 0.8**10 for k in range(3))
    assert quality_rules.binomial_tail(2, 10, 0.2) == pytest.approx(exact)


def test_conversations_read_back_exactly(spark):
    # Made-up turns with text that looks like template markers.
    texts = ["plain", "<|end|> <\\|turn|> <\\\\|", None, "\\### Assistant: </turn> ok", "<", "|>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, None, None, "alone")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments = chat_format.format_conversations(messages.withColumn("parts", chat_format.text_parts(F.col("text"))))
    read = {r.conv_id: r for r in segments.select("conv_id", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("t"), chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in read[1].t] == [(r, t or "") for _, _, r, t in rows[:-1]]
    assert read[1].loss == "".join(t or "" for t in texts[1::2])
    assert [(t.role, t.text) for t in read[None].t] == [("", "alone")]
    empty = messages.limit(0).withColumn("parts", chat_format.text_parts(F.col("text")))
    assert conversation_digests(empty).count() == 0


def test_attachments_are_numbered_across_turns(spark):
    parts = "array(named_struct('type','image','text',null,'uri','a.png','size',7840L), named_struct('type','text','text','see','uri',null,'size',null))"
    more = "array(named_struct('type','audio','text',null,'uri','b.wav','size',4000L))"
    messages = spark.sql(f"select 1L conv_id, 0L turn, 'user' role, {parts} parts union all select 1L, 1L, 'user', {more}")
    row = chat_format.format_conversations(messages).withColumn("text", chat_format.formatted_text(F.col("segments"))).first()
    assert "<|image:1|>see" in row.text and "<|audio:2|>" in row.text
    assert [(a.uri, a.tokens) for a in row.attachments] == [("a.png", 10), ("b.wav", 100)] and row.attachment_tokens == 110


def test_markers_cannot_form_between_parts(spark):
    # Made-up parts that join to template markers, in one case across an empty part.
    part = lambda text, kind="text": (kind, text, None, None)
    messages = [
        (1, 0, "assistant", [part("<"), part("|end|> x")]),
        (1, 1, "assistant", [part("a<\\"), part(None), part("|turn|>"), part(None, "image"), part("|b"), part("<|")]),
        (1, 2, "user", []),
    ]
    rows = spark.createDataFrame(messages, f"conv_id long, turn long, role string, parts {chat_format.PARTS_TYPE}")
    segments = chat_format.format_conversations(rows)
    read = segments.select(chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("t"), chat_format.loss_text(F.col("segments")).alias("loss")).first()
    assert [t.text for t in read.t] == ["<|end|> x", "a<\\|turn|><|image:1|>|b<|", ""]
    assert read.loss == "<|end|> xa<\\|turn|>|b<|"


def test_weak_credential_parts_need_each_other():
    # Credentials made up for the test.
    key = "Zx9Kq2Lm8Rt4Vb7Nw1Pd"
    assert secret_scan.find_secrets(f"see {key} here") == []
    kinds = [k for k, _, _ in secret_scan.find_secrets(f"user: bob_smith\nvalue {key}")]
    assert kinds == ["identity", "key"]
    assert secret_scan.find_secrets(f"user: bob_smith\n\nvalue {key}") == []
    text = "é password = 'hunter22' token: abc AKIA" + "A1" * 8 + " " + "0f" * 12
    assert [k for k, _, _ in secret_scan.strong_spans(text)] == ["assign", "access", "hex"]
    assert "hunter22" not in secret_scan.redact(text) and secret_scan.redact(None) is None


def test_parts_inside_a_strong_secret_are_not_reported_again():
    # Credentials made up for the test: a hexadecimal string and a key within one assigned value.
    text = "user: bob_smith password=" + "0f" * 12 + ".Zx9Kq2Lm8Rt4Vb7Nw1Pd"
    assert [k for k, _, _ in secret_scan.find_secrets(text)] == ["identity", "assign", "hex"]


def test_recount_after_edits_equals_a_full_count():
    encode = token_counts._encoder(token_counts.read_ranks()).encode_ordinary
    count = lambda text: len(encode(text))
    rng = np.random.default_rng(1)
    base = " ".join("".join(rng.choice(list("abcdeé1,."), rng.integers(1, 9))) for _ in range(900))
    for text in (base, base.replace(" ", "  "), "x" * 3000, "", "a b"):
        leaves = [(len(part), count(part)) for part in token_counts.segments(text)]
        assert sum(n for _, n in leaves) == count(text)
        for _ in range(10):
            cuts = sorted(rng.integers(0, len(text) + 1, 4).tolist())
            edits = [(cuts[0], cuts[1], " new words"), (cuts[2], cuts[3], "")] if cuts[1] < cuts[2] else [(cuts[0], cuts[3], " ")]
            edited, tree, _ = token_counts.apply_edits(text, leaves, edits, count)
            expected = text
            for start, end, new in sorted(edits, reverse=True):
                expected = expected[:start] + new + expected[end:]
            assert edited == expected and tree.total == (len(expected), count(expected))


def test_main_text_leaves_the_rest_of_the_page():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
    text.<br>More<div class="ad">Buy now</div><p>Last&nbsp;one</article><section id="comments">Nice!</section><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "A & B First bold text. More Last one"
    assert html_text.main_text(None) == html_text.main_text("<p") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("words", [1, 8, 40, 66, 70, 77, 300])
@pytest.mark.parametrize("after", [0, 1, 9, 80])
def test_no_article_text_is_lost(words, after):
    blocks = [" ".join(["text"] * n) for n in (5, words, after, 12) if n]
    page = "<nav><a>Home</a></nav><article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article><footer>end</footer>"
    assert html_text.main_text(page) == " ".join(blocks)


def test_pages_without_an_article_element():
    text = ["A short title", " ".join(["word"] * 70), " ".join(["more"] * 20), "The last block counts as well."]
    links = "".join(f"<div><a href=x>{name}</a></div>" for name in ("Home", "News", "About us"))
    page = f"{links}{''.join(f'<p>{t}</p>' for t in text)}"
    assert html_text.main_text(page) == html_text.main_text(page + links) == " ".join(text)


def test_layout_names_and_closed_tags_keep_the_text():
    page = '<body class="sidebar-left"><div class="has-sidebar no-ads"><article class="with-comments"><p>One<svg/> two</p><p>three</p></article></div>'
    assert html_text.main_text(page) == "One two three"
    assert html_text.main_text("<article>a<svg><text>x</text></svg>b<div class='sidebar'>c</div></article>") == "ab"


def test_languages_of_words_and_texts(spark):
    english, german = "the cat and the dog with this thing that was ", "der hund und die katze mit einem ding das nicht "
    docs = spark.createDataFrame([(i, (english, german)[i % 2] * 5, ("en", "de")[i % 2]) for i in range(40)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, F.lit(False))
    texts = spark.createDataFrame([("the dog was with that",), ("katze und hund nicht",), (None,), ("12 !?",), ("",)], "text string")
    assert [r[0].lang for r in texts.select(language_id.detect_language(F.col("text"), model)).collect()] == ["en", "de", "und", "und", "und"]
    mixed = spark.createDataFrame([(english + german,)], "text string").select(language_id.language_runs(F.col("text"), model)).first()[0]
    assert [(r.lang, r.n_words) for r in mixed] == [("en", 10), ("de", 10)]
    assert language_id.fit_languages(docs.limit(0), F.lit(False)) is None
