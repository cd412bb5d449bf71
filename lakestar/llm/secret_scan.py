"""Credentials in texts, single ones and those made of several parts.

Three patterns are secrets by themselves: a value assigned to a telling name, a
cloud access identifier and a long hexadecimal string.  Weaker candidates - an
identifier or user name, a random-looking key, a service address - say little
alone.  They are reported only where complementary parts stand together: two
parts link when they lie within ``SCOPE`` characters of each other and no blank
line parts them.  Strong finds count as parts too, so a key next to an access
identifier is reported.

Parts are found in one scan of each text, and the interval join between them
runs over parts sorted by position, so work follows the length of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakestar.llm.columns import free_name

#: What stands in place of a secret.
MARK = "[SECRET]"

#: Characters between two parts of one credential, at most.
SCOPE = 200

ASSIGN = re.compile(
    r"""(?:(?i:(?:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: One of these stands in every text with an assignment.
_NAMES = ("passw", "secret", "token", "api")

#: Weak parts: a user or client name, a key-like string of mixed characters, a service address.
_IDENTITY = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}", re.A)
_ENDPOINT = re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\s\"'<>]+", re.I | re.A)

#: The role each kind plays, and the order in which kinds are listed.
ROLES = {"assign": "key", "access": "identity", "hex": "key", "identity": "identity", "key": "key", "endpoint": "endpoint"}
STRONG = ("assign", "access", "hex")
_RANK = {kind: i for i, kind in enumerate(ROLES)}

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Secrets that need no other part, as (kind, start, end)."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts that stand within the scope of a complementary part."""
    weak = [("endpoint", m.start(), m.end()) for m in _ENDPOINT.finditer(text)] if "://" in text else []
    weak += [("identity", m.start(), m.end()) for m in _IDENTITY.finditer(text)] if ":" in text or "=" in text else []
    if not weak and not strong:
        return []
    weak += [("key", m.start(), m.end()) for m in _KEY.finditer(text)]
    covered = sorted((s, e) for _, s, e in strong)
    starts, reach = [s for s, _ in covered], list(accumulate((e for _, e in covered), max))

    def free(span: Span) -> bool:
        at = bisect_left(starts, span[2])
        return not (at and reach[at - 1] > span[1])

    parts = sorted([*strong, *filter(free, weak)], key=lambda p: (p[1], _RANK[p[0]]))
    keep: set[Span] = set()
    latest: dict[str, Span] = {}
    for part in parts:
        role = ROLES[part[0]]
        for other_role, other in latest.items():
            if other_role == role or part[1] - other[2] > SCOPE or "\n\n" in text[other[2] : part[1]]:
                continue
            if "key" in (role, other_role):
                keep |= {part, other}
        previous = latest.get(role)
        if previous is None or part[2] >= previous[2]:
            latest[role] = part
    # The sweep links each part to the last complementary one before it; going back links to the next one after it.
    following: dict[str, Span] = {}
    for part in reversed(parts):
        role = ROLES[part[0]]
        for other_role, other in following.items():
            if other_role != role and "key" in (role, other_role) and other[1] - part[2] <= SCOPE and "\n\n" not in text[part[2] : other[1]]:
                keep |= {part, other}
        following[role] = part
    return [p for p in keep if p[0] not in STRONG]


def find_secrets(text: str | None) -> list[Span]:
    """All reported spans of a text, by start and then kind; positions count characters."""
    text = text or ""
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong), key=lambda s: (s[1], _RANK[s[0]], s[2]))


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


@F.arrow_udf(_SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)] for text in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end), ends exclusive; empty for null and clean texts."""
    return _spans(text)


def redactions(text: str | None) -> list[tuple[int, int]]:
    """Start and end of each secret, or of each run of overlapping ones."""
    out: list[tuple[int, int]] = []
    for _, start, end in find_secrets(text):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_EDITS = ArrayType(
    StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("replacement", StringType())])
)


@F.arrow_udf(_EDITS)
def _redaction_edits(texts: pa.Array) -> pa.Array:
    rows = [[{"start": s, "end": e, "replacement": MARK} for s, e in redactions(text)] for text in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("replacement", pa.string())])))


def redaction_edits(text: Column) -> Column:
    """The edits (start, end, replacement) that take all secrets out of a text."""
    return _redaction_edits(text)


def redact(text: str | None) -> str | None:
    """The text with a mark in place of each secret."""
    if text is None:
        return None
    out, at = [], 0
    for start, end in redactions(text):
        out += [text[at:start], MARK]
        at = end
    return "".join([*out, text[at:]])


@F.arrow_udf(StringType())
def _redact(texts: pa.Array) -> pa.Array:
    return pa.array([redact(text) for text in texts.to_pylist()], pa.string())


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with secrets in ``text`` replaced and ``n_chars`` brought up to date."""
    name = free_name(docs, "redacted")
    redacted = docs.withColumn(name, _redact(docs["text"]))
    changed = ~F.col(name).eqNullSafe(docs["text"])
    length = F.when(changed, F.char_length(name).cast(docs.schema["n_chars"].dataType)).otherwise(docs["n_chars"])
    return redacted.withColumns({"n_chars": length, "text": F.col(name)}).drop(name)
