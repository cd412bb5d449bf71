"""Chat conversations as training text, with a loss mask.

A message is a list of typed content parts.  Text parts are written out; image,
audio and document parts become placeholders, numbered in the order in which
they stand in the conversation.  Each attachment is recorded with its reference
and the number of tokens that its placeholder expands to in the model's input.

The template is ``<|turn|>role<|text|>content<|end|>`` for each turn.  Every
``<|`` that a role or text contains gets a backslash between its two characters
(and text that already looks so gets one more), which leaves no false marker and
is undone exactly by ``unescape``.

All of it is built-in Spark SQL functions.  The mask is kept as segments: the
formatted text is the segments joined, and loss is taken on those marked so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What a message's parts look like.  ``size`` is an image's pixels, an audio
#: clip's milliseconds or a document's pages.
PARTS_TYPE = "array<struct<type:string,text:string,uri:string,size:bigint>>"

#: Units of size that one token stands for, and tokens per page of a document.
PIXELS_PER_TOKEN = 784
AUDIO_MS_PER_TOKEN = 40
TOKENS_PER_PAGE = 1000

ATTACHMENT_TYPES = ("image", "audio", "document")


def escape(text: Column) -> Column:
    """Text without the opening of any marker."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("uri"), F.lit(None).alias("size"))).cast(PARTS_TYPE)


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes in the model's input; at least one."""
    size = F.coalesce(part["size"], F.lit(0))
    count = (
        F.when(part["type"] == "image", F.ceil(size / PIXELS_PER_TOKEN))
        .when(part["type"] == "audio", F.ceil(size / AUDIO_MS_PER_TOKEN))
        .otherwise(size * TOKENS_PER_PAGE)
    )
    return F.greatest(count.cast("bigint"), F.lit(1).cast("bigint"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TYPES), F.lit(False))


def _joined_texts(parts: Column) -> Column:
    """Parts with neighbouring texts made one, so that no marker can form where two of them meet."""

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        joined = F.struct(last["type"].alias("type"), both.alias("text"), last["uri"].alias("uri"), last["size"].alias("size"))
        meets = (F.size(done) > 0) & ~_is_attachment(last) & ~_is_attachment(part)
        return F.when(meets, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(PARTS_TYPE), add))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _visit(turn: Column, before: Column) -> Column:
    """The segments of one turn; ``before`` attachments stand in earlier turns."""
    learns = turn["role"] == "assistant"
    parts = turn["parts"]

    def segment(part: Column, i: Column) -> Column:
        number = before + F.size(F.filter(F.slice(parts, 1, i + 1), _is_attachment))
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), number.cast("string"), F.lit("|>"))
        attached = _is_attachment(part)
        return _segment(F.when(attached, placeholder).otherwise(escape(part["text"])), learns & ~attached)

    no_loss = F.lit(False)
    head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
    return F.concat(F.array(_segment(head, no_loss)), F.transform(parts, segment), F.array(_segment(F.lit(END), no_loss)))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from messages (conv_id, turn, role, parts).

    Columns: conv_id; n_turns; segments, an array of (text, loss); attachments, an
    array of (number, type, uri, tokens); attachment_tokens, their sum.

    Turns follow ``turn``, nulls first; equal numbers follow role and content.
    Repeated rows are repeated turns.  A null role or text is empty, null parts are
    an empty message, and parts of unknown type are read as text.  Messages with a
    null conv_id form one conversation.  A conversation is one training text, so
    its turns are gathered in one row.
    """
    empty = F.array().cast(PARTS_TYPE)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(F.col("parts").cast(PARTS_TYPE), empty).alias("parts"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = F.transform("turns", lambda t: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), _joined_texts(t["parts"]).alias("parts")))
    split = F.exists("turns", lambda t: F.size(t["parts"]) > 1)
    turns = turns.withColumn("turns", F.when(split, whole).otherwise(F.col("turns")))
    attached = F.filter(F.flatten(F.col("turns.parts")), _is_attachment)
    turns = turns.withColumn("attached", attached)
    some = F.transform("turns", lambda t, i: _visit(t, F.size(F.filter(F.flatten(F.slice(F.col("turns.parts"), 1, i)), _is_attachment))))
    # Conversations without attachments need no count of those in earlier turns.
    plain = F.transform("turns", lambda t: _visit(t, F.lit(0)))
    attachments = F.transform(
        "attached",
        lambda p, i: F.struct((i + 1).alias("number"), p["type"].alias("type"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens")),
    )
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.flatten(F.when(F.size("attached") > 0, some).otherwise(plain)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate("attached", F.lit(0).cast("bigint"), lambda total, p: total + expanded_tokens(p)).alias("attachment_tokens"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text; placeholders of attachments stay in the text."""
    pieces = F.split(formatted, r"<\|turn\|>")
    turns = F.slice(pieces, F.lit(2), F.size(pieces) - 1)

    def parse(turn: Column) -> Column:
        role_and_text = F.split(turn, r"<\|text\|>")
        text = F.split(role_and_text[1], r"<\|end\|>")[0]
        return F.struct(unescape(role_and_text[0]).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parse)
