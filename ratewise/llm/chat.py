"""Formatting conversations with typed content parts for training.

A turn's content is a list of parts: text, images, audio and documents. Each
part is visited in order. Text is written out; an attachment leaves a
placeholder, and its reference and the number of tokens that will replace the
placeholder are recorded beside the formatted text.

A formatted turn is ``<|im_start|>`` role ``<|im_sep|>`` content ``<|im_end|>``
and a line break. A control string inside a role or text is escaped by a
backslash after its ``<``, and one that was escaped already gets another, so
every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields of a content part. ``kind`` is text, image, audio or document.
PART = "struct<kind:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"

# Tokens that an encoder gives: one for each image patch of this many pixels a
# side, and so many for a second of audio and for a document page.
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))


def _render(part: Column) -> Column:
    """An attachment's placeholder, or the escaped text of any other part."""
    return F.when(_is_attachment(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _expanded_tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    tokens = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"].cast("long") * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``PART``). Returned columns:

    * ``formatted``: all turns by ``turn``; turns with equal numbers are ordered
      by role and content, and repeated rows are all kept;
    * ``loss_spans``: where the texts of assistant turns lie (code points, end
      exclusive), one span per text part; placeholders are never trained on;
    * ``attachments``: ``kind``, ``ref`` and ``n_tokens`` in order, as many as
      there are placeholders.

    Null roles, texts and part lists count as empty, sizes that are missing as
    no tokens, and a null ``conv_id`` is a conversation of its own. Other columns
    are ignored; an empty table gives an empty result.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    rendered = turns.select(
        "conv_id", "turn", role.alias("role"), parts.alias("parts"), F.transform(parts, _render).alias("contents"),
        F.concat(F.lit("<|im_start|>"), escape(role), F.lit("<|im_sep|>")).alias("head"),
    )
    written = rendered.withColumn("body", F.concat("head", F.concat_ws("", "contents"), F.lit("<|im_end|>\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = written.withColumn("end", F.sum(F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.col("end") - F.length("body") + F.length("head")

    def span(content: Column, i: Column) -> Column:
        start = first + F.length(F.concat_ws("", F.slice("contents", F.lit(1), i)))
        return F.struct(start.alias("start"), (start + F.length(content)).alias("end"), F.get("parts", i).alias("part"))

    spans = F.transform("contents", span)
    texts = F.transform(
        F.filter(spans, lambda s: (F.col("role") == "assistant") & ~_is_attachment(s["part"])),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")),
    )
    attachments = F.transform(
        F.filter("parts", _is_attachment), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded_tokens(p).alias("n_tokens"))
    )
    turn = F.struct("end", "body", texts.alias("texts"), attachments.alias("attachments"))
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select(
        "conv_id",
        F.concat_ws("", "turns.body").alias("formatted"),
        F.flatten("turns.texts").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted conversation."""
    bodies = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")

    def parse(body: Column) -> Column:
        halves = F.split(F.substr(body, F.lit(len("<|im_start|>") + 1)), r"<\|im_sep\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(bodies, parse)


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns whose content is their ``text``, as one text part each."""
    rest = [x for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")) for x in (F.lit(name), F.lit(None).cast(kind))]
    part = F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), F.col("text"), *rest)
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result:
    all turns, and the text that the loss mask covers."""
    done = format_conversations(text_turns(conversations)).withColumn("read", read_turns(F.col("formatted")))
    turns = F.concat_ws("", F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["end"] - s["start"]))))
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
