"""Removing passages that repeat across documents.

A passage is a run of whole lines with ``PASSAGE_WORDS`` words or more. From each
line on, and up to each line, the shortest such run is taken. Those runs depend on
their own lines alone, and together they cover every line of a longer passage, so
a passage is found wherever it stands and whatever surrounds it. Of equal runs the
first stays, by ``doc_id`` and position, once the bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import stored
from ratewise.sources.tables import read_table

# Runs of lines with fewer words may repeat.
PASSAGE_WORDS = 50


def _n_words(line: Column) -> Column:
    line = F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))
    line = F.when(F.contains(line, F.lit("  ")), F.regexp_replace(line, "  +", " ")).otherwise(line)
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)


def shortest_passages(lines: Column) -> Column:
    """The shortest passages from each line of an array on and up to each line:
    ``start`` and ``end`` (line numbers, end exclusive) and ``digest``. Blank lines
    neither begin nor end a passage."""
    marks = F.transform(lines, lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), _n_words(x).alias("words")))

    def reach(near: Column) -> Column:
        """The last line needed, and the words up to it, going through ``near``."""
        begin = F.struct(F.lit(None).cast("int").alias("line"), F.lit(0).alias("words"))
        further = lambda a, x: F.when(a["words"] >= PASSAGE_WORDS, a).otherwise(F.struct(x["line"].alias("line"), (a["words"] + x["words"]).alias("words")))
        return F.aggregate(near, begin, further)

    def run(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), (end + 1).alias("end"))

    def onward(filled: Column, x: Column, k: Column) -> Column:
        last = reach(F.slice(filled, k + 1, PASSAGE_WORDS))
        return F.when(last["words"] >= PASSAGE_WORDS, run(x["line"], last["line"]))

    def backward(filled: Column, x: Column, k: Column) -> Column:
        first = reach(F.reverse(F.slice(filled, F.greatest(k + 2 - PASSAGE_WORDS, F.lit(1)), F.least(k + 1, F.lit(PASSAGE_WORDS)))))
        # With fewer words before this line, the run from its first line on is the same.
        return F.when(first["words"] - x["words"] >= PASSAGE_WORDS, run(first["line"], x["line"]))

    def runs(filled: Column) -> Column:
        both = F.concat(F.transform(filled, lambda x, k: onward(filled, x, k)), F.transform(filled, lambda x, k: backward(filled, x, k)))
        return F.filter(both, lambda r: r.isNotNull())

    def digests(marks: Column) -> Column:
        digest = lambda r: F.xxhash64(F.transform(F.slice(marks, r["start"] + 1, r["end"] - r["start"]), lambda m: m["hash"]))
        found = F.flatten(F.transform(F.array(F.filter(marks, lambda m: m["words"] > 0)), runs))
        return F.transform(found, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), digest(r).alias("digest")))

    # Arrays that are used more than once are bound as one-element arrays.
    return F.flatten(F.transform(F.array(marks), digests))


def _without(lines: Column, removed: Column) -> Column:
    """The lines outside the ``removed`` ranges, whose starts and ends both ascend."""

    def kept(k: Column) -> Column:
        begin = F.coalesce(F.get(removed, k - 1)["end"], F.lit(0))
        return F.slice(lines, begin + 1, F.greatest(F.coalesce(F.get(removed, k)["start"], F.size(lines)) - begin, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), kept))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``.

    All columns of ``docs`` stay, ``n_chars`` (where there is one) follows the
    new text, and ``removed_lines`` is added, in place of any column of that name. Every row stays, even if all of its
    text was a copy: its text is then empty. Null texts stay null, and rows that
    repeat both ``doc_id`` and text count as one document.
    """
    docs = docs.drop("removed_lines")
    key = (F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"))
    lines = F.split("text", "\n")
    chunks = docs.where("text IS NOT NULL").select(*key, F.explode(shortest_passages(lines)).alias("c"))
    chunks = stored(chunks.select("_id", "_text_hash", "c.start", "c.end", "c.digest"), "line-chunks")
    place = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_text_hash", "start", "end")
    # A run that overlaps the first one like it, as in a line said over and over, is no copy.
    first = F.col("first")
    original = first["_id"].eqNullSafe(F.col("_id")) & (first["_text_hash"] == F.col("_text_hash")) & (F.col("start") < first["end"])
    repeated = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = stored(repeated, "repeated-digests")  # lets the join split very common passages
    copies = chunks.join(repeated, "digest").withColumn("original", original).drop("first")
    copies = stored(copies, "repeated-chunks")

    def with_chunks(found: DataFrame) -> DataFrame:
        by_doc = found.groupBy("_id", "_text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "end", "digest", "original"))).alias("_chunks"))
        same = docs["doc_id"].eqNullSafe(by_doc["_id"]) & (F.xxhash64(docs["text"]) == by_doc["_text_hash"])
        return docs.join(by_doc, same, "left")

    found = with_chunks(copies).where("_chunks IS NOT NULL").select("_id", "_text_hash", lines.alias("lines"), F.explode("_chunks").alias("c"))
    texts = found.select("_id", "_text_hash", "c.*", F.concat_ws("\n", F.slice("lines", F.col("c.start") + 1, F.col("c.end") - F.col("c.start"))).alias("chunk"))
    # Chunks are equal byte for byte if the smallest is the largest. Each task
    # sends one row per digest, however often a passage occurs.
    unequal = texts.groupBy("digest").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high")
    unequal = stored(unequal.select("digest"), "unequal-chunks")
    if not unequal.isEmpty():  # different chunks with one digest: go by their texts
        unsure = texts.join(unequal, "digest", "left_semi")
        exact = unsure.groupBy("digest", "chunk").agg(F.min(place).alias("first"))
        unsure = unsure.join(exact, ["digest", "chunk"]).withColumn("original", original)
        copies = copies.join(unequal, "digest", "left_anti").unionByName(unsure.select(copies.columns))

    marked = with_chunks(copies.where("NOT original"))
    removed = F.coalesce("_chunks", F.array().cast(marked.schema["_chunks"].dataType))
    text = F.when(F.size("_chunks") > 0, F.concat_ws("\n", _without(lines, F.col("_chunks")))).otherwise(F.col("text"))
    fresh = lambda c, k: c["end"] - F.greatest(c["start"], F.coalesce(F.get(removed, k - 1)["end"], F.lit(0)))
    n_removed = F.aggregate(F.transform(removed, fresh), F.lit(0), lambda n, m: n + m)
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    result = marked.select(*columns, n_removed.alias("removed_lines"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        result = result.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return result


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents after cutting the passages that an earlier document has."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))
