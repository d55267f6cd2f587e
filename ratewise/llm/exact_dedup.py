"""Exact deduplication of a growing corpus with streaming state.

A stream reads new files of the corpus and keeps one small entry per distinct
text, on disk and for good: its digest, the smallest ``doc_id`` that has it and
where that row lies. Texts themselves never enter the state. Equal digests are
only a hint: the whole texts of all rows that hit one entry are compared, byte
for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import run_folder, state_partitions, stored
from ratewise.sources.tables import stream_source_path, table_path

# Files that one micro-batch takes.
FILES_PER_BATCH = 64

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Many small stores would otherwise reserve megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    # A single space is already right, so only other runs are matched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _located(docs: DataFrame, digest) -> DataFrame:
    """``doc_id``, normalised text, digest and place of each row of a file source."""
    place = docs.metadataColumn("_metadata")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"), place["file_path"].alias("file"), place["row_index"].alias("row")
    )
    return rows.withColumn("digest", digest(F.col("text")))


def update_digest_state(spark: SparkSession, path: str, folder: str, files_per_batch: int = FILES_PER_BATCH, digest=sha256) -> DataFrame:
    """Take the files that arrived under ``path`` since the last call into the state.

    ``folder`` holds the stream's checkpoint, with the state, and its output; the
    next call with it continues there. Returns one row per ``digest``: ``kept``
    (the entry of the row that stays) and ``n`` (rows seen).
    """
    source = stream_source_path(spark, path)
    docs = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    entry = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    entries = _located(docs, digest).groupBy("digest").agg(F.min(entry).alias("kept"), F.count("*").alias("n"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/entries/batch={number}")

    with state_partitions(spark, extra=STATE_STORE):
        query = (
            entries.writeStream.outputMode("update").trigger(availableNow=True).option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(save).start()
        )
    query.awaitTermination()
    schema = entries.schema.add("batch", "long")
    spark.createDataFrame([], entries.schema).write.mode("overwrite").parquet(f"{folder}/entries/batch=-1")
    changes = spark.read.schema(schema).parquet(f"{folder}/entries")
    latest = changes.groupBy("digest").agg(F.max(F.struct("batch", "n", "kept")).alias("last"))
    return latest.select("digest", "last.kept", "last.n")


def deduplicate(spark: SparkSession, path: str, folder: str, files_per_batch: int = FILES_PER_BATCH, digest=sha256) -> DataFrame:
    """Which documents under ``path`` (Parquet) are copies of which.

    Texts are equal when they are identical after ``normalised``. One row per
    row of the corpus: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with that
    text), ``group_size``, ``kept`` and ``digest``. Null texts are equal to empty
    ones. Of repeated rows with one ``doc_id`` a single row is kept; a null
    ``doc_id`` is kept only if no copy has an id. Other columns are ignored, and
    an empty corpus gives an empty result.
    """
    # Stored first: a join can only split a large group if its other side is not
    # aggregated in the same stage.
    entries = stored(update_digest_state(spark, path, folder, files_per_batch, digest), "digest-entries")
    rows = _located(spark.read.parquet(path), digest)
    first = (F.col("file") == F.col("kept.file")) & (F.col("row") == F.col("kept.row"))
    found = stored(
        rows.join(entries, "digest").select(
            "doc_id", "digest", "file", "row", F.when(F.col("n") > 1, F.col("text")).alias("text"),
            F.col("kept.doc_id").alias("keep_id"), F.col("n").alias("group_size"), first.alias("kept"),
        ),
        "digest-hits",
    )
    copies = found.where("group_size > 1")
    # A group's texts are equal byte for byte if the smallest is the largest. Each
    # task sends one row per digest, however large the group.
    bounds = copies.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    differ = stored(bounds.where("low <> high").select("digest"), "digest-collisions")
    result = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    if differ.isEmpty():
        return found.select(result)
    # Different texts share a digest: group those by the texts themselves.
    unsure = found.join(differ, "digest", "left_semi")
    entry = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")).alias("first")
    exact = unsure.groupBy("digest", "text").agg(entry, F.count("*").alias("size"))
    first = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    regrouped = unsure.drop("keep_id", "group_size", "kept").join(exact, ["digest", "text"])
    regrouped = regrouped.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"), first.alias("kept"), "digest")
    return found.join(differ, "digest", "left_anti").select(result).union(regrouped)


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    found = deduplicate(spark, table_path(sf_dir, "documents"), run_folder(spark, "exact-dedup"))
    return found.withColumnRenamed("digest", "text_sha256")
