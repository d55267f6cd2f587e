"""Token-id files: a corpus as compact binary ids that are quick to decode.

A corpus folder holds two Parquet tables:

* ``vocabulary``: the token id of each frequency rank; rank 0 is the most
  frequent id of the corpus, so frequent ids need one byte.
* ``documents``: one row per document in ascending ``doc_id`` order, with the
  ranks in byte-aligned variable-length coding. ``control`` holds two bits per
  id (its number of bytes less one), four ids to a byte, and ``data`` the bytes
  themselves, little-endian. ``shard`` and ``offset`` place the document: it
  follows all ids of lower shards and ``offset`` ids of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.llm.tokens import default_tokenizer, with_ids
from ratewise.session import run_folder, stored
from ratewise.sources.tables import read_table

END_ID = 2

# Byte lengths of the four ids that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1
# Mask of the bytes that belong to an id of 1 to 4 bytes.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], "<u4")


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` turned into ``control`` and ``data``."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 4)[starts] if n else np.empty((0, 4), np.uint8)
    return np.ascontiguousarray(words).view("<u4").ravel() & MASKS[lengths]


def _id_counts(encoded: DataFrame, size: int, dtype: str) -> np.ndarray:
    """How often each id occurs; the result is as long as the vocabulary."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=size)
        (used,) = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` and write the corpus folder ``folder``.

    Each document's ids end with ``end_id``. Null texts count as empty and give
    that id alone; rows with a null ``doc_id`` come first; repeated rows are all
    written; an empty table gives an empty corpus. Only ``doc_id`` and ``text``
    are read.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1)
    dtype = "<u2" if size <= 1 << 16 else "<u4"
    encoded = stored(with_ids(docs, tokenizer, end_id, dtype), "token-ids")
    by_rank = np.argsort(-_id_counts(encoded, size, dtype), kind="stable")
    rank_of = np.empty(size, "<u4")
    rank_of[by_rank] = np.arange(size)

    def place(batches):
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), dtype) for x in batch.column(1)]
            packed = [pack(rank_of[x]) for x in ids]
            n = np.array([len(x) for x in ids], np.int64)
            offsets = before + np.cumsum(n) - n
            before += int(n.sum())
            columns = [pa.array(np.full(len(n), shard, np.int32)), pa.array(offsets), batch.column(0), pa.array(n)]
            columns += [pa.array([x[i] for x in packed], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "offset", "doc_id", "n_tokens", "control", "data"])

    # Dealing out by range reads its input twice, so the ids are packed afterwards.
    (
        encoded.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(place, "shard int, offset long, doc_id long, n_tokens long, control binary, data binary")
        .write.option("compression", "zstd")
        .parquet(f"{folder}/documents")
    )
    ranks = [(i, int(x)) for i, x in enumerate(by_rank)]
    spark.createDataFrame(ranks, "rank int, id int").coalesce(1).write.parquet(f"{folder}/vocabulary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a corpus folder: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (packed little-endian unsigned
    32-bit integers).
    """
    share_code(spark)
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").orderBy("rank").collect()
    id_of = np.array([row.id for row in vocabulary], "<u4")
    docs = spark.read.parquet(f"{folder}/documents")
    sizes = docs.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shards = sizes.select("shard", before.alias("before"))  # one row per file

    def decode(batches):
        for batch in batches:
            n, control, data = (batch.column(i) for i in (2, 3, 4))
            ids = [id_of[unpack(c.as_py(), d.as_py(), k.as_py())].tobytes() for k, c, d in zip(n, control, data)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = docs.join(F.broadcast(shards), "shard")
    return placed.select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "control", "data").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def corpus_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and describe each
    document's ids by their place, number and CRC-32."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, default_tokenizer())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
