"""Short codes for embeddings: each part of a vector becomes the number of its
nearest codebook entry.

All arithmetic is on integers, so codebooks do not depend on how the table is
split. To find the nearest entry, a grid is laid over the parts of one position.
An entry whose least distance to a grid cell exceeds the greatest distance of
another cannot be nearest anywhere in it. The entries left are remembered for each
cell, and only they are compared with the parts that fall into it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.session import stored
from ratewise.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components beyond this (8,192 before scaling) count as this, so that the squared
# distance of two vectors fits into 64 bits.
LARGEST = 1 << 25

# Grid cells over the width of the first codebook. More cells rule out more
# entries, but fewer parts share one.
CELLS_ACROSS = 6
# Parts compared at once, and grid cells that a task remembers for a position.
STRIP_ROWS = 16_384
REMEMBERED_CELLS = 200_000


class NearestEntries:
    """Finds the nearest of the ``entries`` of one position, by squared distance.

    ``edge`` is the length of a grid cell's side. It sets how much work there is,
    never the result.
    """

    def __init__(self, entries: np.ndarray, edge: int):
        self.entries, self.edge = entries, edge
        self.cells: dict[bytes, int] = {}
        self.masks = np.zeros((0, len(entries)), bool)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each cell."""
        low = (cells * self.edge)[:, None, :]
        high = low + self.edge - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(high - self.entries, self.entries - low) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def _masks(self, parts: np.ndarray) -> np.ndarray:
        """Which entries to compare each part with, looked up by its cell."""
        cells = parts // self.edge
        width = cells.shape[1] * cells.itemsize
        keys, first, cell = np.unique(np.ascontiguousarray(cells).view(f"V{width}").ravel(), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.cells) + len(keys) > REMEMBERED_CELLS:
            self.cells, self.masks = {}, self.masks[:0]
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if new:
            self.cells.update(zip((keys[i] for i in new), range(len(self.masks), len(self.masks) + len(new))))
            self.masks = np.concatenate([self.masks, self._possible(cells[first[new]])])
        return self.masks[np.fromiter(map(self.cells.__getitem__, keys), np.int64, len(keys))][cell]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part (the lower on ties), and its distance."""
        part, entry = np.nonzero(self._masks(parts))
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        least = np.minimum.reduceat(distance, starts)
        nearest = np.minimum.reduceat(np.where(distance == least[part], entry, len(self.entries)), starts)
        return nearest, least


def _whole_vectors(column: pa.Array) -> np.ndarray:
    """Parts of the packed vectors: rows, positions, components."""
    n = len(column)
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(n, PARTS, -1)


def _searches(codebooks: np.ndarray, edges: list[int]) -> list[NearestEntries]:
    return [NearestEntries(entries, edge) for entries, edge in zip(codebooks, edges)]


def _improved(vectors: DataFrame, codebooks: np.ndarray, edges: list[int]) -> np.ndarray:
    """Codebooks whose entries are the mean of the parts nearest to them."""
    entries, width = codebooks.shape[1:]

    def add_up(batches):
        searches = _searches(codebooks, edges)
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, STRIP_ROWS):
                parts = _whole_vectors(batch.column(0).slice(start, STRIP_ROWS))
                for position, search in enumerate(searches):
                    nearest, _ = search.find(parts[:, position])
                    counts[position] += np.bincount(nearest, minlength=entries)
                    for k in np.unique(nearest):
                        sums[position, k] += parts[nearest == k, position].sum(axis=0)
        used = np.flatnonzero(counts)
        total = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1, width)[used].ravel()), width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), total.cast(pa.list_(pa.int64()))], ["entry", "n", "total"]
        )

    partial = vectors.select("components").mapInArrow(add_up, "entry long, n long, total array<long>")
    # Exact sums of any number of rows: 128 entries, whatever the size of the table.
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(width)]
    better = codebooks.copy().reshape(-1, width)
    for entry, n, *total in partial.groupBy("entry").agg(F.sum("n"), *totals).collect():
        better[entry] = [int(x) // n for x in total]
    return better.reshape(codebooks.shape)


def whole_components(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and packed integer ``components`` of every usable vector."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    dim = -(-longest // PARTS) * PARTS

    def pack(batches):
        for batch in batches:
            vector = batch.column("vector")
            lengths = np.diff(vector.offsets.to_numpy())
            out = np.zeros((len(lengths), dim), "<i4")
            out[np.arange(dim) < lengths[:, None]] = np.clip(np.floor(vector.flatten().to_numpy() * SCALE), -LARGEST, LARGEST)
            packed = pa.array([row.tobytes() for row in out], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed], ["vec_id", "label", "components"])

    label = vectors.schema["label"].dataType.simpleString()
    return rows.mapInArrow(pack, f"vec_id long, label {label}, components binary")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``), and the
    codebooks (positions, entries, components).

    Components are scaled by 4096 and rounded down; each vector has 8 parts.
    Codebooks start from the vectors with the smallest ids and are improved over
    all vectors in 6 rounds. Returns ``vec_id``, ``label``, ``code`` (two hex
    digits for each part) and ``error`` (squared distance to the coded vector).

    Vectors that are null or hold null or non-finite components get no row.
    Shorter vectors are filled up with zeros to the length of the longest, and
    lengths to a multiple of 8. With fewer than 16 vectors the codebooks have
    fewer entries; an empty table gives an empty result. Repeated vectors and ids
    count each time. Other columns are ignored.
    """
    share_code(vectors.sparkSession)
    whole = stored(whole_components(vectors), "whole-vectors")
    first = whole.orderBy("vec_id", "components").limit(ENTRIES).collect()
    if not first:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = _whole_vectors(pa.array([bytes(row.components) for row in first])).transpose(1, 0, 2)
    edges = [max(int(np.ptp(entries, axis=0).max()) // CELLS_ACROSS, 1) for entries in codebooks]
    for _ in range(ROUNDS):
        codebooks = _improved(whole, codebooks, edges)

    def encode(batches):
        searches = _searches(codebooks, edges)
        for batch in batches:
            for start in range(0, batch.num_rows, STRIP_ROWS):
                part = batch.slice(start, STRIP_ROWS)
                parts = _whole_vectors(part.column("components"))
                found = [search.find(parts[:, position]) for position, search in enumerate(searches)]
                digits = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                codes = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
                error = sum(distance for _, distance in found)
                columns = [part.column("vec_id"), part.column("label"), pa.array(codes, pa.string()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = whole.schema["label"].dataType.simpleString()
    return whole.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), codebooks


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every stored embedding, the error of all with its label,
    and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, sf_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    # One row for each label, stored so that a join can split a label that many rows have.
    labels = stored(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(labels.withColumnRenamed("label", "of_label"), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )
