"""Solving for the latent vector of a user (or product) from their ratings alone.

The vector ``x`` of someone with ``n`` ratings minimises the sum of
``(score - x·y)²`` over them plus ``reg·n·|x|²``, where ``y`` is the known vector
of the other side. Each solution needs only sums over the ratings. Where someone
has more ratings than the vectors have components, a triangular matrix with the
same sums stands in for them, so that very many ratings of one user are reduced
where they are read and only a few rows of them are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import ship_by_value

ship_by_value(__name__)

REG = 0.1

# Numbers in the products of ratings that are summed at once.
_MAX_PRODUCTS = 4 * 1024 * 1024
_SCHEMA = "label string, n long, row array<double>"


def _grouped(labels: pa.Array, n: np.ndarray, rows: np.ndarray):
    """Bring rows of a label together. Yields nothing twice: labels, where each
    begins, its number of ratings, and its rows, at most one more than components."""
    encoded = labels.dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    sizes = np.diff(starts, append=len(order))
    n_ratings, rows, width = np.add.reduceat(n[order], starts), rows[order], rows.shape[1]
    parts, last = [], 0
    for i in np.flatnonzero(sizes > width):
        parts += [rows[last : starts[i]], np.linalg.qr(rows[starts[i] : starts[i] + sizes[i]], mode="r")]
        last = starts[i] + sizes[i]
    sizes = np.minimum(sizes, width)
    return encoded.dictionary, np.cumsum(sizes) - sizes, n_ratings, np.concatenate([*parts, rows[last:]])


def _read(batch: pa.RecordBatch):
    rows = batch.column(2).flatten().to_numpy(zero_copy_only=False)
    return batch.column(0), batch.column(1).to_numpy(zero_copy_only=False), rows.reshape(batch.num_rows, -1)


def _write(labels: pa.Array, starts: np.ndarray, n_ratings: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Each label's rows; the first carries its number of ratings."""
    n = np.zeros(len(rows), np.int64)
    n[starts] = n_ratings
    owner = np.cumsum(np.isin(np.arange(len(rows)), starts)) - 1
    offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    listed = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
    return pa.RecordBatch.from_arrays([labels.take(pa.array(owner)), pa.array(n), listed], ["label", "n", "row"])


def _condense(batches):
    for batch in batches:
        if batch.num_rows:
            yield _write(*_grouped(*_read(batch)))


def _solve(reg: float):
    def solutions(labels, starts, n_ratings, rows):
        width = rows.shape[1]
        ends, step = np.append(starts[1:], len(rows)), max(_MAX_PRODUCTS // width**3, 1)
        for low in range(0, len(starts), step):
            begin, high = starts[low], min(low + step, len(starts))
            part = rows[begin : ends[high - 1]]
            sums = np.add.reduceat(part[:, :, None] * part[:, None, :], starts[low:high] - begin)
            left = sums[:, :-1, :-1] + reg * n_ratings[low:high, None, None] * np.eye(width - 1)
            x = np.linalg.solve(left, sums[:, :-1, -1:])[:, :, 0]
            offsets = pa.array(np.arange(len(x) + 1) * (width - 1), pa.int32())
            features = pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([labels.slice(low, high - low), pa.array(n_ratings[low:high]), features], ["label", "n_ratings", "features"])

    def solve(batches):
        # Labels come in order, so only the last one of a batch can go on in the next.
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                batch = pa.concat_batches([waiting.cast(batch.schema), batch])
            same = pc.equal(batch.column(0), batch.column(0)[-1]).to_numpy(zero_copy_only=False)
            done = int(np.argmax(same))
            waiting = next(_condense([batch.slice(done)]))
            if done:
                yield from solutions(*_grouped(*_read(batch.slice(0, done))))
        if waiting is not None:
            yield from solutions(*_grouped(*_read(waiting)))

    return solve


def solve_vectors(ratings: DataFrame, reg: float = REG) -> DataFrame:
    """``label``, ``n_ratings`` and ``features`` (doubles) of every label in ``ratings``.

    ``ratings`` has one row per rating: ``label`` (whose vector is wanted),
    ``Score`` (finite) and ``features`` (the vector of what was rated, or of who
    rated; all of one length).
    """
    rows = ratings.select("label", F.lit(1).cast("long").alias("n"), F.concat(F.col("features").cast("array<double>"), F.array(F.col("Score").cast("double"))).alias("row"))
    condensed = rows.mapInArrow(_condense, _SCHEMA)
    return condensed.repartition("label").sortWithinPartitions("label").mapInArrow(_solve(reg), "label string, n_ratings long, features array<double>")
