"""Vector codes against codebooks fitted by comparing everything with everything."""

import hashlib
import math
import os

import numpy as np
import pytest

from ratewise.llm.vector_codes import NearestEntries, compress_vectors, embedding_codes


def fit_plainly(rows):
    """Codes, errors and codebooks of ``(vec_id, vector)`` rows whose lengths are one multiple of 8."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    parts = np.array([v for _, v in rows], np.int64).reshape(len(rows), 8, -1)
    codebooks = parts[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        distance = ((parts[:, :, None] - codebooks) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        for p, k in np.ndindex(*codebooks.shape[:2]) if not last else ():
            if (own := nearest[:, p] == k).any():
                codebooks[p, k] = parts[own, p].sum(axis=0) // own.sum()
    codes = {i: ("".join(f"{k:02x}" for k in near), int(error)) for (i, _), near, error in zip(rows, nearest, distance.min(axis=2).sum(axis=1))}
    return codes, codebooks


def vectors_of(spark, rows):
    """A table with columns that clash with names used inside."""
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, label int, components int, code string")


def test_nearest_entries_are_exact():
    draw = np.random.default_rng(3)
    for edge in (1, 7, 100, 5000):
        entries = draw.integers(-300, 300, (16, 5))
        entries[9] = entries[4]
        parts = np.concatenate([draw.integers(-400, 400, (500, 5)), entries, entries + 1])
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        search = NearestEntries(entries, edge)
        for _ in range(2):
            nearest, least = search.find(parts)
            assert nearest.tolist() == distance.argmin(axis=1).tolist() and least.tolist() == distance.min(axis=1).tolist()


def test_odd_vectors(spark):
    draw = np.random.default_rng(4)
    near = draw.normal(0, 0.1, (40, 16)).astype("f4").tolist()
    rows = [(i, near[i % 40], i % 3 or None) for i in range(90)]
    rows += [(100, None, 1), (101, [math.nan] * 16, 1), (102, [None] * 16, None), (103, [math.inf] + [0.0] * 15, 2)]
    coded, codebooks = compress_vectors(vectors_of(spark, rows))
    want, want_codebooks = fit_plainly([row[:2] for row in rows])
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert (codebooks == want_codebooks).all()


def test_short_vectors_are_filled_up(spark):
    coded, codebooks = compress_vectors(vectors_of(spark, [(1, [0.5] * 9, 1), (2, [0.5], None), (3, [], 1), (3, [1e30] * 9, 1)]))
    assert codebooks.shape == (8, 4, 2)
    assert [(r.vec_id, r.error) for r in coded.orderBy("vec_id").collect()] == [(1, 0), (2, 0), (3, 0), (3, 0)]


def test_empty_table(spark):
    coded, codebooks = compress_vectors(vectors_of(spark, []))
    assert coded.count() == 0 and codebooks.size == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_embeddings(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    want, codebooks = fit_plainly([row[:2] for row in rows])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for row in rows:
        if row.vec_id in want:
            by_label[row.label] = by_label.get(row.label, 0) + want[row.vec_id][1]
    labels = {row.vec_id: row.label for row in rows}
    got = embedding_codes(spark, root).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in got)
