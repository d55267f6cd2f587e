"""Solving vectors from ratings, and the stream that lists products for new users."""

import json
import os

import duckdb
import numpy as np
import pytest

from ratewise.operators.fold_in import solve_vectors
from ratewise.sources.model_store import ModelBundle


def solve_one(vectors, scores, reg=0.1):
    y, s = np.array(vectors, float), np.array(scores, float)
    return np.linalg.solve(y.T @ y + reg * len(s) * np.eye(y.shape[1]), y.T @ s)


def test_vectors_match_a_direct_solution(spark):
    draw = np.random.default_rng(1)
    # One user has most of the ratings; batches are small, so that users span several.
    users = np.where(draw.random(6000) < 0.6, "hot", [f"u{i}" for i in draw.integers(0, 900, 6000)])
    vectors, scores = draw.normal(size=(6000, 4)), draw.integers(1, 6, 6000)
    rows = [(u, float(s), v.tolist()) for u, s, v in zip(users.tolist(), scores, vectors)]
    ratings = spark.createDataFrame(rows, "label string, Score float, features array<double>").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r.label: (r.n_ratings, r.features) for r in solve_vectors(ratings).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(got) == set(users)
    for user, (n, x) in got.items():
        own = users == user
        assert n == own.sum()
        np.testing.assert_allclose(x, solve_one(vectors[own], scores[own]), atol=1e-9)


def test_no_ratings_give_no_vectors(spark):
    assert solve_vectors(spark.createDataFrame([], "label string, Score float, features array<float>")).count() == 0


def _model(spark):
    users = spark.createDataFrame([], "user_index int, UserId string")
    items = spark.createDataFrame([(0, "P0"), (1, "P1"), (2, "P2"), (3, "no vector")], "item_index int, ProductId string")
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.5, 0.5])], "id int, features array<float>")
    return ModelBundle(users, items, spark.createDataFrame([], "id int, features array<float>"), vectors, "v1")
