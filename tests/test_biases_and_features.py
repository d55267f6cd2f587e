"""The bias model against a direct solve, and features that see only the past."""

import numpy as np
import pytest

import compare
from ratewise.operators.biases import SHRINKAGE, fit_biases, predict_by_biases
from ratewise.operators.profiles import rating_features
from ratewise.plans import features


def exact_levels(rows, mean):
    ids = sorted({("user", u) for u, _, _ in rows} | {("item", p) for _, p, _ in rows})
    at = {x: k for k, x in enumerate(ids)}
    pairs = np.zeros((len(rows), len(ids)))
    for k, (u, p, _) in enumerate(rows):
        pairs[k, at["user", u]] = pairs[k, at["item", p]] = 1
    off = np.array([s for _, _, s in rows]) - mean
    return dict(zip(ids, mean + np.linalg.solve(pairs.T @ pairs + SHRINKAGE * np.eye(len(ids)), pairs.T @ off)))


@pytest.mark.parametrize("share", [0.05, 1.0])
def test_biases_match_a_direct_solve(spark, share):
    draw = np.random.default_rng(3)
    user, item = draw.normal(size=60), draw.normal(size=40)
    rows = [(f"U{i}", f"P{k}", float(np.float32(3 + user[i] + item[k]))) for i in range(60) for k in range(40) if i == 0 or draw.random() < share]
    mean = float(np.mean([s for _, _, s in rows]))
    rated = spark.createDataFrame(rows, "UserId string, ProductId string, Score float")
    levels = fit_biases(rated, mean).cache()
    got = {(r.kind, r.label): r.level for r in levels.collect()}
    want = exact_levels(rows, mean)
    assert got.keys() == want.keys() and max(abs(got[x] - want[x]) for x in want) < 1e-5
    assert levels.where("kind = 'user' AND label = 'U0'").first().n_ratings == 40
    pairs = spark.createDataFrame([("U0", "P1"), ("U0", "new"), ("new", "new")], "UserId string, ProductId string")
    found = {(r.UserId, r.ProductId): r.prediction for r in predict_by_biases(pairs, levels, mean).collect()}
    assert found["new", "new"] == mean and abs(found["U0", "new"] - want["user", "U0"]) < 1e-5
    assert abs(found["U0", "P1"] - (want["user", "U0"] + want["item", "P1"] - mean)) < 2e-5


def test_biases_without_ratings_or_differences(spark):
    schema = "UserId string, ProductId string, Score float"
    assert fit_biases(spark.createDataFrame([], schema), 0.0).isEmpty()
    same = fit_biases(spark.createDataFrame([("a", "x", 4.0), ("b", "x", 4.0)], schema), 4.0)
    assert {r.level for r in same.collect()} == {4.0}


def test_later_ratings_change_no_earlier_features(spark):
    draw = np.random.default_rng(5)
    times = [-(2**40), -1, 0, 5, 5, 2**20, 2**20 + 1, 2**33]
    rows = {(f"U{draw.integers(3)}", f"P{draw.integers(4)}", float(draw.integers(1, 6)), times[draw.integers(8)]) for _ in range(150)}
    schema = "UserId string, ProductId string, Score float, Time long"
    found = lambda rows: {tuple(r) for r in rating_features(spark.createDataFrame(sorted(rows), schema)).collect()}
    everything, early = found(rows), found({r for r in rows if r[3] <= 2**20})
    assert len(everything) == len(rows) and early == {r for r in everything if r[3] <= 2**20}
    for user, product, _, time, *rest in everything:
        for k, of in ((0, user), (1, product)):
            past = [r for r in rows if r[k] == of and r[3] < time]
            n, mean, last = rest[3 * k : 3 * k + 3]
            assert (n, last) == (len(past), max((r[3] for r in past), default=None))
            assert mean == (pytest.approx(np.mean([r[2] for r in past])) if past else None)


def test_profiles_are_stored_for_scoring(spark, scratch):
    rows = [("a", "x", 4.0, 10), ("a", "y", 2.0, 20), ("b", "x", 5.0, 5)]
    features.build_features(spark.createDataFrame(rows, "UserId string, ProductId string, Score float, Time long"), scratch)
    got = {tuple(r) for r in spark.read.parquet(f"{scratch}/profiles").collect()}
    assert got == {("user", "a", 2, 3.0, 20), ("user", "b", 1, 5.0, 5), ("item", "x", 2, 4.5, 10), ("item", "y", 1, 2.0, 20)}
