"""Product jobs: similar known products against SQL and by hand."""

import os

import numpy as np
import pytest

import compare
from ratewise.operators.scoring import recommend


@pytest.mark.parametrize("block", [3, 7, 100])
def test_lists_hold_one_variant_of_an_article(spark, block):
    draw = np.random.default_rng(block)
    items = [(i, draw.integers(-3, 4, 2).astype(float).tolist(), int(draw.integers(0, 9))) for i in range(40)]
    users = [(i, draw.integers(-3, 4, 2).astype(float).tolist()) for i in range(20)]
    catalogue = spark.createDataFrame(items, "id int, features array<float>, article int")
    people = spark.createDataFrame(users, "id int, features array<float>")
    got = {r.id: [(e["rating"], e["item_index"]) for e in r.recommendations] for r in recommend(people, catalogue, item_block_size=block, single_block=False).collect()}
    for i, x in users:
        best = {}
        for item, y, article in items:
            best[article] = max(best.get(article, (-np.inf, 0)), (float(np.dot(x, y)), item))
        assert got[i] == sorted(best.values(), reverse=True)[:5]
