"""Approximate jobs against exact answers computed by DuckDB, and the
producer job against a decode of what it published."""

import math
import os

import compare
from ratewise.plans import messages, ratings


def test_product_raters_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    exact = dict(compare.duck(root).execute(
        "SELECT ProductId, count(DISTINCT UserId) FROM reviews "
        "WHERE UserId IS NOT NULL AND UserId <> '' AND ProductId IS NOT NULL AND ProductId <> '' GROUP BY 1"
    ).fetchall())
    got = {r.ProductId: r.n_raters_approx for r in ratings.approx_product_raters(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_score_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    con = compare.duck(root)
    scores = {}
    for pid, score in con.execute(ratings.CLEAN_CTE_SQL + "SELECT ProductId, Score FROM clean").fetchall():
        scores.setdefault(pid, []).append(score)
    for r in ratings.approx_score_quantiles(spark, root).collect():
        values = sorted(scores[r.ProductId])
        n = len(values)
        assert r.n_ratings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_published_messages_round_trip(spark, data_dir):
    from ratewise.operators import events as ev
    from ratewise.operators import ratings as rops
    from ratewise.sources.tables import read_table

    root = os.path.join(data_dir, "odd")
    published = messages.publish_rating_events(spark, root)
    decoded = {r.msg_id: (r.UserId, r.ProductId, r.Score, r.Time)
               for r in ev.decode_messages(published.withColumnRenamed("review_id", "msg_id")).collect()}
    keys = {r.review_id: bytes(r.key).decode() for r in published.collect()}
    valid = rops.validate_reviews(read_table(spark, root, "reviews")).filter("reason IS NULL").collect()
    assert decoded.keys() == {r.review_id for r in valid}
    for r in valid:
        assert decoded[r.review_id] == (r.UserId, r.ProductId, r.Score, r.Time)
        assert keys[r.review_id] == r.UserId
