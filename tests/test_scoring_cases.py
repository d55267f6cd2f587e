"""Hand-sized cases for message decoding, top-N scoring, predictions and the
stored-list lookups."""

import json
import random

import numpy as np
from pyspark.sql import functions as F

from ratewise.functions.text import strip_unicode_space
from ratewise.operators import events as ev
from ratewise.operators.scoring import predict_pairs, recommend
from ratewise.plans.lookup import answer_lookups, present

FACTORS = "id int, features array<float>"


def test_decode_cases(spark):
    # Message texts made up for the test, including deliberately broken ones.
    cases = [
        ('{"UserId":"a","ProductId":"p","Score":5.0,"Time":1}', ("a", 5.0, 1, "p")),
        ("junk", (None, None, None, None)),
        (None, (None, None, None, None)),
        ("", (None, None, None, None)),
        ('{"UserId":"a","Score":"x","Time":2}', ("a", None, 2, None)),
        ('{"UserId":7,"Score":3,"z":1}', ("7", 3.0, None, None)),
        ('{"userid":"a"}', (None, None, None, None)),
        ('{"UserId":"nan","Score":NaN,"Time":3}', ("nan", "nan", 3, None)),
        ('{"UserId":"q","Score":"NaN","Time":"5"}', ("q", None, None, None)),
        ('[{"UserId":"a"}]', (None, None, None, None)),
        ('{"UserId":" a ","ProductId":"p","Score":1e0,"Time":4.5}', (" a ", 1.0, None, "p")),
    ]
    rows = [(i, None if t is None else t.encode()) for i, (t, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "msg_id long, value binary")
    got = {r.msg_id: (r.UserId, r.Score, r.Time, r.ProductId) for r in ev.decode_messages(df).collect()}
    for i, (_, want) in enumerate(cases):
        g = got[i]
        if want[1] == "nan":
            assert g[1] != g[1] and (g[0], g[2], g[3]) == (want[0], want[2], want[3])
        else:
            assert g == want, (cases[i][0], g)


def test_top_n_example(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 2.0])], FACTORS)
    items = spark.createDataFrame([(0, [4.0, 0.5]), (1, [1.0, 2.0]), (2, [6.0, -1.0])], FACTORS)
    wanted = spark.createDataFrame([(0,), (1,), (1,), (2,)], "id int")
    asked = users.join(wanted.distinct(), "id", "left_semi")
    got = {r.id: [(e.item_index, e.rating) for e in r.recommendations] for r in recommend(asked, items, 2).collect()}
    assert got == {0: [(2, 6.0), (0, 4.0)], 1: [(1, 4.5), (0, 3.0)]}


def _brute_top(users, items, k):
    out = {}
    for uid, uf in users:
        scores = [(float(np.float32(np.dot(np.float32(uf), np.float32(f)))), iid) for iid, f in items]
        scores.sort(key=lambda s: (-s[0], -s[1]))
        out[uid] = [(i, s) for s, i in scores[:k]]
    return out


def test_top_n_blocks_and_ties_match_brute_force(spark):
    rnd = random.Random(3)
    # Values on a 1/8 grid make many exact ties.
    users = [(u, [rnd.randrange(-8, 9) / 8 for _ in range(3)]) for u in range(37)]
    items = [(i, [rnd.randrange(-8, 9) / 8 for _ in range(3)]) for i in range(53)]
    udf = spark.createDataFrame(users, FACTORS)
    idf = spark.createDataFrame(items, FACTORS)
    want = _brute_top(users, items, 5)
    for ub, ib, single in ((4096, 4096, True), (5, 7, True), (5, 7, False), (1, 53, False), (3, 1, False)):
        lists = recommend(udf, idf, 5, ub, ib, single_block=single).collect()
        got = {r.id: [(e.item_index, e.rating) for e in r.recommendations] for r in lists}
        assert got == want, (ub, ib, single)
    small = recommend(udf, idf.limit(3), 5).collect()
    assert all(len(r.recommendations) == 3 for r in small)
    shuffled = recommend(udf, idf, 5, item_block_size=10, broadcast_limit_bytes=0).collect()
    assert {r.id: [(e.item_index, e.rating) for e in r.recommendations] for r in shuffled} == want


def test_top_n_scores_users_in_chunks(spark, monkeypatch):
    from ratewise.operators import scoring as sc

    rnd = random.Random(4)
    users = [(u, [rnd.randrange(-8, 9) / 8 for _ in range(3)]) for u in range(23)]
    items = [(i, [rnd.randrange(-8, 9) / 8 for _ in range(3)]) for i in range(17)]
    monkeypatch.setattr(sc, "_MAX_SCORES_PER_CHUNK", 40)
    lists = recommend(spark.createDataFrame(users, FACTORS), spark.createDataFrame(items, FACTORS), 4).collect()
    got = {r.id: [(e.item_index, e.rating) for e in r.recommendations] for r in lists}
    assert got == _brute_top(users, items, 4)


def test_predictions_drop_cold_start(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 2.0])], FACTORS)
    items = spark.createDataFrame([(0, [4.0, 0.5]), (1, [1.0, 2.0]), (2, [6.0, -1.0])], FACTORS)
    pairs = spark.createDataFrame([(0, 0, 5.0), (1, 1, 4.5), (2, 0, 3.0)], "user_index int, item_index int, Score float")
    pred = predict_pairs(pairs, users, items)
    got = sorted((r.user_index, r.prediction) for r in pred.collect())
    assert got == [(0, 4.0), (1, 4.5)]
    err = pred.select(F.sqrt(F.avg((F.col("prediction") - F.col("Score")) ** 2))).first()[0]
    assert abs(err - 0.70711) < 1e-5


def test_unicode_space_is_stripped(spark):
    typed = ["﻿ U1　", "\tU1\n", " ", "", None, "u 1", "U1"]
    df = spark.createDataFrame([(t,) for t in typed], "t string")
    got = [r[0] for r in df.select(strip_unicode_space(F.col("t"))).collect()]
    assert got == ["U1", "U1", None, None, None, "u 1", "U1"]


def test_lookup_statuses_and_display_rows(spark):
    # Stored list texts and typed ids made up for the test, some malformed on purpose.
    stored = [
        ("a", '[{"item_index":2,"rating":6.0}]'),
        ("b", '[{"ProductId":"p9","Score":4.125}]'),
        ("c", "[{}]"),
        ("d", "[]"),
        ("e", '{"rating":1}'),
        ("f", "{oops"),
        ("g", None),
    ]
    log = spark.createDataFrame(
        [(i, u, t, 1, "v1", None) for i, (u, t) in enumerate(stored)],
        "log_id long, UserId string, recommendations string, batch_id long, model_version string, written_at timestamp",
    )
    names = ["a", "b", "c", "d", "e", "f", "g", "zz", "  ", " a"]
    requests = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "request_id long, requested_user string")
    answers = answer_lookups(requests, log)
    status = {r.request_id: r.status for r in answers.collect()}
    assert [status[i] for i in range(len(names))] == [
        "success", "success", "success", "empty", "empty", "invalid_json", "empty", "not_found", "blank", "success"
    ]
    rows = {(r.request_id, r.position): (r.position_label, r.product, r.score_text) for r in present(answers).collect()}
    assert rows == {
        (0, 1): ("N°01", "2", "6.00"),
        (1, 1): ("N°01", "p9", "4.13"),
        (2, 1): ("N°01", None, "N/A"),
        (9, 1): ("N°01", "2", "6.00"),
    }


def test_single_user_lookup_pushes_the_id_to_the_scan(spark, data_dir, scratch):
    import os

    from ratewise.plans.lookup import compact_log, lookup_user
    from ratewise.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch, "latest")
    log = read_table(spark, root, "recommendation_log")
    compact_log(log, target)
    user = log.select("UserId").first().UserId
    answer = lookup_user(spark, target, "\t" + user + " ")
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(UserId), EqualTo(UserId," in plan
    row = answer.collect()[0]
    assert row.user_id == user and row.status in ("success", "empty", "invalid_json")
    assert lookup_user(spark, target, "no-such-user").collect()[0].status == "not_found"
    assert lookup_user(spark, target, "  ").collect()[0].status == "blank"
