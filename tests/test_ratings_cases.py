"""Hand-sized cases for cleaning, validation, density filtering, the k-core,
dictionaries and the split."""

import hashlib
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from ratewise.operators import dictionary as dic
from ratewise.operators import ratings as ops
from ratewise.sources.tables import read_reviews_csv

# A made-up review export with the awkward spots of real ones: doubled quotes,
# a line break inside a quoted field, a missing user, a non-numeric score, a
# missing time and a zero-padded id.
DIRTY_CSV = '''UserId,ProductId,Note,Score,Time
u1,p1,plain,5,100
u1,p1,"says ""good, cheap"" twice",3,200
u2,p1,"two
lines",4,300
,p2,no user,2,400
u3,p2,bad score,abc,500
u3,p3,no time,1,
007,p3,zero-padded id,2,600
'''


def _csv(scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    return path


def test_dirty_csv_reads_seven_rows(spark, scratch):
    df = read_reviews_csv(spark, _csv(scratch))
    assert df.count() == 7
    assert df.filter(F.col("UserId") == "007").count() == 1


def test_cleaning_keeps_latest_per_pair(spark, scratch):
    df = read_reviews_csv(spark, _csv(scratch))
    got = sorted((r.UserId, r.ProductId, r.Score) for r in ops.clean_ratings(df).collect())
    assert got == [("007", "p3", 2.0), ("u1", "p1", 3.0), ("u2", "p1", 4.0), ("u3", "p3", 1.0)]


def test_csv_export_converts_to_parquet(spark, scratch):
    from ratewise.sources.tables import convert_reviews_csv

    target = os.path.join(scratch, "reviews.parquet")
    convert_reviews_csv(spark, _csv(scratch), target)
    converted = spark.read.parquet(target)
    assert converted.count() == 7 and converted.select("review_id").distinct().count() == 7
    got = sorted((r.UserId, r.ProductId, r.Score) for r in ops.clean_ratings(converted).collect())
    assert got == [("007", "p3", 2.0), ("u1", "p1", 3.0), ("u2", "p1", 4.0), ("u3", "p3", 1.0)]


def test_validation_reasons(spark, scratch):
    df = read_reviews_csv(spark, _csv(scratch)).withColumn("review_id", F.monotonically_increasing_id())
    reasons = sorted((r.reason or "valid") for r in ops.validate_reviews(df).collect())
    assert reasons == ["bad_score", "missing_time", "missing_user", "valid", "valid", "valid", "valid"]


def test_missing_column_stops(spark):
    df = spark.createDataFrame([("u", "p", "5")], "UserId string, ProductId string, Score string")
    try:
        ops.validate_reviews(df.withColumn("review_id", F.lit(1)))
    except ValueError as e:
        assert "Time" in str(e)
    else:
        raise AssertionError("expected a schema error")


def test_score_parsing(spark):
    texts = [" 4 ", "4.0", "4.5", "1e0", "NaN", "0", "6", "-1", "abc", "five", "3 stars", "", None, "\t2\n", ".5", "5."]
    rows = [(f"u{i}", "p", t, 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "UserId string, ProductId string, Score string, Time long")
    got = {r.UserId: r.Score for r in ops.typed_ratings(df).collect()}
    want = [4.0, 4.0, 4.5, 1.0, "nan", 0.0, 6.0, -1.0, None, None, None, None, None, 2.0, 0.5, 5.0]
    for i, w in enumerate(want):
        v = got[f"u{i}"]
        if w == "nan":
            assert v != v
        else:
            assert v == w, (texts[i], v)


def test_density_filter_single_pass(spark):
    pairs = [("u1", "p1"), ("u1", "p2"), ("u2", "p1"), ("u2", "p2"), ("u3", "p1"), ("u3", "p3"), ("u4", "p3")]
    df = spark.createDataFrame([(u, p, 1.0, 1) for u, p in pairs], "UserId string, ProductId string, Score float, Time long")
    got = sorted((r.UserId, r.ProductId) for r in ops.density_filter(df, 2).collect())
    assert got == [("u1", "p1"), ("u1", "p2"), ("u2", "p1"), ("u2", "p2"), ("u3", "p1")]


def _kcore_brute(pairs, k):
    df = pd.DataFrame(pairs, columns=["u", "p"])
    while True:
        uc = df.groupby("u")["p"].transform("size")
        pc = df.groupby("p")["u"].transform("size")
        keep = (uc >= k) & (pc >= k)
        if keep.all():
            return sorted(map(tuple, df.values.tolist()))
        df = df[keep]


def test_kcore_matches_brute_force(spark):
    rnd = random.Random(7)
    pairs = sorted({(f"u{rnd.randrange(40)}", f"p{rnd.randrange(25)}") for _ in range(500)})
    df = spark.createDataFrame([(u, p, 3.0, 1) for u, p in pairs], "UserId string, ProductId string, Score float, Time long")
    for k in (2, 5, 9):
        got = sorted((r.UserId, r.ProductId) for r in ops.k_core(df, k).collect())
        assert got == _kcore_brute(pairs, k)


def test_dictionary_order_and_unseen_index(spark):
    pairs = [("u2", "p1"), ("u1", "p1"), ("u1", "p2"), ("u2", "p2"), ("u3", "p1"), ("U0", "p3")]
    df = spark.createDataFrame([(u, p, 1.0, 1) for u, p in pairs], "UserId string, ProductId string, Score float, Time long")
    dicts = dic.build_dictionaries(df)
    users = {r.label: r.idx for r in dicts.filter("kind = 'user'").collect()}
    # u1 and u2 have two rows each; ties go by byte order, so 'U0' sorts before 'u3'.
    assert users == {"u1": 0, "u2": 1, "U0": 2, "u3": 3}
    items = {r.label: r.idx for r in dicts.filter("kind = 'item'").collect()}
    assert items == {"p1": 0, "p2": 1, "p3": 2}
    probe = spark.createDataFrame([("u2",), ("nobody",), (None,)], "UserId string")
    got = {r.UserId: r.user_index for r in dic.attach_index(probe, dic.user_dictionary(dicts), "UserId", "user_index").collect()}
    assert got == {"u2": 1, "nobody": 4, None: 4}


def test_dictionary_is_dense_over_many_partitions(spark):
    rows = [(f"u{i % 997}", f"p{i % 31}", 1.0, 1) for i in range(20000)]
    df = spark.createDataFrame(rows, "UserId string, ProductId string, Score float, Time long").repartition(13)
    users = dic.dense_rank_by_count(df, "UserId").toPandas()
    assert sorted(users["idx"]) == list(range(997))
    ordered = users.sort_values("idx")
    keys = list(zip(-ordered["n"], ordered["label"].map(lambda s: s.encode())))
    assert keys == sorted(keys)


def test_score_followed_by_a_unicode_line_break_is_no_number(spark):
    from ratewise.functions.text import parse_score

    rows = [("4\u0085",), ("4\u2028",), ("4\n",), (" 4.5 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_score(F.col("s"))).collect()]
    assert got == [None, None, 4.0, 4.5]
