"""Training invariants on small made-up ratings: factor shapes, determinism,
save and load, the grid report, a full training run, and recovery of planted
low-rank ratings."""

import datetime as dt
import glob
import os
import random
import tempfile

from ratewise.config import TrainConfig
from ratewise.plans.backtest import backtest

SMALL = TrainConfig(ranks=(2, 4), reg_params=(0.1,), num_folds=2, max_iter=5, num_blocks=2)


def _reviews(spark, n_users=30, n_items=20, seed=5):
    """Random reviews made up for the test."""
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for u in range(n_users):
        for i in rnd.sample(range(n_items), 12):
            rid += 1
            rows.append((rid, f"P{i:03d}", f"U{u:03d}", str(rnd.randint(1, 5)), 1_700_000_000 + rid))
    return spark.createDataFrame(rows, "review_id long, ProductId string, UserId string, Score string, Time long")


def _shuffle_files(spark):
    # Spark names its shuffle files by the number of the shuffle.
    local = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*"))


def test_backtest_sees_only_the_past(spark):
    year = lambda y: int(dt.datetime(y, 6, 1, tzinfo=dt.timezone.utc).timestamp())
    users, items = range(8), range(8)
    # Ratings made up for the test.
    taste = lambda u, p: 1 + (u % 4) * (1 + p % 3) / 3
    rows = [(f"U{u}", f"P{p}", str(taste(u, p)), year(2001)) for u in users for p in items if (u + p) % 5]
    rows += [(f"U{u}", f"P{p}", str(taste(u, p)), year(2003)) for u in users for p in items if (u + p) % 5 == 0]
    # Rated again later: the first year must keep its own score.
    rows += [("U0", "P1", "99", year(2003)), ("U0", "new", "3", year(2003)), ("U0", "P1", "3", None), ("U0", "P2", "3", 2**60)]
    reviews = spark.createDataFrame(rows, "UserId string, ProductId string, Score string, Time long")
    config = TrainConfig(num_blocks=2)
    first, second = backtest(reviews.where("Score <> '99'"), config).orderBy("year").collect()
    n_train = sum((u + p) % 5 > 0 for u in users for p in items)
    assert tuple(first) == (2001, 0, n_train, 0, None, None)
    assert tuple(second)[:4] == (2003, n_train, 64 - n_train + 1, 64 - n_train)
    assert second.rmse_model < second.rmse_mean / 2
    again = backtest(reviews, config).where("year = 2003").first()
    assert again.n_scored == second.n_scored + 1 and again.rmse_mean > 20
