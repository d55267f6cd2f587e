"""Partial refresh of the saved model against direct solutions."""

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

import compare
from ratewise.config import TrainConfig
from ratewise.plans import updates
from ratewise.sources.model_store import latest_complete_version


SMALL = TrainConfig(ranks=(2,), reg_params=(0.1,), num_folds=2, max_iter=2, num_blocks=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    compare.assert_same(updates.retrain_on_drift(spark, root, SMALL), compare.duck(root), updates.RETRAIN_ON_DRIFT_SQL)


def test_only_drift_on_the_latest_day_publishes_a_model(spark, data_dir, scratch):
    reviews, messages = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("reviews", "rating_messages"))
    drift = lambda *drifted: spark.createDataFrame([(dt.date(2026, 1, i + 1), d) for i, d in enumerate(drifted)], "day date, drifted boolean")
    assert updates.retrain_if_drifted(drift(True, False), reviews, messages, scratch, SMALL) is None
    assert updates.retrain_if_drifted(drift(), reviews, messages, scratch, SMALL) is None
    assert latest_complete_version(spark, scratch) is None
    report = updates.retrain_if_drifted(drift(False, True), reviews, messages, scratch, SMALL)
    assert latest_complete_version(spark, scratch).endswith(report["model_version"])
