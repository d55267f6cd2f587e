"""The command-line jobs: a training run publishes a version, and a failure
gives exit status 1."""

import os

from ratewise import cli
from ratewise.sources.model_store import latest_complete_version


def test_train_command_publishes_a_version(spark, data_dir, scratch):
    reviews = os.path.join(data_dir, "sf0.001", "reviews.parquet")
    models = os.path.join(scratch, "models")
    status = cli.main(["train", "--reviews", reviews, "--model-root", models, "--ranks", "2", "--reg-params", "0.1",
                       "--folds", "2", "--max-iter", "3", "--blocks", "2"])
    assert status == 0
    assert latest_complete_version(spark, models) is not None


def test_failed_command_exits_with_status_1(spark, scratch):
    status = cli.main(["train", "--reviews", os.path.join(scratch, "missing.parquet"), "--model-root", os.path.join(scratch, "m")])
    assert status == 1
    assert latest_complete_version(spark, os.path.join(scratch, "m")) is None


def test_publish_command_writes_messages_and_quarantine(spark, data_dir, scratch):
    reviews = os.path.join(data_dir, "sf0.001", "reviews.parquet")
    sink, quarantine = os.path.join(scratch, "topic"), os.path.join(scratch, "quarantine")
    assert cli.main(["publish", "--reviews", reviews, "--sink", sink, "--quarantine", quarantine]) == 0
    published = spark.read.parquet(sink).count()
    rejected = spark.read.parquet(quarantine).count()
    assert published + rejected == spark.read.parquet(reviews).count()


def test_refresh_and_score_commands(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    models, log = os.path.join(scratch, "models"), os.path.join(scratch, "log")
    messages = os.path.join(root, "rating_messages.parquet")
    assert cli.main(["refresh", "--reviews", os.path.join(root, "reviews.parquet"), "--messages", messages, "--model-root", models,
                     "--ranks", "2", "--reg-params", "0.1", "--folds", "2", "--max-iter", "3", "--blocks", "2"]) == 0
    assert cli.main(["score", "--messages", messages, "--model", models, "--log", log, "--checkpoint", os.path.join(scratch, "ck"), "--once"]) == 0
    versions = {r.model_version for r in spark.read.parquet(log).select("model_version").distinct().collect()}
    assert versions == {os.path.basename(latest_complete_version(spark, models))}
