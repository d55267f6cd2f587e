"""Physical-plan checks: scans read only the columns a job needs, per-key
reductions are partial aggregates, and top-N scoring never pairs rows."""

import os

import pytest

from ratewise.operators.components import connected_components
from ratewise.operators.ratings import filter_sparse_items, filter_sparse_users
from ratewise.plans import lookup, ratings, scoring
from ratewise.session import stored


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_scans_read_only_rating_columns(spark, data_dir):
    plan = _plan(ratings.clean_ratings(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema:")[1]
        assert "Text" not in read and "Summary" not in read and "ProfileName" not in read


def test_deduplication_aggregates_map_side(spark, data_dir):
    plan = _plan(ratings.clean_ratings(spark, os.path.join(data_dir, "sf0.001")))
    # The kept row is chosen by a partial aggregate before the shuffle, so a
    # user with very many rows does not reach one task whole.
    assert "partial_max" in plan


def test_top_n_scores_blocks_without_pairing_rows(spark, data_dir):
    plan = _plan(scoring.recommend_all_users(spark, os.path.join(data_dir, "sf0.001")))
    assert "MapInArrow" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_list_needs_no_window(spark, data_dir):
    plan = _plan(lookup.lookup_recommendations(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in plan


def test_density_filter_uses_semi_joins_not_windows(spark, data_dir):
    plan = _plan(ratings.prepare_training_ratings(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("LeftSemi") >= 2
    assert "Window" not in plan


@pytest.fixture()
def no_broadcasts(spark):
    """Sizes at which a small test shows what large tables get."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _splits_hot_keys(df):
    df.collect()
    return "skew=true" in _plan(df)


def test_rows_of_one_user_or_product_are_split(spark, no_broadcasts):
    rows = [("hot", f"P{i}", 4.0, i) for i in range(20_000)] + [(f"U{i % 300}", "hot", 4.0, i) for i in range(20_000)]
    table = stored(spark.createDataFrame(rows, "UserId string, ProductId string, Score float, Time long").repartition(8), "skewed-ratings")
    assert _splits_hot_keys(filter_sparse_users(table))
    assert _splits_hot_keys(filter_sparse_items(table))


def test_lookups_of_one_user_are_split(spark, no_broadcasts):
    requests = spark.range(20_000).selectExpr("id AS request_id", "IF(id % 10 = 0, concat('U', id), 'hot') AS requested_user").repartition(8)
    log = spark.range(2000).selectExpr("id AS log_id", "concat('U', id) AS UserId", "'[]' AS recommendations", "id AS batch_id", "'v' AS model_version", "current_timestamp() AS written_at")
    assert _splits_hot_keys(lookup.answer_lookups(stored(requests, "skewed-requests"), log))


def test_components_of_a_star(spark, no_broadcasts):
    links = spark.range(1, 3000).selectExpr("concat('n', id) AS a", "'hub' AS b")
    assert {tuple(r) for r in connected_components(links).select("component").distinct().collect()} == {("hub",)}
