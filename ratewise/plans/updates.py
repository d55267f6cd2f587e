"""Bringing the saved model up to date between trainings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.config import TrainConfig
from ratewise.functions.text import utc_day_of_timestamp
from ratewise.operators.dictionary import rank_labels
from ratewise.operators.events import first_arrivals, valid_events
from ratewise.operators.fold_in import solve_vectors
from ratewise.operators.joins import join_one_per_key
from ratewise.plans.common import with_scalar
from ratewise.plans.messages import DECODE_CTE_SQL
from ratewise.plans.scoring import RMSE_GIVEN_MODEL_SQL, predicted, rmse_given_model
from ratewise.plans.streams import retrain
from ratewise.session import run_folder, stored
from ratewise.sources.model_store import ModelBundle, load_bundle, new_version, save_bundle
from ratewise.sources.tables import read_table
from ratewise.streaming import upserts
from ratewise.streaming.fold_in import is_finite

# The model has drifted when its recent error is more than this many times its held-out error.
DRIFT_FACTOR = 1.1

RETRAIN_ON_DRIFT_SQL = DECODE_CTE_SQL + f"""
, firsts AS (
  SELECT UserId, ProductId, Score, min(ts) AS ts FROM valid GROUP BY UserId, ProductId, Score, "Time"
), daily AS (
  SELECT CAST(floor(epoch_us(e.ts) / 86400000000) AS INTEGER) AS d, count(*) AS n,
         sum(power(CAST(list_dot_product(uf.features, itf.features)::FLOAT AS DOUBLE) - e.Score, 2)) AS squares
  FROM firsts e JOIN user_dictionary ud ON ud.UserId = e.UserId JOIN item_dictionary idd ON idd.ProductId = e.ProductId
  JOIN user_factors uf ON uf.id = ud.user_index JOIN item_factors itf ON itf.id = idd.item_index GROUP BY 1
), recent AS (
  SELECT d, CAST(sum(n) OVER w AS BIGINT) AS n_scored, sqrt(sum(squares) OVER w / sum(n) OVER w) AS recent_rmse
  FROM daily WINDOW w AS (ORDER BY d RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT DATE '1970-01-01' + d AS day, n_scored, recent_rmse, held.rmse AS held_out_rmse,
       coalesce(recent_rmse > {DRIFT_FACTOR} * held.rmse, false) AS drifted
FROM recent, ({RMSE_GIVEN_MODEL_SQL}) held
"""


def _solved(ratings: DataFrame, solve_for: str, given: str, vectors: DataFrame) -> DataFrame:
    """Vectors of all ``solve_for`` ids with an event, from their ratings of ``given`` ids with ``vectors``."""
    changed = ratings.where("source = 'event'").select(solve_for).distinct()
    own = join_one_per_key(ratings, changed, solve_for, "left_semi")
    rated = join_one_per_key(own, vectors.withColumnRenamed("label", given), given)
    return stored(solve_vectors(rated.select(F.col(solve_for).alias("label"), "Score", "features")), "solved-vectors")


def _latest_vectors(solved: DataFrame, saved: DataFrame) -> DataFrame:
    """``label`` and ``features``: the solved vector where there is one, else the saved one."""
    new = solved.select("label", F.col("features").alias("new"))
    return saved.join(new, "label", "full").select("label", F.coalesce("new", F.col("features").cast("array<double>")).alias("features"))


def solve_changed(ratings: DataFrame, bundle: ModelBundle) -> tuple[DataFrame, DataFrame]:
    """New vectors of the users, then of the products, with event ratings.

    ``ratings`` has the latest rating of each user and product and its ``source``.
    Both results have ``label``, ``n_ratings`` and ``features``. Products are solved
    from the users' new vectors. Ids without a rating to solve from are absent.
    """
    ratings = stored(ratings.where(is_finite(F.col("Score"))), "finite-ratings")
    items = bundle.item_dictionary.join(bundle.item_factors.withColumnRenamed("id", "item_index"), "item_index")
    users = _solved(ratings, "UserId", "ProductId", items.select(F.col("ProductId").alias("label"), "features"))
    known = bundle.known_users().select(F.col("UserId").alias("label"), "features")
    return users, _solved(ratings, "ProductId", "UserId", _latest_vectors(users, known))


def _extended(dictionary: DataFrame, solved: DataFrame) -> DataFrame:
    """A dictionary (index, label) with the solved ids that it lacks after the known ones."""
    index, label = dictionary.columns
    first = (dictionary.agg(F.max(index)).first()[0] if dictionary.head(1) else -1) + 1
    missing = solved.select(F.col("label").alias(label)).join(dictionary, label, "left_anti")
    numbered = rank_labels(missing.select(F.lit(label).alias("kind"), F.col(label).alias("label")))
    return dictionary.union(numbered.select((F.col("idx") + first).cast("int"), "label"))


def _factors(dictionary: DataFrame, factors: DataFrame, solved: DataFrame) -> DataFrame:
    """``factors`` with the solved vectors in place of the saved ones and beside them."""
    index, label = dictionary.columns
    new = solved.join(dictionary, F.col("label") == F.col(label)).select(F.col(index).alias("id"), F.col("features").cast("array<float>").alias("features"))
    return factors.select("id", "features").join(new, "id", "left_anti").union(new)


def publish_update(bundle: ModelBundle, users: DataFrame, items: DataFrame, model_root: str) -> str:
    """Save the model with the solved vectors as its next version; returns the folder.

    Known ids keep their indexes, new ones follow. Scoring goes on with the old
    version until the new one is complete.
    """
    user_dictionary = stored(_extended(bundle.user_dictionary.select("user_index", "UserId"), users), "user-dictionary")
    item_dictionary = stored(_extended(bundle.item_dictionary.select("item_index", "ProductId"), items), "item-dictionary")
    return save_bundle(
        model_root, new_version(), user_dictionary, item_dictionary,
        _factors(user_dictionary, bundle.user_factors, users), _factors(item_dictionary, bundle.item_factors, items),
    )


def update_model_factors(spark: SparkSession, root: str) -> DataFrame:
    """Solve anew the users and products with new ratings, publish the result as
    the next model version, and return the solved vectors."""
    bundle, folder = load_bundle(spark, root), run_folder(spark, "update_model_factors")
    ratings = upserts.ratings_table(spark, f"{folder}/ratings")
    upserts.merge_reviews(ratings, read_table(spark, root, "reviews"))
    ratings.merge(upserts.event_ratings(read_table(spark, root, "rating_messages")))
    users, items = solve_changed(ratings.read(), bundle)
    publish_update(bundle, users, items, f"{folder}/models")
    columns = ["label", "n_ratings", "features"]
    return users.select(F.lit("user").alias("kind"), *columns).union(items.select(F.lit("item").alias("kind"), *columns))


def recent_errors(events: DataFrame, bundle: ModelBundle, days: int = 7) -> DataFrame:
    """(day, n_scored, recent_rmse): the model's error on the events that arrived on each
    day or the ``days`` - 1 days before it, for days with an event that it can score."""
    error = F.col("prediction").cast("double") - F.col("Score").cast("double")
    scored = predicted(bundle, events, keep=("ts",)).groupBy(utc_day_of_timestamp(F.col("ts")).alias("day"))
    daily = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("squares"))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)  # over one row a day
    n = F.sum("n").over(week)
    return daily.select("day", n.alias("n_scored"), F.sqrt(F.sum("squares").over(week) / n).alias("recent_rmse"))


def with_drift(recent: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add ``held_out_rmse``, from the one row of ``held_out``, and ``drifted``."""
    both = with_scalar(recent, held_out.select(F.col("rmse").alias("held_out_rmse")))
    return both.withColumn("drifted", F.coalesce(F.col("recent_rmse") > DRIFT_FACTOR * F.col("held_out_rmse"), F.lit(False)))


def retrain_if_drifted(drift: DataFrame, reviews: DataFrame, messages: DataFrame, model_root: str,
                       config: TrainConfig = TrainConfig()) -> dict | None:
    """Retrain on reviews and events, and publish a new version under ``model_root``, if
    the latest day of ``drift`` has drifted. Returns the training report, or None."""
    latest = drift.orderBy(F.desc("day")).first()
    return retrain(reviews, messages, model_root, config) if latest and latest.drifted else None


def retrain_on_drift(spark: SparkSession, root: str, config: TrainConfig = TrainConfig()) -> DataFrame:
    """Is the saved model clearly worse on recent events than on held-out ratings? If it
    is so on the latest day, a new model is trained and published."""
    reviews, messages = read_table(spark, root, "reviews"), read_table(spark, root, "rating_messages")
    recent = recent_errors(first_arrivals(valid_events(messages)), load_bundle(spark, root))
    drift = stored(with_drift(recent, rmse_given_model(spark, root)), "model-drift")
    retrain_if_drifted(drift, reviews, messages, f"{run_folder(spark, 'retrain_on_drift')}/models", config)
    return drift
