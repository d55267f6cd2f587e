"""Batch scoring with the saved model: top-5 lists, their JSON form, catalogue
coverage and popularity, per-pair predictions and prediction error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.config import TOP_N
from ratewise.functions.text import split_bucket, strip_unicode_space
from ratewise.operators import ratings as rops
from ratewise.operators.scoring import dot, explode_recommendations, recommend, recommendations_json
from ratewise.sources.model_store import ModelBundle, load_bundle
from ratewise.sources.tables import read_table

# Top 5 per scorable user in SQL: every item scored by the FLOAT dot product,
# ties to the higher item_index.
TOP5_CTE_SQL = r"""
WITH users AS (
  SELECT d.UserId, f.features FROM user_dictionary d JOIN user_factors f ON f.id = d.user_index
), scored AS (
  SELECT u.UserId, i.id AS item_index, list_dot_product(u.features, i.features)::FLOAT AS rating
  FROM users u, item_factors i
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY UserId ORDER BY rating DESC, item_index DESC) AS rank FROM scored
), top5 AS (
  SELECT r.UserId, CAST(r.rank AS INTEGER) AS rank, r.item_index, d.ProductId, r.rating
  FROM ranked r LEFT JOIN item_dictionary d ON d.item_index = r.item_index WHERE r.rank <= 5
)
"""

RECOMMEND_ALL_USERS_SQL = TOP5_CTE_SQL + "SELECT * FROM top5"

CATALOG_COVERAGE_SQL = TOP5_CTE_SQL + r"""
SELECT (SELECT count(*) FROM item_factors) AS n_items, count(DISTINCT item_index) AS n_recommended,
       count(DISTINCT item_index) / (SELECT count(*) FROM item_factors)::DOUBLE AS coverage
FROM top5
"""

RECOMMENDED_ITEM_POPULARITY_SQL = TOP5_CTE_SQL + r"""
SELECT item_index, any_value(ProductId) AS ProductId, count(DISTINCT UserId) AS n_users,
       count(*) FILTER (WHERE rank = 1) AS n_first
FROM top5 GROUP BY item_index
"""

PREDICT_CTE_SQL = r"""
, predicted AS (
  SELECT c.UserId, c.ProductId, c.Score, ud.user_index, idd.item_index,
         list_dot_product(uf.features, itf.features)::FLOAT AS prediction
  FROM clean c
  JOIN user_dictionary ud ON ud.UserId = c.UserId
  JOIN item_dictionary idd ON idd.ProductId = c.ProductId
  JOIN user_factors uf ON uf.id = ud.user_index
  JOIN item_factors itf ON itf.id = idd.item_index
)
"""


def _clean_sql():
    from ratewise.plans.ratings import CLEAN_CTE_SQL

    return CLEAN_CTE_SQL


PREDICT_RATINGS_SQL = _clean_sql() + PREDICT_CTE_SQL + "SELECT * FROM predicted"

RMSE_GIVEN_MODEL_SQL = _clean_sql() + PREDICT_CTE_SQL + r"""
SELECT count(*) AS n_pairs, sqrt(avg(power(CAST(prediction AS DOUBLE) - Score, 2))) AS rmse
FROM predicted
WHERE (('0x' || substr(md5('42|' || UserId || '|' || ProductId), 1, 8))::BIGINT % 100) >= 80
"""

PER_USER_ERROR_SQL = _clean_sql() + PREDICT_CTE_SQL + r"""
SELECT UserId, count(*) AS n_pairs, avg(CAST(prediction AS DOUBLE) - Score) AS mean_error,
       sqrt(avg(power(CAST(prediction AS DOUBLE) - Score, 2))) AS rmse
FROM predicted GROUP BY UserId
"""

RATED_ITEMS_IN_RECOMMENDATIONS_SQL = _clean_sql() + "," + TOP5_CTE_SQL.strip()[len("WITH"):] + r"""
SELECT t.UserId, count(*) AS n_recommended, count(c.UserId) AS n_rated
FROM top5 t LEFT JOIN clean c ON c.UserId = t.UserId AND c.ProductId = t.ProductId
GROUP BY t.UserId
"""

RECOMMEND_REQUESTED_USERS_SQL = TOP5_CTE_SQL + r"""
, asked AS (
  SELECT DISTINCT regexp_replace(requested_user, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS UserId
  FROM lookup_requests
)
SELECT UserId, list({'item_index': item_index, 'rating': rating} ORDER BY rank) AS recommendations
FROM top5 WHERE UserId IN (SELECT UserId FROM asked) GROUP BY UserId
"""

SERIALIZE_RECOMMENDATIONS_SQL = TOP5_CTE_SQL + r"""
SELECT UserId, to_json(list({'item_index': item_index, 'rating': rating} ORDER BY rank))::VARCHAR AS recommendations
FROM top5 GROUP BY UserId
"""


def _bundle(spark: SparkSession, root: str) -> ModelBundle:
    return load_bundle(spark, root)


def top_lists(bundle: ModelBundle, users: DataFrame | None = None, n: int = TOP_N) -> DataFrame:
    """(UserId, recommendations) for the dictionary users in ``users`` (all
    dictionary users when None) that have factors."""
    known = bundle.user_dictionary
    if users is not None:
        known = known.join(users.select("UserId").distinct(), "UserId", "left_semi")
    factors = bundle.user_factors.join(known.select(F.col("user_index").alias("id")), "id", "left_semi")
    lists = recommend(factors, bundle.item_factors, n)
    return lists.join(known.select(F.col("user_index").alias("id"), "UserId"), "id").select("UserId", "recommendations")


def ranked_rows(bundle: ModelBundle, lists: DataFrame) -> DataFrame:
    """One row per list entry, with ProductId restored from the item dictionary."""
    rows = explode_recommendations(lists)
    return rows.join(bundle.item_dictionary.select("item_index", "ProductId"), "item_index", "left").select(
        "UserId", "rank", "item_index", "ProductId", "rating"
    )


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 products of every scorable user, with product ids restored."""
    bundle = _bundle(spark, root)
    return ranked_rows(bundle, top_lists(bundle))


def serialize_lists(lists: DataFrame) -> DataFrame:
    """(UserId, recommendations) with the list rendered as the stored JSON text
    ``[{"item_index":I,"rating":R},...]``. Ratings are written with the digits
    of their exact value, so the parsed number equals the FLOAT rating."""
    return lists.select("UserId", recommendations_json(F.col("recommendations")).alias("recommendations"))


def serialize_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every scorable user's top-5 list as the JSON text the log stores."""
    return serialize_lists(top_lists(_bundle(spark, root)))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the catalogue that reaches at least one top-5 list."""
    bundle = _bundle(spark, root)
    rows = ranked_rows(bundle, top_lists(bundle))
    n_items = bundle.item_factors.agg(F.count(F.lit(1)).alias("n_items"))
    n_rec = rows.agg(F.count_distinct("item_index").alias("n_recommended"))
    return n_items.crossJoin(n_rec).select(
        "n_items", "n_recommended", (F.col("n_recommended") / F.col("n_items")).cast("double").alias("coverage")
    )


def recommended_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How many users get each product in their top 5, and in first place."""
    bundle = _bundle(spark, root)
    rows = ranked_rows(bundle, top_lists(bundle))
    return rows.groupBy("item_index").agg(
        F.first("ProductId", ignorenulls=True).alias("ProductId"),
        F.count_distinct("UserId").alias("n_users"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("n_first"),
    )


def rated_items_in_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Per user: top-5 size and how many of those products the user already rated."""
    bundle = _bundle(spark, root)
    rows = ranked_rows(bundle, top_lists(bundle))
    rated = rops.clean_ratings(read_table(spark, root, "reviews")).select("UserId", "ProductId", F.lit(1).alias("rated"))
    joined = rows.join(rated, ["UserId", "ProductId"], "left")
    return joined.groupBy("UserId").agg(
        F.count(F.lit(1)).alias("n_recommended"), F.count("rated").alias("n_rated")
    )


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct normalised user ids typed into lookup requests."""
    return requests.select(strip_unicode_space(F.col("requested_user")).alias("UserId")).filter(F.col("UserId").isNotNull()).distinct()


def recommend_requested_users(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 of each distinct known user named in lookup requests, once per user."""
    bundle = _bundle(spark, root)
    return top_lists(bundle, requested_users(read_table(spark, root, "lookup_requests")))


def predicted(bundle: ModelBundle, ratings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model's ``prediction`` for each of ``ratings`` that it can score, with the
    columns ``keep`` of the ratings.

    Each dictionary meets its factors first, so the ratings are joined only twice.
    """
    users = bundle.known_users().withColumnRenamed("features", "_user")
    factors = bundle.item_factors.select(F.col("id").alias("item_index"), F.col("features").alias("_item"))
    items = bundle.item_dictionary.join(factors, "item_index")
    pairs = ratings.join(users, "UserId").join(items, "ProductId")
    return pairs.select("UserId", "ProductId", "Score", "user_index", "item_index", *keep, dot(F.col("_user"), F.col("_item")).alias("prediction"))


def predict_clean(spark: SparkSession, root: str) -> DataFrame:
    return predicted(_bundle(spark, root), rops.clean_ratings(read_table(spark, root, "reviews")))


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Saved-model prediction for each clean pair; cold-start pairs are dropped."""
    return predict_clean(spark, root)


def rmse_given_model(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the saved model on held-out pairs (split rule's test side)."""
    pred = predict_clean(spark, root)
    test = pred.filter(split_bucket(F.col("UserId"), F.col("ProductId"), "42", 100) >= 80)
    err = F.col("prediction").cast("double") - F.col("Score").cast("double")
    return test.agg(F.count(F.lit(1)).alias("n_pairs"), F.sqrt(F.avg(err * err)).alias("rmse"))


def per_user_error(spark: SparkSession, root: str) -> DataFrame:
    """Per user: scored pairs, mean signed error and RMSE of the saved model."""
    pred = predict_clean(spark, root)
    err = F.col("prediction").cast("double") - F.col("Score").cast("double")
    return pred.groupBy("UserId").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(err).alias("mean_error"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
