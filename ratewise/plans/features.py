"""Feature store: the history behind every known rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ratings as ops
from ratewise.operators.events import valid_events
from ratewise.operators.profiles import current_profiles, rating_features
from ratewise.plans.messages import DECODE_CTE_SQL
from ratewise.plans.ratings import CLEAN_CTE_SQL
from ratewise.session import run_folder, stored
from ratewise.sources.tables import read_table

BUILD_RATING_FEATURES_SQL = CLEAN_CTE_SQL + "," + DECODE_CTE_SQL.strip()[len("WITH"):] + """
, known AS (
  SELECT DISTINCT * FROM (
    SELECT UserId, ProductId, Score, "Time" FROM complete WHERE "Time" IS NOT NULL
    UNION ALL SELECT UserId, ProductId, Score, "Time" FROM valid)
  WHERE isfinite(Score)
)
SELECT *, count(*) OVER u AS user_n, avg(CAST(Score AS DOUBLE)) OVER u AS user_mean, max("Time") OVER u AS user_last_time,
       count(*) OVER p AS product_n, avg(CAST(Score AS DOUBLE)) OVER p AS product_mean, max("Time") OVER p AS product_last_time
FROM known
WINDOW u AS (PARTITION BY UserId ORDER BY "Time" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       p AS (PARTITION BY ProductId ORDER BY "Time" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""


def known_ratings(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct rating with a finite score, from valid reviews and events. A pair
    rated several times keeps all its ratings."""
    valid = ops.validate_reviews(reviews).where("reason IS NULL").select(*ops.RATING_COLUMNS)
    both = valid.unionByName(valid_events(messages).select(*ops.RATING_COLUMNS))
    return both.where(F.abs("Score") < F.lit(float("inf"))).distinct()


def build_features(ratings: DataFrame, folder: str) -> DataFrame:
    """Write ``features`` (for training: each rating with what was known before it) and
    ``profiles`` (for scoring: what is known now) to ``folder``; returns the features."""
    current_profiles(ratings).write.parquet(f"{folder}/profiles")
    rating_features(ratings).write.parquet(f"{folder}/features")
    return ratings.sparkSession.read.parquet(f"{folder}/features")


def build_rating_features(spark: SparkSession, root: str) -> DataFrame:
    """Each known rating with the profile of its user and product just before it, so
    that models never learn from the future."""
    ratings = stored(known_ratings(read_table(spark, root, "reviews"), read_table(spark, root, "rating_messages")), "known-ratings")
    return build_features(ratings, run_folder(spark, "rating_features"))
