"""From raw reviews to clean, deduplicated and density-filtered ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.config import MIN_RATINGS
from ratewise.functions.text import is_blank_id, parse_score
from ratewise.operators.joins import join_one_per_key
from ratewise.sources.tables import RATING_FIELDS, require_columns

RATING_COLUMNS = ["UserId", "ProductId", "Score", "Time"]


def typed_ratings(reviews: DataFrame) -> DataFrame:
    """Project the four rating fields with their types: ids as text kept
    exactly, Score read by :func:`parse_score`, Time as BIGINT."""
    require_columns(reviews, RATING_FIELDS, "reviews")
    return reviews.select(
        F.col("UserId").cast("string").alias("UserId"),
        F.col("ProductId").cast("string").alias("ProductId"),
        parse_score(F.col("Score").cast("string")).alias("Score"),
        F.col("Time").cast("bigint").alias("Time"),
    )


def complete_ratings(typed: DataFrame) -> DataFrame:
    """Drop rows with a missing id or a missing/NaN score (no range check)."""
    return typed.filter(
        ~is_blank_id(F.col("UserId")) & ~is_blank_id(F.col("ProductId")) & F.col("Score").isNotNull() & ~F.isnan("Score")
    )


def keep_order(time: str = "Time", score: str = "Score") -> F.Column:
    """Ordering value for choosing among repeats of a pair: latest Time (null is
    earliest), then highest Score."""
    return F.struct(F.col(time).isNotNull(), F.col(time), F.col(score))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (UserId, ProductId): the latest Time, then the highest Score.

    Rows are reduced before the shuffle on the pair, so a user with very many rows
    does not land on one task.
    """
    kept = ratings.groupBy("UserId", "ProductId").agg(F.max(F.struct(keep_order(), "Score", "Time")).alias("k"))
    return kept.select("UserId", "ProductId", F.col("k.Score").alias("Score"), F.col("k.Time").alias("Time"))


def clean_ratings(reviews: DataFrame) -> DataFrame:
    """Typed, complete, one rating per user and product."""
    return dedupe_ratings(complete_ratings(typed_ratings(reviews)))


def frequent_keys(ratings: DataFrame, key: str, min_count: int = MIN_RATINGS) -> DataFrame:
    """Distinct values of ``key`` having at least ``min_count`` rows."""
    return ratings.groupBy(key).count().filter(F.col("count") >= min_count).select(key)


def filter_sparse_users(ratings: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    return join_one_per_key(ratings, frequent_keys(ratings, "UserId", min_count), "UserId", "left_semi")


def filter_sparse_items(ratings: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    return join_one_per_key(ratings, frequent_keys(ratings, "ProductId", min_count), "ProductId", "left_semi")


def density_filter(ratings: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Keep users with at least ``min_count`` rows, then products with at least
    ``min_count`` of the remaining rows. Each step runs once, in that order, so a
    user can end with fewer rows; see :func:`k_core` for the iterated form.

    Both steps are semi-joins against key sets built by partial aggregation, in a
    form that lets adaptive execution split the hot user's rows.
    """
    return filter_sparse_items(filter_sparse_users(ratings, min_count), min_count).select(*RATING_COLUMNS)


def k_core(ratings: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Largest subset in which every user and product has ``min_count`` rows.

    Removes sparse users and products and counts again until a round removes
    nothing. Each round's result is checkpointed to the shared checkpoint folder
    so lineage stays short however many rounds the data needs; only a row count
    reaches the driver per round.
    """
    from ratewise.session import checkpoint_root

    spark = ratings.sparkSession
    checkpoint_root(spark)
    current = ratings.select(*RATING_COLUMNS).checkpoint(eager=True)
    size = current.count()
    while True:  # every round but the last removes rows
        users = frequent_keys(current, "UserId", min_count)
        items = frequent_keys(current, "ProductId", min_count)
        nxt = join_one_per_key(join_one_per_key(current, users, "UserId", "left_semi"), items, "ProductId", "left_semi").select(*RATING_COLUMNS)
        nxt = nxt.checkpoint(eager=True)
        new_size = nxt.count()
        current = nxt
        if new_size == size:
            return current
        size = new_size


def validation_reason(typed: DataFrame) -> F.Column:
    """Why a review cannot become a rating message; null when it can.

    First failure wins: missing_user, missing_product, bad_score, missing_time.
    Expects the columns of :func:`typed_ratings`.
    """
    return (
        F.when(is_blank_id(F.col("UserId")), F.lit("missing_user"))
        .when(is_blank_id(F.col("ProductId")), F.lit("missing_product"))
        .when(F.col("Score").isNull() | F.isnan("Score"), F.lit("bad_score"))
        .when(F.col("Time").isNull(), F.lit("missing_time"))
    )


def validate_reviews(reviews: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Every review with its typed fields and its rejection reason (null if valid)."""
    require_columns(reviews, RATING_FIELDS, "reviews")
    typed = reviews.select(
        F.col(id_col),
        F.col("UserId").cast("string").alias("UserId"),
        F.col("ProductId").cast("string").alias("ProductId"),
        parse_score(F.col("Score").cast("string")).alias("Score"),
        F.col("Time").cast("bigint").alias("Time"),
        F.col("Score").cast("string").alias("raw_score"),
    )
    return typed.withColumn("reason", validation_reason(typed))
