"""What was known about users and products at the time of each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Running totals are taken within spans of 2**SPAN_BITS seconds (12 days), then over
# spans, so that no task sorts all ratings of a very busy user or product.
SPAN_BITS = 20


def _mean(total: F.Column, n: F.Column) -> F.Column:
    return F.when(n > 0, total / n)


def before_each_time(ratings: DataFrame, key: str, prefix: str) -> DataFrame:
    """For each ``key`` and each Time of its ratings: number, mean Score and largest
    Time of its ratings with a smaller Time."""
    times = ratings.groupBy(key, "Time").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("Score").cast("double")).alias("total"))
    times = times.withColumn("span", F.shiftright("Time", SPAN_BITS))
    spans = times.groupBy(key, "span").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("Time").alias("Time"))

    def earlier(rows: DataFrame, keys: list[str], order: str, suffix: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        sums = [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c + suffix) for c in ("n", "total")]
        return rows.select(*dict.fromkeys([*keys, order]), *sums, F.max("Time").over(window).alias("last" + suffix))

    both = earlier(times, [key, "span"], "Time", "_near").join(earlier(spans, [key], "span", "_far"), [key, "span"])
    n, total = F.col("n_near") + F.col("n_far"), F.col("total_near") + F.col("total_far")
    return both.select(
        key, "Time", n.alias(f"{prefix}_n"), _mean(total, n).alias(f"{prefix}_mean"), F.coalesce("last_near", "last_far").alias(f"{prefix}_last_time")
    )


def rating_features(ratings: DataFrame) -> DataFrame:
    """Each rating (UserId, ProductId, Score, Time) with the profile of its user and of
    its product just before it. Ratings of equal Time do not see each other."""
    users, products = before_each_time(ratings, "UserId", "user"), before_each_time(ratings, "ProductId", "product")
    joined = ratings.join(users, ["UserId", "Time"]).join(products, ["ProductId", "Time"])
    return joined.select("UserId", "ProductId", "Score", "Time", *users.columns[2:], *products.columns[2:])


def current_profiles(ratings: DataFrame) -> DataFrame:
    """(kind, label, n, mean, last_time) of every user and product over all ratings."""

    def of(kind: str, key: str) -> DataFrame:
        score = F.col("Score").cast("double")
        found = ratings.groupBy(F.col(key).alias("label")).agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean"), F.max("Time").alias("last_time"))
        return found.select(F.lit(kind).alias("kind"), "*")

    return of("user", "UserId").unionByName(of("item", "ProductId"))
