"""Bias model: each user's and product's distance from the mean score."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import join_one_per_key
from ratewise.session import stored

# Weight of the squared biases: as if each id had this many more ratings at the mean.
SHRINKAGE = 5.0
# Largest distance of a bias from its exact value.
PRECISION = 1e-6


def _shrunk_mean(value: str) -> F.Column:
    return F.sum(value) / (F.count(F.lit(1)) + F.lit(SHRINKAGE))


def fit_biases(ratings: DataFrame, mean: float, precision: float = PRECISION) -> DataFrame:
    """(kind, label, n_ratings, level) for every user and product of ``ratings``, which
    hold each pair once and should be stored, as every pass reads them.

    The biases minimise the squared error of mean + user's bias + product's bias,
    plus ``SHRINKAGE`` times their squares. Users' biases follow from the products',
    which leaves linear equations with one unknown for each product. These are solved by
    conjugate gradients; a pass joins the ratings with one number for each product,
    then with one for each user. No bias is further from its exact value than the
    length of the remaining error divided by ``SHRINKAGE``, which decides when to stop.
    """
    rows = ratings.select("UserId", "ProductId", (F.col("Score").cast("double") - F.lit(mean)).alias("off"))

    def through_users(by_user: DataFrame) -> DataFrame:
        """Sums over each product's users of their value ``y``."""
        return join_one_per_key(rows, by_user, "UserId").groupBy("ProductId").agg(F.sum("y").alias("back"))

    own = rows.groupBy("ProductId").agg(F.sum("off").alias("off"), F.count(F.lit(1)).alias("n"))
    start = own.join(through_users(rows.groupBy("UserId").agg(_shrunk_mean("off").alias("y"))), "ProductId")
    weight, rest = F.col("n") + F.lit(SHRINKAGE), F.col("off") - F.col("back")
    state = start.select("ProductId", weight.alias("weight"), F.lit(0.0).alias("bias"), rest.alias("rest"), (rest / weight).alias("step"))
    state = stored(state, "product-biases")

    def errors(rest: F.Column) -> tuple[float, float]:
        found = state.agg(F.sum(rest * rest / F.col("weight")), F.sum(rest * rest)).first()
        return found[0] or 0.0, math.sqrt(found[1] or 0.0)

    weighted, length = errors(F.col("rest"))
    enough = max(precision * SHRINKAGE, 1e-13 * length)  # doubles hold no more digits
    while length > enough:
        by_user = join_one_per_key(rows, state.select("ProductId", "step"), "ProductId").groupBy("UserId").agg(_shrunk_mean("step").alias("y"))
        moved = join_one_per_key(state, through_users(by_user), "ProductId")
        state = stored(moved.withColumn("change", F.col("weight") * F.col("step") - F.col("back")).drop("back"), "product-biases")
        size = weighted / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        rest = F.col("rest") - F.lit(size) * F.col("change")
        before = weighted
        weighted, length = errors(rest)
        step = rest / F.col("weight") + F.lit(weighted / before) * F.col("step")
        bias = F.col("bias") + F.lit(size) * F.col("step")
        state = state.select("ProductId", "weight", bias.alias("bias"), rest.alias("rest"), step.alias("step"))

    left = join_one_per_key(rows, state.select("ProductId", "bias"), "ProductId").withColumn("off", F.col("off") - F.col("bias"))
    users = left.groupBy("UserId").agg(F.count(F.lit(1)).alias("n_ratings"), _shrunk_mean("off").alias("bias"))
    items = state.select("ProductId", (F.col("weight") - F.lit(SHRINKAGE)).cast("bigint").alias("n_ratings"), "bias")
    both = users.select(F.lit("user").alias("kind"), F.col("UserId").alias("label"), "n_ratings", "bias").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("ProductId").alias("label"), "n_ratings", "bias")
    )
    return both.select("kind", "label", "n_ratings", (F.lit(mean) + F.col("bias")).alias("level"))


def predict_by_biases(pairs: DataFrame, levels: DataFrame, mean: float) -> DataFrame:
    """Add ``prediction``, the mean plus both biases; an id without a level has bias 0."""
    for kind, key in (("user", "UserId"), ("item", "ProductId")):
        of_kind = levels.where(F.col("kind") == kind).select(F.col("label").alias(key), (F.col("level") - F.lit(mean)).alias(f"_{kind}"))
        pairs = join_one_per_key(pairs, of_kind, key, "left")
    known = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("_user", "_item")]
    return pairs.withColumn("prediction", F.lit(mean) + known[0] + known[1]).drop("_user", "_item")
