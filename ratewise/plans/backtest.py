"""Backtest: how well the model predicts the ratings of a year it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.config import TrainConfig
from ratewise.functions.text import utc_day_of_seconds
from ratewise.operators import als
from ratewise.operators import ratings as ops
from ratewise.plans.training import PreparedData
from ratewise.session import stored
from ratewise.sources.tables import read_table

REPORT_SCHEMA = "year int, n_train bigint, n_test bigint, n_scored bigint, rmse_model double, rmse_mean double"


def backtest(reviews: DataFrame, config: TrainConfig = TrainConfig(), rank: int = 10, reg_param: float = 0.1) -> DataFrame:
    """For each year with ratings: the error of a model fitted on all ratings before it,
    beside that of their mean score.

    Each year's training data are prepared from the reviews before it alone, so a
    later rating never replaces an earlier one. Ratings count as scored if both
    their user and their product occur in the training data; without any, both
    errors are null. Several years are fitted at a time.
    """
    rated = ops.complete_ratings(ops.typed_ratings(reviews)).withColumn("year", F.year(utc_day_of_seconds(F.col("Time"))))
    rated = stored(rated.where("year IS NOT NULL"), "dated-ratings")
    years = sorted(r.year for r in rated.select("year").distinct().collect())  # at most one for each calendar year

    def test_year(k: int) -> tuple:
        test = ops.dedupe_ratings(rated.where(F.col("year") == years[k]))
        past = stored(ops.density_filter(ops.dedupe_ratings(rated.where(F.col("year") < years[k])), config.min_ratings), "past-ratings")
        n_train, mean = past.agg(F.count(F.lit(1)), F.avg(F.col("Score").cast("double"))).first()
        if not n_train:
            return years[k], 0, test.count(), 0, None, None
        data = PreparedData(None, config, clean=past, filtered=True)
        known = test.join(data.user_dictionary, "UserId", "left").join(data.item_dictionary, "ProductId", "left")
        known = stored(known, "test-ratings")
        scored = known.where("user_index IS NOT NULL AND item_index IS NOT NULL")
        model = als.fit_als(data.indexed, rank, reg_param, config.max_iter, config.seed, config.num_blocks)
        n_scored, error = als.rmse(model.transform(scored)).first()
        mean_error = als.rmse(scored.withColumn("prediction", F.lit(mean))).first().rmse
        return years[k], n_train, known.count(), n_scored, error, mean_error

    rows = als.run_grid(test_year, len(years), config.parallelism)
    return reviews.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def backtest_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Train on the past and test on the following year, for every year of reviews."""
    return backtest(read_table(spark, root, "reviews"))
