"""Jobs over the review export: cleaning, validation, density filtering,
dictionaries, the split and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.config import MIN_RATINGS
from ratewise.operators import dictionary as dic
from ratewise.operators import ratings as ops
from ratewise.operators import split as spl
from ratewise.plans.common import with_scalar
from ratewise.session import run_folder, stored
from ratewise.sources.tables import read_table

# Clean ratings in SQL: the score text read as a decimal number (ASCII white
# space trimmed, exponent allowed, 'NaN' as NaN), incomplete rows dropped, then
# per pair the latest Time (null earliest), then the highest Score.
CLEAN_CTE_SQL = r"""
WITH typed AS (
  SELECT review_id, UserId, ProductId, "Time",
         CASE WHEN s = 'NaN' THEN CAST('NaN' AS FLOAT)
              WHEN regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS FLOAT)
         END AS Score
  FROM (SELECT *, regexp_replace(Score, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM reviews)
), complete AS (
  SELECT * FROM typed
  WHERE UserId IS NOT NULL AND UserId <> '' AND ProductId IS NOT NULL AND ProductId <> ''
    AND Score IS NOT NULL AND NOT isnan(Score)
), clean AS (
  SELECT UserId, ProductId, Score, "Time" FROM (
    SELECT *, row_number() OVER (PARTITION BY UserId, ProductId ORDER BY "Time" DESC NULLS LAST, Score DESC) AS rn
    FROM complete) WHERE rn = 1
)
"""

PREPARED_CTE_SQL = CLEAN_CTE_SQL + r""",
user_ok AS (SELECT UserId FROM clean GROUP BY UserId HAVING count(*) >= 5),
step1 AS (SELECT * FROM clean WHERE UserId IN (SELECT UserId FROM user_ok)),
item_ok AS (SELECT ProductId FROM step1 GROUP BY ProductId HAVING count(*) >= 5),
prepared AS (SELECT * FROM step1 WHERE ProductId IN (SELECT ProductId FROM item_ok))
"""

DICTIONARIES_CTE_SQL = PREPARED_CTE_SQL + r""",
dicts AS (
  SELECT 'user' AS kind, label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS idx
  FROM (SELECT UserId AS label, count(*) AS n FROM prepared GROUP BY UserId)
  UNION ALL
  SELECT 'item' AS kind, label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS idx
  FROM (SELECT ProductId AS label, count(*) AS n FROM prepared GROUP BY ProductId)
)
"""

CLEAN_RATINGS_SQL = CLEAN_CTE_SQL + "SELECT * FROM clean"

VALIDATE_REVIEWS_SQL = r"""
WITH typed AS (
  SELECT review_id, UserId, ProductId, "Time",
         CASE WHEN s = 'NaN' THEN CAST('NaN' AS FLOAT)
              WHEN regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS FLOAT)
         END AS Score
  FROM (SELECT *, regexp_replace(Score, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM reviews)
)
SELECT review_id,
       CASE WHEN UserId IS NULL OR UserId = '' THEN 'missing_user'
            WHEN ProductId IS NULL OR ProductId = '' THEN 'missing_product'
            WHEN Score IS NULL OR isnan(Score) THEN 'bad_score'
            WHEN "Time" IS NULL THEN 'missing_time' END AS reason
FROM typed
"""

REJECT_REASON_SUMMARY_SQL = (
    "WITH v AS (" + VALIDATE_REVIEWS_SQL + ") "
    "SELECT coalesce(reason, 'valid') AS outcome, count(*) AS n_reviews FROM v GROUP BY 1"
)

PREPARE_TRAINING_RATINGS_SQL = PREPARED_CTE_SQL + "SELECT * FROM prepared"

DENSITY_FILTER_REPORT_SQL = PREPARED_CTE_SQL + r"""
SELECT 'deduplicated' AS stage, count(*) AS n_rows, count(DISTINCT UserId) AS n_users, count(DISTINCT ProductId) AS n_items FROM clean
UNION ALL
SELECT 'user_filter', count(*), count(DISTINCT UserId), count(DISTINCT ProductId) FROM step1
UNION ALL
SELECT 'item_filter', count(*), count(DISTINCT UserId), count(DISTINCT ProductId) FROM prepared
"""

RESIDUAL_SPARSE_USERS_SQL = PREPARED_CTE_SQL + r"""
SELECT UserId, count(*) AS n_ratings FROM prepared GROUP BY UserId HAVING count(*) < 5
"""

BUILD_ID_DICTIONARIES_SQL = DICTIONARIES_CTE_SQL + "SELECT * FROM dicts"

INDEX_RATINGS_SQL = DICTIONARIES_CTE_SQL + r"""
SELECT c.UserId, c.ProductId, c.Score, c."Time",
       CAST(coalesce(u.idx, (SELECT count(*) FROM dicts WHERE kind = 'user')) AS INTEGER) AS user_index,
       CAST(coalesce(i.idx, (SELECT count(*) FROM dicts WHERE kind = 'item')) AS INTEGER) AS item_index
FROM clean c
LEFT JOIN (SELECT label, idx FROM dicts WHERE kind = 'user') u ON c.UserId = u.label
LEFT JOIN (SELECT label, idx FROM dicts WHERE kind = 'item') i ON c.ProductId = i.label
"""

SPLIT_RATINGS_SQL = PREPARED_CTE_SQL + r"""
SELECT *, (('0x' || substr(md5('42|' || UserId || '|' || ProductId), 1, 8))::BIGINT % 100) < 80 AS is_train
FROM prepared
"""

DUPLICATE_RATING_CONFLICTS_SQL = CLEAN_CTE_SQL + r"""
SELECT UserId, ProductId, count(*) AS n_rows, count(DISTINCT Score) AS n_scores,
       arg_max(Score, ("Time" IS NOT NULL, "Time", Score)) AS kept_score,
       arg_max("Time", ("Time" IS NOT NULL, "Time", Score)) AS kept_time
FROM complete GROUP BY UserId, ProductId HAVING count(*) >= 2
"""

PRODUCT_RATING_STATS_SQL = CLEAN_CTE_SQL + r"""
SELECT ProductId, count(*) AS n_ratings, avg(CAST(Score AS DOUBLE)) AS mean_score,
       stddev_samp(CAST(Score AS DOUBLE)) AS stddev_score, min(Score) AS min_score, max(Score) AS max_score,
       min("Time") AS first_time, max("Time") AS last_time
FROM clean GROUP BY ProductId
"""

USER_RATING_STATS_SQL = CLEAN_CTE_SQL + r"""
SELECT UserId, count(*) AS n_ratings, avg(CAST(Score AS DOUBLE)) AS mean_score,
       min(Score) AS min_score, max(Score) AS max_score, min("Time") AS first_time, max("Time") AS last_time
FROM clean GROUP BY UserId
"""

SCORE_DISTRIBUTION_SQL = CLEAN_CTE_SQL + r"""
SELECT Score, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM clean)::DOUBLE AS share
FROM clean GROUP BY Score
"""

TOP_REVIEWERS_SQL = CLEAN_CTE_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, UserId) AS INTEGER) AS rank, UserId, n AS n_ratings,
       n / (SELECT count(*) FROM clean)::DOUBLE AS share
FROM (SELECT UserId, count(*) AS n FROM clean GROUP BY UserId)
ORDER BY n DESC, UserId LIMIT 10
"""

UNCATALOGUED_PRODUCTS_SQL = CLEAN_CTE_SQL + r"""
SELECT ProductId, count(*) AS n_ratings, count(DISTINCT UserId) AS n_users
FROM clean WHERE ProductId NOT IN (SELECT ProductId FROM item_dictionary)
GROUP BY ProductId
"""


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One typed, complete rating per user and product, from the raw reviews."""
    return ops.clean_ratings(_reviews(spark, root))


def quarantine_rejected(checked: DataFrame, path: str) -> None:
    """Write the rejected reviews, raw fields and reason, to ``path``."""
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "review_id", "reason", F.col("UserId").alias("raw_user"), F.col("ProductId").alias("raw_product"), "raw_score", F.col("Time").alias("raw_time")
    )
    rejected.write.mode("overwrite").parquet(path)


def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each review with the reason it cannot become a rating message (null if
    valid); rejected reviews are also written to a quarantine table."""
    checked = ops.validate_reviews(_reviews(spark, root))
    quarantine_rejected(checked, f"{run_folder(spark, 'validate_reviews')}/quarantine")
    return checked.select("review_id", "reason")


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per validation outcome ('valid' or the rejection reason)."""
    v = ops.validate_reviews(_reviews(spark, root))
    return v.groupBy(F.coalesce("reason", F.lit("valid")).alias("outcome")).agg(F.count(F.lit(1)).alias("n_reviews"))


def prepared_ratings(spark: SparkSession, root: str, min_count: int = MIN_RATINGS) -> DataFrame:
    return ops.density_filter(clean_ratings(spark, root), min_count)


def prepare_training_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Single-pass density filter: users with 5+ ratings, then products with 5+."""
    return prepared_ratings(spark, root)


def density_filter_report(spark: SparkSession, root: str, min_count: int = MIN_RATINGS) -> DataFrame:
    """Rows, users and products left after deduplication and each filter step.

    Rows are first counted by user and by product, and the stages follow from
    those counts, so no row is copied for a distinct count.
    """
    clean = stored(clean_ratings(spark, root), "clean-ratings")
    total = lambda n, keep: F.coalesce(F.sum(F.when(keep, F.col(n))), F.lit(0)).cast("bigint")
    present, enough = F.lit(True), F.col("n") >= min_count
    by_user = clean.groupBy("UserId").agg(F.count(F.lit(1)).alias("n")).agg(
        total("n", present).alias("r0"), F.count(F.lit(1)).alias("u0"), total("n", enough).alias("r1"), F.count(F.when(enough, 1)).alias("u1")
    )
    frequent = ops.frequent_keys(clean, "UserId", min_count).select("UserId", F.lit(1).alias("kept"))
    by_item = clean.join(frequent, "UserId", "left").groupBy("ProductId").agg(F.count("kept").alias("n")).agg(
        F.count(F.lit(1)).alias("p0"), F.count(F.when(F.col("n") > 0, 1)).alias("p1"), total("n", enough).alias("r2"), F.count(F.when(enough, 1)).alias("p2")
    )
    left = ops.density_filter(clean, min_count).agg(F.count_distinct("UserId").alias("u2"))
    stages = [
        F.struct(F.lit(name).alias("stage"), F.col(f"r{k}").alias("n_rows"), F.col(f"u{k}").alias("n_users"), F.col(f"p{k}").alias("n_items"))
        for k, name in enumerate(("deduplicated", "user_filter", "item_filter"))
    ]
    return with_scalar(with_scalar(by_user, by_item), left).select(F.explode(F.array(*stages)).alias("s")).select("s.*")


def residual_sparse_users(spark: SparkSession, root: str, min_count: int = MIN_RATINGS) -> DataFrame:
    """Users the single-pass filter leaves with fewer than ``min_count`` ratings."""
    prepared = prepared_ratings(spark, root, min_count)
    return prepared.groupBy("UserId").agg(F.count(F.lit(1)).alias("n_ratings")).filter(F.col("n_ratings") < min_count)


def kcore_ratings(spark: SparkSession, root: str, min_count: int = MIN_RATINGS) -> DataFrame:
    """The 5-core of the clean ratings: iterate the filter until it removes nothing."""
    return ops.k_core(clean_ratings(spark, root), min_count)


def build_id_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    """(kind, label, idx) dictionaries of the prepared ratings, most frequent first."""
    return dic.build_dictionaries(prepared_ratings(spark, root))


def index_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings with dictionary indexes; unknown ids get the unseen index."""
    dicts = dic.build_dictionaries(prepared_ratings(spark, root)).checkpoint(eager=True)
    clean = clean_ratings(spark, root)
    out = dic.attach_index(clean, dic.user_dictionary(dicts), "UserId", "user_index")
    out = dic.attach_index(out, dic.item_dictionary(dicts), "ProductId", "item_index")
    return out.select("UserId", "ProductId", "Score", "Time", "user_index", "item_index")


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Prepared ratings with ``is_train`` from the stable pair hash (about 80/20)."""
    return spl.split_ratings(prepared_ratings(spark, root))


def duplicate_rating_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs rated more than once, how many distinct scores they got and which
    row the cleaning keeps."""
    complete = ops.complete_ratings(ops.typed_ratings(_reviews(spark, root)))
    agg = complete.groupBy("UserId", "ProductId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Score").alias("n_scores"),
        F.max(F.struct(ops.keep_order(), "Score", "Time")).alias("k"),
    )
    return agg.filter(F.col("n_rows") >= 2).select(
        "UserId", "ProductId", "n_rows", "n_scores", F.col("k.Score").alias("kept_score"), F.col("k.Time").alias("kept_time")
    )


def product_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product: count, mean, sample standard deviation, extremes, time range."""
    clean = clean_ratings(spark, root)
    s = F.col("Score").cast("double")
    return clean.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("stddev_score"),
        F.min("Score").alias("min_score"),
        F.max("Score").alias("max_score"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: count, mean score, extremes and activity span."""
    clean = clean_ratings(spark, root)
    return clean.groupBy("UserId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(F.col("Score").cast("double")).alias("mean_score"),
        F.min("Score").alias("min_score"),
        F.max("Score").alias("max_score"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each distinct clean score, out-of-range values included."""
    clean = clean_ratings(spark, root)
    per_score = clean.groupBy("Score").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = per_score.agg(F.sum("n_ratings").alias("_total"))
    return with_scalar(per_score, total).select("Score", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share"))


def top_reviewers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` users with most clean ratings (ties by UserId) and their share."""
    clean = clean_ratings(spark, root)
    per_user = clean.groupBy("UserId").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = per_user.orderBy(F.col("n_ratings").desc(), F.col("UserId").asc()).limit(n)
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_ratings").desc(), F.col("UserId").asc())).cast("int"))
    return with_scalar(ranked, total).select(
        "rank", "UserId", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share")
    )


def uncatalogued_products(spark: SparkSession, root: str) -> DataFrame:
    """Rated products missing from the model's item dictionary, with their volume."""
    clean = clean_ratings(spark, root)
    catalogue = read_table(spark, root, "item_dictionary").select("ProductId")
    missing = clean.join(catalogue, "ProductId", "left_anti")
    return missing.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("UserId").alias("n_users")
    )


def approx_product_raters(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct reviewers per product over all raw review rows
    (HyperLogLog++ sketches merged map-side; relative error about ``rsd``)."""
    reviews = _reviews(spark, root).select("ProductId", "UserId")
    rows = reviews.filter(F.col("UserId").isNotNull() & (F.col("UserId") != "") & F.col("ProductId").isNotNull() & (F.col("ProductId") != ""))
    return rows.groupBy("ProductId").agg(F.approx_count_distinct("UserId", rsd).alias("n_raters_approx"))


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per product: exact count and approximate median and 90th percentile of
    its clean scores (mergeable quantile sketches; rank error at most about
    n/accuracy, so 1000 keeps it within 1% of the ratings while each
    product's sketch stays small)."""
    clean = clean_ratings(spark, root)
    q = F.percentile_approx("Score", [0.5, 0.9], accuracy)
    return clean.groupBy("ProductId").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q")).select(
        "ProductId", "n_ratings", F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p90")
    )
