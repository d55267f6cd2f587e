"""Batch jobs over the rating topic: decoding, topic health, cold start,
lateness, online prediction error and the producer job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.config import RATINGS_TOPIC
from ratewise.functions.text import in_timestamp_range, utc_day_of_seconds
from ratewise.operators import events as ev
from ratewise.operators import ratings as rops
from ratewise.operators.scoring import dot
from ratewise.plans.ratings import quarantine_rejected
from ratewise.session import run_folder
from ratewise.sources import sinks
from ratewise.sources.model_store import load_bundle
from ratewise.sources.tables import read_table

# Decoding in SQL: keys by exact name; ids keep strings and render other JSON
# values as JSON text; Score takes JSON numbers, Time JSON integers.
DECODE_CTE_SQL = r"""
WITH raw AS (
  SELECT msg_id, value, decode(value) AS s0, topic_partition, topic_offset, ts FROM rating_messages
), obj AS (
  SELECT *, CASE WHEN coalesce(json_valid(s0), false) AND json_type(CASE WHEN json_valid(s0) THEN s0 END) = 'OBJECT' THEN s0 END AS s
  FROM raw
), decoded AS (
  SELECT msg_id, value, topic_partition, topic_offset, ts, s IS NOT NULL AS is_obj,
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(s, '$.UserId') = 'VARCHAR' THEN json_extract_string(s, '$.UserId')
         WHEN json_type(s, '$.UserId') IS NULL OR json_type(s, '$.UserId') = 'NULL' THEN NULL
         ELSE CAST(json_extract(s, '$.UserId') AS VARCHAR) END AS UserId,
    CASE WHEN is_obj AND json_type(s, '$.Score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(s, '$.Score') AS DOUBLE)::FLOAT END AS Score,
    CASE WHEN is_obj AND json_type(s, '$.Time') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(s, '$.Time') AS BIGINT) END AS "Time",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(s, '$.ProductId') = 'VARCHAR' THEN json_extract_string(s, '$.ProductId')
         WHEN json_type(s, '$.ProductId') IS NULL OR json_type(s, '$.ProductId') = 'NULL' THEN NULL
         ELSE CAST(json_extract(s, '$.ProductId') AS VARCHAR) END AS ProductId
  FROM obj
), valid AS (
  SELECT * FROM decoded
  WHERE UserId IS NOT NULL AND UserId <> '' AND ProductId IS NOT NULL AND ProductId <> ''
    AND Score IS NOT NULL AND NOT isnan(Score) AND "Time" IS NOT NULL
)
"""

DECODE_RATING_MESSAGES_SQL = DECODE_CTE_SQL + 'SELECT msg_id, UserId, Score, "Time", ProductId FROM decoded'

MESSAGE_DECODE_QUALITY_SQL = DECODE_CTE_SQL + r"""
SELECT CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT is_obj THEN 'not_object'
            WHEN UserId IS NULL THEN 'no_user'
            WHEN ProductId IS NULL OR Score IS NULL OR "Time" IS NULL OR isnan(Score) THEN 'incomplete'
            ELSE 'complete' END AS outcome, count(*) AS n_messages
FROM decoded GROUP BY 1
"""

KNOWN_ACTIVE_USERS_SQL = DECODE_CTE_SQL + r"""
SELECT a.UserId, a.n_messages, d.user_index, (f.id IS NOT NULL) AS has_factors
FROM (SELECT UserId, count(*) AS n_messages FROM decoded WHERE UserId IS NOT NULL GROUP BY UserId) a
LEFT JOIN user_dictionary d ON d.UserId = a.UserId
LEFT JOIN user_factors f ON f.id = d.user_index
"""

COLD_START_REPORT_SQL = "WITH k AS (" + KNOWN_ACTIVE_USERS_SQL + r""")
SELECT CASE WHEN has_factors THEN 'known' WHEN user_index IS NOT NULL THEN 'no_factors' ELSE 'unknown' END AS category,
       count(*) AS n_users, sum(n_messages) AS n_messages
FROM k GROUP BY 1
"""

LATE_EVENT_REPORT_SQL = DECODE_CTE_SQL + r"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day,
       CASE WHEN lateness < 0 THEN 'future' WHEN lateness <= 60 THEN 'on_time'
            WHEN lateness <= 3600 THEN 'late' ELSE 'very_late' END AS category,
       count(*) AS n_events, max(lateness) AS max_lateness
FROM (SELECT ts, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) - "Time" AS lateness FROM valid)
GROUP BY 1, 2
"""

EVENT_PREDICTION_ERROR_SQL = DECODE_CTE_SQL + r""",
firsts AS (
  SELECT UserId, ProductId, Score, "Time" FROM valid GROUP BY UserId, ProductId, Score, "Time"
), scored AS (
  SELECT e.*, list_dot_product(uf.features, itf.features)::FLOAT AS prediction
  FROM firsts e
  LEFT JOIN user_dictionary ud ON ud.UserId = e.UserId
  LEFT JOIN item_dictionary idd ON idd.ProductId = e.ProductId
  LEFT JOIN user_factors uf ON uf.id = ud.user_index
  LEFT JOIN item_factors itf ON itf.id = idd.item_index
)
SELECT DATE '1970-01-01' + CAST(floor("Time" / 86400) AS INTEGER) AS day, count(*) AS n_events, count(prediction) AS n_scored,
       sqrt(avg(CASE WHEN prediction IS NOT NULL THEN power(CAST(prediction AS DOUBLE) - Score, 2) END)) AS rmse
FROM scored GROUP BY 1
"""


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_messages")


def decode_rating_messages(spark: SparkSession, root: str) -> DataFrame:
    """msg_id with the four typed fields of each message (nulls where unreadable)."""
    return ev.decode_messages(_messages(spark, root)).select("msg_id", "UserId", "Score", "Time", "ProductId")


def message_decode_quality(spark: SparkSession, root: str) -> DataFrame:
    """Messages per decoding outcome."""
    return ev.decode_outcome(_messages(spark, root)).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def known_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Each active stream user, their message count, dictionary index and
    whether the saved model has factors for them."""
    decoded = ev.decode_messages(_messages(spark, root)).filter(F.col("UserId").isNotNull())
    active = decoded.groupBy("UserId").agg(F.count(F.lit(1)).alias("n_messages"))
    bundle = load_bundle(spark, root)
    with_index = active.join(bundle.user_dictionary.select("UserId", "user_index"), "UserId", "left")
    factored = bundle.user_factors.select(F.col("id").alias("user_index"), F.lit(True).alias("has_factors"))
    return with_index.join(factored, "user_index", "left").select(
        "UserId", "n_messages", "user_index", F.coalesce("has_factors", F.lit(False)).alias("has_factors")
    )


def cold_start_report(spark: SparkSession, root: str) -> DataFrame:
    """Active users (and their messages) by whether the model can score them."""
    known = known_active_users(spark, root)
    category = (
        F.when(F.col("has_factors"), F.lit("known"))
        .when(F.col("user_index").isNotNull(), F.lit("no_factors"))
        .otherwise(F.lit("unknown"))
    )
    return known.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_messages").alias("n_messages")
    )


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid events per arrival day and lateness category, with the worst lateness."""
    lat = ev.lateness_categories(ev.valid_events(_messages(spark, root)))
    return lat.groupBy("day", "category").agg(F.count(F.lit(1)).alias("n_events"), F.max("lateness").alias("max_lateness"))


def event_prediction_error(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of event time: deduplicated events, how many the saved model
    scores, and their root mean squared error."""
    events = ev.first_arrivals(ev.valid_events(_messages(spark, root)).filter(in_timestamp_range(F.col("Time"))))
    bundle = load_bundle(spark, root)
    uf = bundle.user_dictionary.join(bundle.user_factors.select(F.col("id").alias("user_index"), F.col("features").alias("uf")), "user_index")
    itf = bundle.item_dictionary.join(bundle.item_factors.select(F.col("id").alias("item_index"), F.col("features").alias("itf")), "item_index")
    scored = events.join(uf.select("UserId", "uf"), "UserId", "left").join(itf.select("ProductId", "itf"), "ProductId", "left")
    pred = F.when(F.col("uf").isNotNull() & F.col("itf").isNotNull(), dot(F.col("uf"), F.col("itf")))
    err = pred.cast("double") - F.col("Score").cast("double")
    return scored.groupBy(utc_day_of_seconds(F.col("Time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(pred).alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def publish(reviews: DataFrame, sink: str, quarantine: str, topic: str = RATINGS_TOPIC,
            kafka_servers: str | None = None) -> None:
    """Producer job: publish valid reviews as keyed rating messages and write
    the rejected ones, with their reason, to ``quarantine``.

    With ``kafka_servers`` the messages go to ``topic`` through Spark's Kafka
    sink; otherwise to a Parquet folder ``sink``.
    """
    checked = rops.validate_reviews(reviews)
    messages = ev.encode_messages(checked.filter(F.col("reason").isNull()))
    if kafka_servers:
        sinks.write_kafka(messages.select("key", "value"), kafka_servers, topic)
    else:
        messages.write.mode("overwrite").parquet(sink)
    quarantine_rejected(checked, quarantine)


def publish_rating_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the producer job into a fresh folder and return what it published."""
    folder = run_folder(spark, "publish_rating_events")
    publish(read_table(spark, root, "reviews"), f"{folder}/messages", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/messages")
