"""Rating events: decoding topic records, validating and deduplicating them,
and encoding reviews as rating messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.json import decode_event, is_json_object, message_text
from ratewise.functions.text import is_blank_id, utc_day_of_timestamp

EVENT_KEY = ["UserId", "ProductId", "Score", "Time"]


def decode_messages(messages: DataFrame, keep=("msg_id",)) -> DataFrame:
    """``keep`` columns plus UserId, Score, Time, ProductId decoded from ``value``."""
    text = message_text(F.col("value"))
    return messages.select(*keep, decode_event(text).alias("e")).select(*keep, "e.UserId", "e.Score", "e.Time", "e.ProductId")


def decode_outcome(messages: DataFrame) -> DataFrame:
    """Decoded fields plus ``outcome``: null_value, not_object, no_user,
    incomplete or complete (first match wins)."""
    text = message_text(F.col("value"))
    d = messages.select("msg_id", "value", is_json_object(text).alias("is_obj"), decode_event(text).alias("e"))
    e = F.col("e")
    outcome = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.coalesce(F.col("is_obj"), F.lit(False)), F.lit("not_object"))
        .when(e["UserId"].isNull(), F.lit("no_user"))
        .when(e["ProductId"].isNull() | e["Score"].isNull() | e["Time"].isNull() | F.isnan(e["Score"]), F.lit("incomplete"))
        .otherwise(F.lit("complete"))
    )
    return d.select("msg_id", "e.*", outcome.alias("outcome"))


def is_valid_event() -> F.Column:
    """A decoded message can serve as a rating: both ids non-empty, a non-NaN
    score and a time. No range check and no trimming."""
    return (
        ~is_blank_id(F.col("UserId"))
        & ~is_blank_id(F.col("ProductId"))
        & F.col("Score").isNotNull()
        & ~F.isnan("Score")
        & F.col("Time").isNotNull()
    )


def invalid_reason() -> F.Column:
    """Why a decoded message is quarantined (null when it is a valid event):
    null_value, not_object (empty, unreadable or not a JSON object),
    missing_user, missing_product, bad_score or missing_time. Expects the
    raw ``value`` next to the decoded fields."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.coalesce(is_json_object(message_text(F.col("value"))), F.lit(False)), F.lit("not_object"))
        .when(is_blank_id(F.col("UserId")), F.lit("missing_user"))
        .when(is_blank_id(F.col("ProductId")), F.lit("missing_product"))
        .when(F.col("Score").isNull() | F.isnan("Score"), F.lit("bad_score"))
        .when(F.col("Time").isNull(), F.lit("missing_time"))
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """msg_id, topic_partition, topic_offset, ts and the four fields of every
    valid message, re-sent copies included."""
    decoded = decode_messages(messages, keep=("msg_id", "topic_partition", "topic_offset", "ts"))
    return decoded.filter(is_valid_event()).select(
        "msg_id", "topic_partition", "topic_offset", "ts", "UserId", "ProductId", "Score", "Time"
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per distinct (UserId, ProductId, Score, Time): the earliest
    arrival (smallest ts, then smallest msg_id). An aggregate on the event key
    with map-side partial aggregation."""
    agg = events.groupBy(*EVENT_KEY).agg(F.min(F.struct("ts", "msg_id")).alias("first"))
    return agg.select(F.col("first.msg_id").alias("msg_id"), F.col("first.ts").alias("ts"), *EVENT_KEY)


def lateness_categories(events: DataFrame) -> DataFrame:
    """day (UTC date of arrival), lateness in seconds and its category."""
    # A difference that does not fit in 64 bits counts as the largest that does.
    limit = F.when(F.col("Time") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    lateness = F.coalesce(F.try_subtract(F.unix_seconds("ts"), F.col("Time")), limit).alias("lateness")
    df = events.select(utc_day_of_timestamp(F.col("ts")).alias("day"), lateness)
    category = (
        F.when(F.col("lateness") < 0, F.lit("future"))
        .when(F.col("lateness") <= 60, F.lit("on_time"))
        .when(F.col("lateness") <= 3600, F.lit("late"))
        .otherwise(F.lit("very_late"))
    )
    return df.withColumn("category", category)


def encode_messages(valid_reviews: DataFrame) -> DataFrame:
    """Rating messages keyed by UserId: key = UTF-8 UserId, value = UTF-8 JSON
    object with UserId, ProductId, Score (a number) and Time (an integer)."""
    value = F.to_json(F.struct("UserId", "ProductId", F.col("Score").cast("float").alias("Score"), "Time"))
    return valid_reviews.select(
        "review_id", F.col("UserId").cast("binary").alias("key"), value.cast("binary").alias("value")
    )
