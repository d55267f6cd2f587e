"""Streaming ingest of rating messages: typed events with a quarantine,
deduplication of re-sent messages, activity per event-time hour and trending products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.config import ALLOWED_LATENESS_SECONDS, TOP_N
from ratewise.functions.text import in_timestamp_range
from ratewise.operators import events as ev
from ratewise.session import state_partitions
from ratewise.sources.sinks import overwrite_partitions, path_exists, remove_partitions

EVENT_SCHEMA = (
    "msg_id bigint, topic_partition int, topic_offset bigint, ts timestamp, UserId string, ProductId string, Score float, Time bigint"
)
DEDUP_SCHEMA = "msg_id bigint, ts timestamp, UserId string, ProductId string, Score float, Time bigint"
EVENT_COLUMNS = ["msg_id", "topic_partition", "topic_offset", "ts", "UserId", "ProductId", "Score", "Time"]


def _decoded(messages: DataFrame) -> DataFrame:
    return ev.decode_messages(messages, keep=("msg_id", "topic_partition", "topic_offset", "ts", "value"))


def start_ingest(messages: DataFrame, events_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the ingest stream.

    Each micro-batch is decoded once; valid events are appended to
    ``events_path`` and every other message, with its raw value and a reason,
    to ``quarantine_path``. Both outputs are partitioned by micro-batch id and
    written by dynamic partition overwrite, so a batch replayed after a failure
    replaces its own rows: every message lands in exactly one output, once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded(batch).withColumn("reason", ev.invalid_reason()).withColumn("batch_id", F.lit(batch_id))
        decoded.persist()
        try:
            valid = decoded.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS, "batch_id")
            bad = decoded.filter(F.col("reason").isNotNull()).select("msg_id", "topic_partition", "topic_offset", "ts", "value", "reason", "batch_id")
            overwrite_partitions(valid, events_path, ["batch_id"])
            overwrite_partitions(bad, quarantine_path, ["batch_id"])
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


DEDUP_COLUMNS = ["msg_id", "ts", "UserId", "ProductId", "Score", "Time"]


def start_dedupe(messages: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                 n_state_partitions: int | None = None):
    """Start the deduplication stream.

    Valid events are keyed by (UserId, ProductId, Score, Time). A streaming
    aggregation keeps, per key in the state store, the earliest arrival
    (smallest ts, then msg_id) and the first and last micro-batch times that
    saw the key; the state survives restarts through the checkpoint. Each
    micro-batch appends only the keys it saw for the first time (first time =
    last time = this batch), so copies arriving later are dropped however late
    they come. Output partitions are keyed by micro-batch id and written by
    dynamic overwrite, so a replayed batch rewrites the same rows.
    """
    # current_timestamp() is the micro-batch time, fixed per batch and kept in
    # the offset log, so a replayed batch sees the same value.
    events = _decoded(messages).filter(ev.is_valid_event()).select(*DEDUP_COLUMNS, F.current_timestamp().alias("seen_at"))
    seen = events.groupBy(*ev.EVENT_KEY).agg(
        F.min(F.struct("ts", "msg_id")).alias("first"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first_seen") == F.col("last_seen")).select(
            F.col("first.msg_id").alias("msg_id"), F.col("first.ts").alias("ts"), *ev.EVENT_KEY, F.lit(batch_id).alias("batch_id")
        )
        overwrite_partitions(new, output_path, ["batch_id"])

    writer = seen.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    with state_partitions(messages.sparkSession, n_state_partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def counted_events(messages: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Valid events with their UTC event-time hour, keeping those that arrived
    at most ``lateness_seconds`` after the end of that hour.

    The test ts <= hour start + 1 h + lateness is written on whole seconds
    and the sub-second remainder of ts, so no arithmetic on Time can overflow.
    Event times outside Spark's timestamp range have no hour and are skipped.
    """
    events = _decoded(messages).filter(ev.is_valid_event() & in_timestamp_range(F.col("Time")))
    start = F.col("Time") - F.pmod(F.col("Time"), F.lit(3600))
    micros = F.unix_micros("ts")
    arrival_seconds = F.floor(micros / F.lit(1_000_000))
    arrival_fraction = F.pmod(micros, F.lit(1_000_000))
    horizon = arrival_seconds - F.lit(3600 + lateness_seconds)
    on_time = (horizon < F.col("window_key")) | ((horizon == F.col("window_key")) & (arrival_fraction == 0))
    counted = events.withColumn("window_key", start).filter(on_time)
    return counted.withColumn("window_start", F.timestamp_seconds("window_key"))


def _day_of_hour() -> F.Column:
    return F.floor(F.col("window_key") / F.lit(86400)).cast("int")


def _days_around(rows: DataFrame, first: int, last: int) -> DataFrame:
    """The days from ``first`` to ``last`` days after a day in ``rows``: a few bytes
    for each day, and calendar days are few, so they can be broadcast."""
    days = F.sequence(F.col("bucket") + F.lit(first), F.col("bucket") + F.lit(last))
    return F.broadcast(rows.select("bucket").distinct().select(F.explode(days).alias("bucket")).distinct())


def _start_hourly_stream(messages: DataFrame, partial, total, partials_path: str, output_path: str, checkpoint: str,
                         trigger: dict | None, lateness_seconds: int, then=None, days_back: int = 0):
    """Keep a table of hourly or daily totals current while messages arrive.

    Each micro-batch adds its ``partial`` aggregates to ``partials_path``,
    partitioned by day and batch, and computes the ``total`` of the days it
    touched from all partials of these days. Only the lateness limit decides
    which events count, so event times far in the future keep no other event
    out. A replayed batch rewrites its own partials and the same totals.

    Every message moves time on, whether it counts or not. Once a day can take no
    more events, its partials are removed, as far as this run of the stream wrote
    them. That happens a day later still, for topic partitions that lag behind,
    and never in the batch that closed the day, which may have to be run again.
    ``then(spark, batch_id, latest arrival)`` runs at the end of each batch.

    The totals of a day can also depend on partials of ``days_back`` days before it.
    """
    latest: dt.datetime | None = None
    written: set[str] = set()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal latest
        spark = batch.sparkSession
        if latest is not None:
            last_done = (latest.timestamp() - lateness_seconds) // 86400 - 2
            remove_partitions(spark, partials_path, lambda day, of: int(day) <= last_done - days_back and of in written, ["bucket", "batch_id"])
        arrived = batch.agg(F.max("ts")).first()[0]
        latest = max(filter(None, (latest, arrived)), default=None)
        written.add(str(batch_id))
        rows = partial(counted_events(batch, lateness_seconds)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows = rows.withColumn("bucket", _day_of_hour()).persist()
        try:
            if not rows.isEmpty():
                overwrite_partitions(rows, partials_path, ["bucket", "batch_id"])
                touched = _days_around(rows, 0, days_back)
                stored = spark.read.parquet(partials_path).join(_days_around(rows, -days_back, days_back), "bucket", "left_semi")
                totals = total(stored).withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("bucket", _day_of_hour())
                if days_back:
                    totals = totals.join(touched, "bucket", "left_semi")
                overwrite_partitions(totals, output_path, ["bucket"])
            if then and latest is not None:
                then(spark, batch_id, latest)
        finally:
            rows.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_hourly_activity(messages: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                          lateness_seconds: int = ALLOWED_LATENESS_SECONDS, closed_path: str | None = None,
                          users_path: str | None = None):
    """Start the hourly activity stream: events, exact distinct users and mean
    score per event-time hour, one row per hour in ``output_path``.

    Partial counts are kept per (hour, user) in ``users_path``, so no task ever
    holds the set of an hour's users.

    With ``closed_path``, every hour is also appended there exactly once, as
    soon as it can no longer change: when any message, counted or not, has arrived
    later than the hour's end plus the lateness limit (arrivals come in ts order).
    """

    def partial(events: DataFrame) -> DataFrame:
        return events.groupBy("window_start", "window_key", "UserId").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("Score").cast("double")).alias("score_sum")
        )

    def total(partials: DataFrame) -> DataFrame:
        users = partials.groupBy("window_start", "window_key", "UserId").agg(
            F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")
        )
        return users.groupBy("window_start", "window_key").agg(
            F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"), (F.sum("score_sum") / F.sum("n")).alias("mean_score")
        )

    def close(spark, batch_id: int, latest: dt.datetime) -> None:
        emit_closed_hours(spark, output_path, closed_path, batch_id, latest, lateness_seconds)

    return _start_hourly_stream(messages, partial, total, users_path or f"{output_path.rstrip('/')}_by_user", output_path,
                                checkpoint, trigger, lateness_seconds, close if closed_path else None)


def start_hourly_users_approx(messages: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                              log2_registers: int = 12, lateness_seconds: int = ALLOWED_LATENESS_SECONDS):
    """Start the approximate hourly active-user stream: per micro-batch and
    event-time hour a HyperLogLog sketch of the users, a few kilobytes however
    many users an hour has (standard error about 1.04 / sqrt(registers)). The
    table at ``output_path`` holds each hour's current estimate
    (n_users_approx)."""

    def partial(events: DataFrame) -> DataFrame:
        return events.groupBy("window_start", "window_key").agg(F.hll_sketch_agg("UserId", log2_registers).alias("users"))

    def total(partials: DataFrame) -> DataFrame:
        merged = partials.groupBy("window_start", "window_key").agg(F.hll_union_agg("users").alias("users"))
        return merged.select("window_start", "window_key", F.hll_sketch_estimate("users").alias("n_users_approx"))

    return _start_hourly_stream(messages, partial, total, f"{output_path.rstrip('/')}_sketches", output_path, checkpoint, trigger, lateness_seconds)


def start_trending(messages: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                   lateness_seconds: int = ALLOWED_LATENESS_SECONDS, days: int = 7, n: int = TOP_N):
    """Start the trending stream: for each day with events, the ``n`` products with
    most distinct users on it and the ``days`` - 1 days before it, in ``output_path``.

    A user who rated a product counts on each day until they rate it again or ``days``
    days are over, so each day's users are counted once, without a set of users.
    """

    def partial(events: DataFrame) -> DataFrame:
        day = (_day_of_hour().cast("bigint") * 86400).alias("window_key")
        return events.select(day, "ProductId", "UserId").distinct()

    def total(partials: DataFrame) -> DataFrame:
        seen = partials.select("window_key", "ProductId", "UserId").distinct()
        again = F.lead("window_key").over(Window.partitionBy("ProductId", "UserId").orderBy("window_key"))
        until = F.least(F.coalesce(again, F.col("window_key") + days * 86400), F.col("window_key") + days * 86400)
        spans = seen.withColumn("until", until).groupBy("ProductId", "window_key", "until").agg(F.count(F.lit(1)).alias("n"))
        each_day = F.explode(F.sequence("window_key", F.col("until") - 86400, F.lit(86400).cast("bigint"))).alias("window_key")
        counts = spans.select("ProductId", "n", each_day).groupBy("window_key", "ProductId").agg(F.sum("n").alias("n_users"))
        counts = counts.join(partials.select("window_key").distinct(), "window_key", "left_semi")
        place = F.row_number().over(Window.partitionBy("window_key").orderBy(F.desc("n_users"), "ProductId"))
        ranked = counts.withColumn("rank", place).where(F.col("rank") <= n)
        return ranked.withColumn("day", F.date_from_unix_date(_day_of_hour()))

    return _start_hourly_stream(messages, partial, total, f"{output_path.rstrip('/')}_users", output_path, checkpoint, trigger,
                                lateness_seconds, days_back=days - 1)


def emit_closed_hours(spark, hours_path: str, closed_path: str, batch_id: int, latest: dt.datetime, lateness_seconds: int) -> None:
    """Append to ``closed_path`` the hours that became final by this batch, in
    which the ``latest`` message arrived.

    The hourly table has one row per hour, so reading it whole is cheap. Hours
    already emitted by earlier batches are skipped; this batch's own partition
    is rewritten, so a replay emits the same hours again in place.
    """
    if not path_exists(spark, hours_path):
        return
    hours = spark.read.parquet(hours_path).drop("bucket")
    deadline = F.timestamp_seconds(F.col("window_key") + F.lit(3600 + lateness_seconds))
    final = hours.filter(deadline < F.lit(latest))
    if path_exists(spark, closed_path):
        earlier = spark.read.schema("window_key bigint, batch_id bigint").parquet(closed_path).filter(F.col("batch_id") < batch_id)
        final = final.join(earlier.select("window_key"), "window_key", "left_anti")
    final = final.drop("batch_id").withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        if not final.isEmpty():
            overwrite_partitions(final, closed_path, ["batch_id"])
    finally:
        final.unpersist()


