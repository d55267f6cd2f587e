"""Lists for users that the saved model does not know: each active user's vector
is solved from their own ratings while these arrive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.config import TOP_N
from ratewise.operators.fold_in import solve_vectors
from ratewise.operators.scoring import Catalogue, recommend, recommendations_json
from ratewise.session import stored
from ratewise.sources.model_store import ModelBundle
from ratewise.sources.sinks import KeyedTable, parquet_log_sink
from ratewise.streaming.scoring import ScoringStream
from ratewise.streaming.upserts import event_ratings


def is_finite(score: F.Column) -> F.Column:
    return ~F.isnan(score) & (F.abs(score) < math.inf)


def fold_in_batch(active: DataFrame, ratings: KeyedTable, items: DataFrame, catalogue: Catalogue, n: int = TOP_N) -> DataFrame:
    """``UserId`` and ``recommendations`` of the ``active`` users, from all their ``ratings``.

    ``items`` holds the vector of each rated product (``ProductId``, ``features``).
    Users without a finite rating of such a product get no list; if one of their
    ratings is not finite, it may have replaced the last that was, so they get an
    empty list that takes the place of an earlier one.
    """
    own = ratings.read(active)
    rated = own.where(is_finite(F.col("Score"))).join(items, "ProductId")
    solved = solve_vectors(rated.select(F.col("UserId").alias("label"), "Score", "features"))
    # Stored with their numbers, so that a repeated task cannot deal them anew.
    users = stored(solved.select("label", "features", F.monotonically_increasing_id().alias("id")), "folded-in-users")
    lists = recommend(users.select("id", "features"), n=n, catalogue=catalogue)
    listed = lists.join(users.select("id", F.col("label").alias("UserId")), "id").select("UserId", "recommendations")
    emptied = own.where(~is_finite(F.col("Score"))).select("UserId").distinct().join(users, F.col("UserId") == F.col("label"), "left_anti")
    return listed.union(emptied.select("UserId", F.array().cast(listed.schema["recommendations"].dataType)))


def start_fold_in(messages: DataFrame, bundle: ModelBundle, ratings: KeyedTable, log_path: str | None, checkpoint: str,
                  trigger: dict | None = None, n: int = TOP_N, sink=None) -> ScoringStream:
    """Start the stream that folds active users into the model's latent space.

    Each micro-batch merges its valid events into ``ratings`` (see
    :func:`ratewise.streaming.upserts.ratings_table`, which should hold the
    ratings known so far), solves the vector of every user with an event in it, and
    appends their new list to the recommendation log. A batch that is run again
    after a stop merges the same events to no effect and replaces its own log rows.
    ``sink`` is used as in :func:`ratewise.streaming.scoring.start_scoring`.
    """
    catalogue = Catalogue(bundle.item_factors, persist=True)
    vectors = bundle.item_factors.select(F.col("id").alias("item_index"), "features")
    items = bundle.item_dictionary.join(vectors, "item_index").select("ProductId", "features").persist()
    write_rows = sink or parquet_log_sink(log_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = stored(event_ratings(batch), "fold-in-events")
        if events.isEmpty():
            return
        ratings.merge(events)
        lists = fold_in_batch(stored(events.select("UserId").distinct(), "active-users"), ratings, items, catalogue, n)
        write_rows(
            lists.select(
                F.xxhash64(F.lit(batch_id).cast("bigint"), F.col("UserId")).alias("log_id"),
                "UserId",
                recommendations_json(F.col("recommendations")).alias("recommendations"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                F.lit(bundle.version).alias("model_version"),
                F.current_timestamp().alias("written_at"),
            ),
            batch_id,
        )

    def release() -> None:
        catalogue.release()
        items.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return ScoringStream(writer.trigger(**(trigger or {"availableNow": True})).start(), release)
