"""Id dictionaries: dense zero-based indexes, most frequent id first.

The dictionary is a distributed table ``(label, idx)`` rather than a label list
held on the driver, so it scales with the number of distinct ids. Indexes are
assigned by a range-partitioned sort followed by per-partition offsets, which
avoids a single-partition window over all labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import checkpoint_root


def rank_labels(labels: DataFrame) -> DataFrame:
    """(kind, label, n, idx) from (kind, label) rows: within each kind, labels
    ordered by row count, most first, then by label in ascending byte order;
    ``idx`` is the zero-based position."""
    spark = labels.sparkSession
    checkpoint_root(spark)
    counted = labels.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("kind").asc(), F.col("n").desc(), F.col("label").asc()]
    # Materialise the sorted labels once, so both passes below see the same
    # partitioning even if a task is re-run.
    ordered = counted.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    within = ordered.withColumn(
        "pos", F.row_number().over(Window.partitionBy("part", "kind").orderBy(*order[1:])) - 1
    )
    # One row per (partition, kind): small enough for a window and a broadcast.
    sizes = ordered.groupBy("part", "kind").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "kind", F.sum("size").over(before).alias("offset")).fillna(0, ["offset"])
    return within.join(F.broadcast(offsets), ["part", "kind"]).select(
        "kind", "label", "n", (F.col("offset") + F.col("pos")).cast("int").alias("idx")
    )


def dense_rank_by_count(ratings: DataFrame, col: str) -> DataFrame:
    """(label, n, idx) for the values of one column of ``ratings``."""
    labels = ratings.select(F.lit(col).alias("kind"), F.col(col).alias("label"))
    return rank_labels(labels).select("label", "n", "idx")


def build_dictionaries(ratings: DataFrame) -> DataFrame:
    """(kind, label, idx) for kind 'user' (UserId) and 'item' (ProductId),
    both numbered in one pass over ``ratings``."""
    labels = ratings.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("kind"), F.col("UserId").alias("label")),
                F.struct(F.lit("item").alias("kind"), F.col("ProductId").alias("label")),
            )
        ).alias("l")
    ).select("l.kind", "l.label")
    return rank_labels(labels).select("kind", "label", "idx")


def user_dictionary(dictionaries: DataFrame) -> DataFrame:
    return dictionaries.filter(F.col("kind") == "user").select(
        F.col("idx").alias("user_index"), F.col("label").alias("UserId")
    )


def item_dictionary(dictionaries: DataFrame) -> DataFrame:
    return dictionaries.filter(F.col("kind") == "item").select(
        F.col("idx").alias("item_index"), F.col("label").alias("ProductId")
    )


def attach_index(df: DataFrame, dictionary: DataFrame, id_col: str, index_col: str, unseen: bool = True) -> DataFrame:
    """Add ``index_col`` by exact match of ``id_col`` in ``dictionary``
    (columns ``id_col``, ``index_col``). When ``unseen`` is true, ids missing
    from the dictionary (and null ids) get the shared unseen index, the number
    of labels; otherwise they are dropped."""
    if not unseen:
        return df.join(dictionary.select(id_col, index_col), id_col, "inner")
    n_labels = dictionary.count()
    joined = df.join(dictionary.select(id_col, index_col), id_col, "left")
    return joined.withColumn(index_col, F.coalesce(F.col(index_col), F.lit(n_labels)).cast("int"))
