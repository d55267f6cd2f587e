"""Joining rows to a table with one row per key when some keys are very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = "_key_hash"


def join_one_per_key(rows: DataFrame, one_per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``one_per_key`` on ``key`` so that a very common key can be split.

    Adaptive execution splits a key's rows among tasks only if both sides are
    shuffled for the join itself. A table that was just grouped by the key lies in
    place already and is not shuffled again, so all rows of the key would go to one
    task. Joining on the key and its hash brings that shuffle back. It moves one row
    per key, and a small enough table is still broadcast instead.
    """
    marked = one_per_key.withColumn(_MARK, F.hash(key))
    return rows.withColumn(_MARK, F.hash(key)).join(marked, [key, _MARK], how).drop(_MARK)
