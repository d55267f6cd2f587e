"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def share_code(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from its source folder.

    Clusters install the package on every node; this covers sessions started
    from a checkout, whose workers do not inherit ``sys.path``.
    """
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])

