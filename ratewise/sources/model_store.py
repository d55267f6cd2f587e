"""Model bundles: factor tables, both id dictionaries and a version.

A bundle folder holds four Parquet tables, the same layout as a saved model
export:

- ``user_dictionary`` (user_index INT, UserId STRING)
- ``item_dictionary`` (item_index INT, ProductId STRING)
- ``user_factors`` / ``item_factors`` (id INT, features ARRAY<FLOAT>)

Bundles written by :func:`save_bundle` also keep the fitted MLlib model under
``als`` and a one-row ``manifest`` table, written last, that marks the version
complete. Readers of a model root only consider versions with a manifest.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import read_table, table_path

BUNDLE_TABLES = ("user_dictionary", "item_dictionary", "user_factors", "item_factors")


@dataclass
class ModelBundle:
    user_dictionary: DataFrame
    item_dictionary: DataFrame
    user_factors: DataFrame
    item_factors: DataFrame
    version: str = "unversioned"

    def known_users(self) -> DataFrame:
        """(UserId, user_index, features) of dictionary users that have factors."""
        return self.user_dictionary.join(
            self.user_factors.select(F.col("id").alias("user_index"), "features"), "user_index", "inner"
        )


def load_bundle(spark: SparkSession, path: str, version: str | None = None) -> ModelBundle:
    """Load the four tables of a bundle folder (or of a table root)."""
    tables = {name: read_table(spark, path, name) for name in BUNDLE_TABLES}
    if version is None:
        version = next(iter(_manifest_versions(spark, f"{path.rstrip('/')}/manifest")), "unversioned")
    return ModelBundle(version=version, **tables)


def _manifest_versions(spark: SparkSession, path: str) -> list[str]:
    """Versions named by the manifests that ``path`` matches; none if there are none."""
    try:
        manifests = spark.read.schema("model_version string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.v for r in manifests.agg(F.max("model_version").alias("v")).collect() if r.v]


def new_version() -> str:
    """A new, unique version text that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"v{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def save_bundle(
    model_root: str,
    version: str,
    user_dictionary: DataFrame,
    item_dictionary: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    als_model=None,
    report: dict | None = None,
) -> str:
    """Write a bundle as a new version folder and mark it complete last.

    Earlier versions are never touched, so a running scorer keeps a consistent
    bundle while a new one is written.
    """
    spark = user_dictionary.sparkSession
    folder = f"{model_root.rstrip('/')}/{version}"
    if als_model is not None:
        als_model.write().save(f"{folder}/als")
    user_dictionary.select("user_index", "UserId").write.parquet(table_path(folder, "user_dictionary"))
    item_dictionary.select("item_index", "ProductId").write.parquet(table_path(folder, "item_dictionary"))
    user_factors.select("id", "features").write.parquet(table_path(folder, "user_factors"))
    item_factors.select("id", "features").write.parquet(table_path(folder, "item_factors"))
    row = {"model_version": version, "written_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}
    row.update({k: str(v) for k, v in (report or {}).items()})
    spark.createDataFrame([row]).coalesce(1).write.parquet(f"{folder}/manifest")
    return folder


def latest_complete_version(spark: SparkSession, model_root: str) -> str | None:
    """Folder of the newest version under ``model_root`` that has a manifest."""
    versions = _manifest_versions(spark, f"{model_root.rstrip('/')}/*/manifest")
    return f"{model_root.rstrip('/')}/{versions[0]}" if versions else None
