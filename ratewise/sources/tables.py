"""Reading the workflow's tables.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files). All jobs in
``ratewise.plans`` take such a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns a review export must provide to become a rating or a rating message.
RATING_FIELDS = ("UserId", "ProductId", "Score", "Time")

# Columns of a review export that hold integers; all others are text.
INTEGER_FIELDS = ("review_id", "HelpfulnessNumerator", "HelpfulnessDenominator", "Time")

# Stands for an empty field while a CSV file is read, to tell it from a pair of quotes.
_EMPTY_FIELD = "\x00empty\x00"

# Schema of a rating-topic record as a stream source hands it over.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Schema of the append-only recommendation log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("UserId", T.StringType()),
        T.StructField("recommendations", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Stop with an error when any of ``columns`` is absent from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw review export in CSV form.

    Every column is read as text by header name with standard quoting, so ids
    such as ``007`` stay intact, doubled quotes and line breaks inside quoted
    fields do not shift columns, and no inference pass is made. An empty field is
    null, a pair of quotes is empty text. ``INTEGER_FIELDS`` are then read as
    integers where they are some. Exports without a ``review_id`` get one (unique,
    not consecutive). A multi-line CSV cannot be split, so
    convert large exports to Parquet once and read that afterwards.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", _EMPTY_FIELD)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    require_columns(raw, RATING_FIELDS, "review export")
    if "review_id" not in raw.columns:
        raw = raw.withColumn("review_id", F.monotonically_increasing_id())
    integers = [c for c in INTEGER_FIELDS if c in raw.columns]
    return raw.withColumns({c: F.expr(f"try_cast(trim({c}) AS BIGINT)") for c in integers})


def convert_reviews_csv(spark: SparkSession, csv_path: str, parquet_path: str, id_col: str = "review_id") -> None:
    """Convert a review export from CSV to Parquet once.

    A multi-line CSV file is read by a single task; the Parquet copy splits
    across the cluster and lets every later job prune to the columns it reads.
    When the export has no ``id_col``, one is added (unique, not consecutive).
    """
    reviews = read_reviews_csv(spark, csv_path)
    if id_col not in reviews.columns:
        reviews = reviews.withColumn(id_col, F.monotonically_increasing_id())
    reviews.write.mode("overwrite").parquet(parquet_path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path usable by a file stream source.

    A file stream source watches a folder. When ``path`` names a single file,
    return a pattern that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, tail = path.rsplit("/", 1)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path
