"""Jobs over the stored recommendation log: compaction, the lookup service in
batch form, display rows and payload audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import json as js
from ratewise.functions.text import format_score_text, strip_unicode_space
from ratewise.operators.joins import join_one_per_key
from ratewise.operators.latest import LOG_ORDER, latest_log_rows
from ratewise.plans.messages import DECODE_CTE_SQL
from ratewise.session import run_folder
from ratewise.sources.tables import read_table

LATEST_CTE_SQL = r"""
WITH latest AS (
  SELECT UserId, log_id, batch_id, model_version, recommendations FROM (
    SELECT *, row_number() OVER (PARTITION BY UserId ORDER BY batch_id DESC, written_at DESC, log_id DESC) AS rn
    FROM recommendation_log) WHERE rn = 1
)
"""

LATEST_RECOMMENDATION_PER_USER_SQL = LATEST_CTE_SQL + "SELECT * FROM latest"

# Lookup outcome in SQL. White space stripped from typed ids: the Unicode
# White_Space characters and the byte-order mark.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
LOOKUP_CTE_SQL = LATEST_CTE_SQL + r"""
, req AS (
  SELECT request_id, nullif(regexp_replace(requested_user, '^WS+|WS+$', '', 'g'), '') AS user_id FROM lookup_requests
), answered AS (
  SELECT r.request_id, r.user_id, l.recommendations AS t, l.UserId AS found,
         CASE WHEN r.user_id IS NULL THEN 'blank'
              WHEN l.UserId IS NULL THEN 'not_found'
              WHEN l.recommendations IS NOT NULL AND NOT json_valid(l.recommendations) THEN 'invalid_json'
              WHEN l.recommendations IS NULL OR json_type(l.recommendations) <> 'ARRAY'
                   OR json_array_length(l.recommendations) = 0 THEN 'empty'
              ELSE 'success' END AS status
  FROM req r LEFT JOIN latest l ON l.UserId = r.user_id
)
""".replace("WS", _WS)

LOOKUP_STATUS_SUMMARY_SQL = LOOKUP_CTE_SQL + r"""
SELECT status, count(*) AS n_requests, count(DISTINCT user_id) AS n_users FROM answered GROUP BY status
"""

AUDIT_STORED_PAYLOADS_SQL = r"""
SELECT model_version, cls AS payload_class, count(*) AS n_rows,
       sum(CASE WHEN cls = 'list' THEN json_array_length(recommendations) ELSE 0 END) AS n_entries
FROM (
  SELECT model_version, recommendations,
         CASE WHEN recommendations IS NULL THEN 'null'
              WHEN NOT json_valid(recommendations) THEN 'invalid_json'
              WHEN json_type(recommendations) <> 'ARRAY' THEN 'not_list'
              WHEN json_array_length(recommendations) = 0 THEN 'empty'
              ELSE 'list' END AS cls
  FROM recommendation_log)
GROUP BY model_version, cls
"""

REPLAYED_BATCH_DUPLICATES_SQL = r"""
SELECT UserId, batch_id, count(*) AS n_rows,
       count(DISTINCT recommendations) + max(CASE WHEN recommendations IS NULL THEN 1 ELSE 0 END) AS n_payloads,
       min(log_id) AS first_log_id
FROM recommendation_log GROUP BY UserId, batch_id HAVING count(*) >= 2
"""


ENTRIES_CTE_SQL = r"""
, entries AS (
  SELECT src.*, e.pos AS position, e.j AS e
  FROM src, LATERAL (
    SELECT CAST(generate_subscripts(js, 1) AS INTEGER) AS pos, unnest(js) AS j
    FROM (SELECT json_extract(src.t, '$[*]') AS js)) e
), parsed AS (
  SELECT *,
    CASE WHEN json_type(e, '$.item_index') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.item_index') AS INTEGER) END AS item_index,
    CASE WHEN json_type(e, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.rating') AS DOUBLE)::FLOAT END AS rating,
    CASE WHEN json_type(e, '$.ProductId') = 'VARCHAR' THEN json_extract_string(e, '$.ProductId')
         WHEN json_type(e, '$.ProductId') IS NULL OR json_type(e, '$.ProductId') = 'NULL' THEN NULL
         ELSE CAST(json_extract(e, '$.ProductId') AS VARCHAR) END AS ProductId,
    CASE WHEN json_type(e, '$.Score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.Score') AS DOUBLE)::FLOAT END AS Score
  FROM entries
)
"""

PRESENT_RECOMMENDATIONS_SQL = LOOKUP_CTE_SQL + r"""
, src AS (SELECT request_id, t FROM answered WHERE status = 'success')
""" + ENTRIES_CTE_SQL + r"""
SELECT request_id, position, 'N°0' || position AS position_label,
       coalesce(CAST(item_index AS VARCHAR), ProductId) AS product,
       CASE WHEN coalesce(rating, Score) IS NULL THEN 'N/A'
            ELSE CAST(CAST(round(CAST(CAST(coalesce(rating, Score) AS DOUBLE) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR) END AS score_text
FROM parsed
"""

LOOKUP_RECOMMENDATIONS_SQL = LOOKUP_CTE_SQL + r"""
, src AS (SELECT request_id, t FROM answered WHERE status = 'success')
""" + ENTRIES_CTE_SQL + r"""
, lists AS (
  SELECT request_id,
         list({'item_index': item_index, 'rating': rating, 'ProductId': ProductId, 'Score': Score} ORDER BY position) AS data
  FROM parsed GROUP BY request_id
)
SELECT a.request_id, a.user_id, a.status, l.data
FROM answered a LEFT JOIN lists l ON l.request_id = a.request_id
"""

DECODE_RECOMMENDATION_PAYLOADS_SQL = LATEST_CTE_SQL + r"""
, src AS (
  SELECT UserId, recommendations AS t FROM latest
  WHERE json_valid(recommendations) AND json_type(CASE WHEN json_valid(recommendations) THEN recommendations END) = 'ARRAY'
    AND json_array_length(CASE WHEN json_valid(recommendations) THEN recommendations END) > 0
)
""" + ENTRIES_CTE_SQL + r"""
SELECT p.UserId, p.position, p.item_index, coalesce(d.ProductId, p.ProductId) AS ProductId, coalesce(p.rating, p.Score) AS rating
FROM parsed p LEFT JOIN item_dictionary d ON d.item_index = p.item_index
"""

VERSION_OVERLAP_SQL = r"""
WITH lists AS (
  SELECT * FROM recommendation_log
  WHERE json_valid(recommendations) AND json_type(CASE WHEN json_valid(recommendations) THEN recommendations END) = 'ARRAY'
    AND json_array_length(CASE WHEN json_valid(recommendations) THEN recommendations END) > 0
), latest AS (
  SELECT UserId, model_version, recommendations AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY UserId, model_version ORDER BY batch_id DESC, written_at DESC, log_id DESC) AS rn
    FROM lists) WHERE rn = 1
), src AS (SELECT UserId, model_version, t FROM latest)
""" + ENTRIES_CTE_SQL + r"""
, sets AS (
  SELECT l.UserId, l.model_version,
         coalesce((SELECT list(DISTINCT p.item_index) FILTER (WHERE p.item_index IS NOT NULL) FROM parsed p
                   WHERE p.UserId = l.UserId AND p.model_version = l.model_version), []) AS items
  FROM latest l
), paired AS (
  SELECT UserId, lag(model_version) OVER w AS old_version, model_version AS new_version,
         lag(items) OVER w AS old_items, items AS new_items
  FROM sets WINDOW w AS (PARTITION BY UserId ORDER BY model_version)
)
SELECT UserId, old_version, new_version, CAST(len(old_items) AS BIGINT) AS n_old, CAST(len(new_items) AS BIGINT) AS n_new,
       CAST(len(list_intersect(old_items, new_items)) AS BIGINT) AS n_common,
       CASE WHEN len(list_distinct(list_concat(old_items, new_items))) > 0
            THEN len(list_intersect(old_items, new_items)) / len(list_distinct(list_concat(old_items, new_items)))::DOUBLE END AS jaccard
FROM paired WHERE old_version IS NOT NULL
"""

RECOMMENDATION_HIT_RATE_SQL = DECODE_CTE_SQL + r"""
, src AS (
  SELECT log_id, recommendations AS t FROM recommendation_log
  WHERE json_valid(recommendations) AND json_type(CASE WHEN json_valid(recommendations) THEN recommendations END) = 'ARRAY'
)
""" + ENTRIES_CTE_SQL + r"""
, products AS (
  SELECT DISTINCT p.log_id, coalesce(d.ProductId, p.ProductId) AS ProductId
  FROM parsed p LEFT JOIN item_dictionary d ON d.item_index = p.item_index
), events AS (
  SELECT DISTINCT UserId, ProductId, Score, "Time" FROM valid
), placed AS (
  SELECT e.*, l.log_id, l.model_version
  FROM events e JOIN recommendation_log l ON l.UserId = e.UserId AND epoch_us(l.written_at) <= CAST(e."Time" AS HUGEINT) * 1000000
  QUALIFY row_number() OVER (PARTITION BY e.UserId, e.ProductId, e.Score, e."Time" ORDER BY l.written_at DESC, l.batch_id DESC, l.log_id DESC) = 1
)
SELECT p.model_version, count(*) AS n_events, count(DISTINCT p.UserId) AS n_users, count(h.log_id) AS n_hits, count(h.log_id) / count(*) AS hit_rate
FROM placed p LEFT JOIN products h ON h.log_id = p.log_id AND h.ProductId = p.ProductId GROUP BY p.model_version
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recommendation_log")


def compact_log(log: DataFrame, target: str) -> None:
    """Write each user's latest log row to ``target``, replacing the previous
    compacted table.

    Rows are range-partitioned and sorted by UserId, so each file covers a
    narrow id range and a single-user lookup (:func:`lookup_user`) skips the
    files and row groups whose id range cannot hold it.
    """
    latest = latest_log_rows(log).select("UserId", "log_id", "batch_id", "model_version", "recommendations")
    latest.repartitionByRange("UserId").sortWithinPartitions("UserId").write.mode("overwrite").parquet(target)


def lookup_user(spark: SparkSession, compacted: str, typed_id: str) -> DataFrame:
    """Answer one typed user id against a compacted log: the same answer row
    as :func:`answer_lookups`, reading only what the pushed-down equality
    filter on UserId selects."""
    from ratewise.functions.text import strip_unicode_space

    normalised = spark.range(1).select(strip_unicode_space(F.lit(typed_id)).alias("u")).first()["u"]
    requests = spark.createDataFrame([(0, typed_id)], "request_id long, requested_user string")
    rows = spark.read.parquet(compacted)
    if normalised is not None:
        rows = rows.filter(F.col("UserId") == F.lit(normalised))
    else:
        rows = rows.limit(0)
    log = rows.withColumn("written_at", F.lit(None).cast("timestamp"))
    return answer_lookups(requests, log).drop("request_id")


def latest_recommendation_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Compact the append-only log to each user's latest list and read it back."""
    target = f"{run_folder(spark, 'latest_recommendation_per_user')}/latest"
    compact_log(_log(spark, root), target)
    return spark.read.parquet(target)


def answer_lookups(requests: DataFrame, log: DataFrame) -> DataFrame:
    """One answer per request: normalised user_id, status and, on success, the
    stored entries as (item_index, rating, ProductId, Score) in stored order."""
    latest = latest_log_rows(log).select(F.col("UserId").alias("user_id"), F.col("recommendations").alias("t"), F.lit(True).alias("found"))
    req = requests.select("request_id", strip_unicode_space(F.col("requested_user")).alias("user_id"))
    joined = join_one_per_key(req, latest, "user_id", "left")
    v = js.payload_variant(F.col("t"))
    entries = js.variant_entries(v)
    status = (
        F.when(F.col("user_id").isNull(), F.lit("blank"))
        .when(F.col("found").isNull(), F.lit("not_found"))
        .when(F.col("t").isNotNull() & v.isNull(), F.lit("invalid_json"))
        .when(F.col("t").isNull() | (js.variant_kind(v) != F.lit("ARRAY")) | (F.size(entries) == 0), F.lit("empty"))
        .otherwise(F.lit("success"))
    )
    data = F.when(status == F.lit("success"), F.transform(entries, js.entry_struct))
    return joined.select("request_id", "user_id", status.alias("status"), data.cast(f"array<{js.ENTRY_TYPE}>").alias("data"))


def lookup_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Answer each typed user id with its latest stored list and a status."""
    return answer_lookups(read_table(spark, root, "lookup_requests"), _log(spark, root))


def present(answers: DataFrame) -> DataFrame:
    """Display rows of successful answers: position, label 'N°0<position>',
    product reference and score text with two decimals (or 'N/A')."""
    ok = answers.filter(F.col("status") == "success")
    rows = ok.select("request_id", F.posexplode("data").alias("pos", "e"))
    position = (F.col("pos") + 1).cast("int")
    product = F.coalesce(F.col("e.item_index").cast("string"), F.col("e.ProductId"))
    score = F.coalesce(F.col("e.rating"), F.col("e.Score"))
    return rows.select(
        "request_id",
        position.alias("position"),
        F.concat(F.lit("N°0"), position.cast("string")).alias("position_label"),
        product.alias("product"),
        format_score_text(score).alias("score_text"),
    )


def present_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ranked display rows for every successful lookup."""
    return present(lookup_recommendations(spark, root))


def lookup_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lookup requests and distinct users per outcome status."""
    answers = lookup_recommendations(spark, root)
    return answers.groupBy("status").agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("user_id").alias("n_users"))


def audit_stored_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Log rows and list entries per model version and payload shape."""
    log = _log(spark, root)
    cls = js.payload_class(F.col("recommendations"))
    n = F.when(cls == F.lit("list"), F.size(js.variant_entries(js.payload_variant(F.col("recommendations"))))).otherwise(F.lit(0))
    return log.groupBy("model_version", cls.alias("payload_class")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(n).cast("bigint").alias("n_entries")
    )


def replayed_batch_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(UserId, batch_id) groups written more than once: rows, distinct payloads
    (null counted as one value) and the first log id."""
    log = _log(spark, root)
    agg = log.groupBy("UserId", "batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("recommendations") + F.max(F.col("recommendations").isNull().cast("int"))).alias("n_payloads"),
        F.min("log_id").alias("first_log_id"),
    )
    return agg.filter(F.col("n_rows") >= 2)


def decoded_entries(latest: DataFrame, item_dictionary: DataFrame, keep: tuple = ("UserId",)) -> DataFrame:
    """One row per entry of each non-empty stored list, with ProductId restored
    from the dictionary where the entry has an item_index. The columns ``keep``
    of the list's row are kept."""
    v = js.payload_variant(F.col("recommendations"))
    lists = latest.filter((js.variant_kind(v) == F.lit("ARRAY")) & (F.size(js.variant_entries(v)) > 0))
    rows = lists.select(*keep, F.posexplode(js.variant_entries(v)).alias("pos", "e")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), js.entry_struct(F.col("e")).alias("x")
    )
    dic = item_dictionary.select(F.col("item_index").alias("_ii"), F.col("ProductId").alias("_pid"))
    joined = rows.join(dic, F.col("x.item_index") == F.col("_ii"), "left")
    return joined.select(
        *keep,
        "position",
        F.col("x.item_index").alias("item_index"),
        F.coalesce("_pid", F.col("x.ProductId")).alias("ProductId"),
        F.coalesce(F.col("x.rating"), F.col("x.Score")).alias("rating"),
    )


def decode_recommendation_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Ranked rows of each user's latest list, carrying real product ids."""
    return decoded_entries(latest_log_rows(_log(spark, root)), read_table(spark, root, "item_dictionary"))


def version_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each user and each two adjacent model versions (text order): the
    sizes of the two item sets, their overlap and Jaccard similarity."""
    log = _log(spark, root)
    v = js.payload_variant(F.col("recommendations"))
    lists = log.filter((js.variant_kind(v) == F.lit("ARRAY")) & (F.size(js.variant_entries(v)) > 0))
    latest = lists.groupBy("UserId", "model_version").agg(
        F.max(F.struct(*[F.col(c) for c in LOG_ORDER], "recommendations")).alias("m")
    )
    items = F.array_distinct(
        F.filter(F.transform(js.variant_entries(js.payload_variant(F.col("m.recommendations"))), lambda e: js.entry_int(e, "item_index")), lambda x: x.isNotNull())
    )
    sets = latest.select("UserId", "model_version", items.alias("items"))
    w = Window.partitionBy("UserId").orderBy("model_version")
    paired = sets.select(
        "UserId",
        F.lag("model_version").over(w).alias("old_version"),
        F.col("model_version").alias("new_version"),
        F.lag("items").over(w).alias("old_items"),
        F.col("items").alias("new_items"),
    ).filter(F.col("old_version").isNotNull())
    union = F.size(F.array_union("old_items", "new_items"))
    common = F.size(F.array_intersect("old_items", "new_items"))
    return paired.select(
        "UserId",
        "old_version",
        "new_version",
        F.size("old_items").cast("bigint").alias("n_old"),
        F.size("new_items").cast("bigint").alias("n_new"),
        common.cast("bigint").alias("n_common"),
        F.when(union > 0, common / union).cast("double").alias("jaccard"),
    )


def list_in_force(events: DataFrame, log: DataFrame, item_dictionary: DataFrame) -> DataFrame:
    """``events`` (UserId, ProductId, Time) with the user's list at that time:
    ``model_version`` and ``products``. Events before a user's first list are
    left out.

    Events and lists are put in order per user and day, and each day starts with
    the last list of the days before, so a very active user is spread over days.
    """
    row = ("UserId", "written_at", "batch_id", "log_id", "model_version")
    entries = decoded_entries(log, item_dictionary, row).select(*row, "ProductId")
    lists = log.select(*row, F.lit(None).cast("string").alias("ProductId")).union(entries).groupBy(*row).agg(F.collect_set("ProductId").alias("products"))
    # The first whole second at which the list is there.
    written = F.ceil(F.unix_micros("written_at") / F.lit(1_000_000)).cast("bigint")
    entry = F.struct("written_at", "batch_id", "log_id", "model_version", "products")
    lists = lists.select("UserId", written.alias("Time"), F.lit(None).cast("string").alias("ProductId"), entry.alias("list"))
    both = events.select("UserId", "Time", "ProductId", F.lit(None).cast(lists.schema["list"].dataType).alias("list")).union(lists)
    both = both.withColumn("day", F.floor(F.col("Time") / 86400))

    days = both.groupBy("UserId", "day").agg(F.max("list").alias("list"))
    before = Window.partitionBy("UserId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("UserId", "day", F.max("list").over(before).alias("earlier"))
    so_far = Window.partitionBy("UserId", "day").orderBy("Time", F.col("ProductId").isNotNull()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("list", F.max("list").over(so_far)).where("ProductId IS NOT NULL").join(earlier, ["UserId", "day"])
    current = placed.withColumn("list", F.coalesce("list", "earlier")).where("list IS NOT NULL")
    return current.select("UserId", "ProductId", "Time", "list.model_version", "list.products")


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per model version: how many rating events fell on a product of the list
    that the user had at that time."""
    from ratewise.plans.streams import dedupe_rating_events

    placed = list_in_force(dedupe_rating_events(spark, root), _log(spark, root), read_table(spark, root, "item_dictionary"))
    hit = F.array_contains("products", F.col("ProductId"))
    counts = placed.groupBy("model_version").agg(F.count("*").alias("n_events"), F.count_distinct("UserId").alias("n_users"), F.count_if(hit).alias("n_hits"))
    return counts.withColumn("hit_rate", F.col("n_hits") / F.col("n_events"))
