"""Scoring with a factor model: per-pair predictions and top-N lists.

Factor tables have the layout MLlib uses: ``(id INT, features ARRAY<FLOAT>)``.
A prediction is the dot product of a user's and an item's features, computed
as FLOAT (as DOUBLE for users whose features are) and never clipped.

Top-N lists are computed block-wise. Users and items are packed into blocks of
bounded size; each (user block, item block) pair is scored by one vectorised
matrix product inside a task (``mapInArrow``), and only each user's best N per
item block leave the task. No user-item pair ever becomes a row. When the item
catalogue is small enough (checked against ``broadcast_limit_bytes``) the item
blocks are broadcast; otherwise the pairing is a shuffled equi-join on the
block ids, as MLlib's own recommender does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.config import TOP_N
from ratewise.session import ship_by_value

ship_by_value(__name__)

RECS_TYPE = "array<struct<item_index:int,rating:float>>"
PRECISE_RECS_TYPE = RECS_TYPE.replace("float", "double")


def dot(a: F.Column, b: F.Column) -> F.Column:
    """FLOAT dot product of two float arrays, summed left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("float"), lambda acc, x: acc + x).cast("float")


# Largest score matrix (users x items) computed at once inside a task.
_MAX_SCORES_PER_CHUNK = 8 * 1024 * 1024


def _block_top(u_ids, u_vecs, i_ids, i_vecs, k, articles=None):
    """Best ``k`` items per user of one block pair, ties to the higher item id,
    and only the best item of each of ``articles``, if given.

    Users are scored in chunks so the score matrix stays within
    ``_MAX_SCORES_PER_CHUNK`` values. Returns (user ids, item ids[n_users, k'],
    ratings[n_users, k']) with each row sorted best first.
    """
    order = np.argsort(-i_ids, kind="stable")  # columns in descending item id
    i_ids = i_ids[order]
    i_vecs = i_vecs[order]
    variants = []
    if articles is not None:
        numbers, sizes = np.unique(articles, return_counts=True)
        k = min(k, len(numbers))
        variants = [np.flatnonzero(articles[order] == a) for a in numbers[sizes > 1]]
    step = max(1, _MAX_SCORES_PER_CHUNK // max(1, len(i_ids)))
    parts = [_chunk_top(u_vecs[start:start + step], i_vecs, k, variants) for start in range(0, len(u_ids), step)]
    cand = np.concatenate([c for c, _ in parts])
    vals = np.concatenate([v for _, v in parts])
    return u_ids, i_ids[cand], vals


def _chunk_top(u_vecs, i_vecs, k, variants=()):
    """Column positions and ratings of the best ``k`` columns per row, for
    item columns already in descending id order. Of each group of columns in
    ``variants`` only the best takes part."""
    scores = u_vecs @ i_vecs.T
    for columns in variants:
        own = scores[:, columns]
        best = own.argmax(axis=1)[:, None]
        scores[:, columns] = np.where(np.arange(len(columns)) == best, own, -np.inf)
    n_items = scores.shape[1]
    k = min(k, n_items)
    if k < n_items:
        cand = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        vals = np.take_along_axis(scores, cand, 1)
        kth = vals.min(axis=1)
        n_ge = (scores >= kth[:, None]).sum(axis=1)
        for r in np.nonzero(n_ge > k)[0]:
            # Ties at the cut: keep the strictly better ones, then the tied
            # columns with the highest ids (columns are in descending id order).
            better = np.nonzero(scores[r] > kth[r])[0]
            tied = np.nonzero(scores[r] == kth[r])[0][: k - len(better)]
            cand[r] = np.concatenate([better, tied])
    else:
        cand = np.tile(np.arange(n_items), (scores.shape[0], 1))
    vals = np.take_along_axis(scores, cand, 1)
    # Sort each row by rating descending, then column ascending (= id descending).
    pos = np.lexsort((cand, -vals), axis=-1)
    return np.take_along_axis(cand, pos, 1), np.take_along_axis(vals, pos, 1)


def _unpack(block: pa.Array):
    """ids, a matrix and articles (or None) from one list<struct<id, features[, article]>> value."""
    ids = block.field("id").to_numpy(zero_copy_only=False).astype(np.int64)
    feats = block.field("features")
    rank = len(feats[0]) if len(feats) else 0
    vecs = feats.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), rank)
    articles = block.field("article").to_numpy(zero_copy_only=False) if block.type.get_field_index("article") >= 0 else None
    return ids, vecs, articles


def _score_blocks(k: int, rating: pa.DataType):
    schema = pa.schema(
        [
            ("id", pa.int64()),
            ("recs", pa.list_(pa.struct([("item_index", pa.int32()), ("rating", rating)]))),
        ]
    )

    def run(batches):
        for batch in batches:
            users_col = batch.column("users")
            items_col = batch.column("items")
            for row in range(batch.num_rows):
                u_ids, u_vecs, _ = _unpack(users_col[row].values)
                i_ids, i_vecs, articles = _unpack(items_col[row].values)
                if len(u_ids) == 0 or len(i_ids) == 0:
                    continue
                uid, items, vals = _block_top(u_ids, u_vecs, i_ids, i_vecs, k, articles)
                kk = items.shape[1]
                entries = pa.StructArray.from_arrays(
                    [pa.array(items.reshape(-1).astype(np.int32)), pa.array(vals.reshape(-1), rating)],
                    names=["item_index", "rating"],
                )
                offsets = pa.array(np.arange(0, (len(uid) + 1) * kk, kk, dtype=np.int32))
                recs = pa.ListArray.from_arrays(offsets, entries)
                yield pa.RecordBatch.from_arrays([pa.array(uid), recs], schema=schema)

    return run


def _blocks(factors: DataFrame, size: int, name: str) -> DataFrame:
    return factors.groupBy(F.expr(f"id div {size}").alias("block")).agg(
        F.collect_list(F.struct("id", "features", *(c for c in factors.columns if c == "article"))).alias(name)
    )


class Catalogue:
    """Item factors packed into blocks once, for repeated scoring (for example
    once per micro-batch of a stream with a fixed model)."""

    def __init__(self, item_factors: DataFrame, item_block_size: int = 4096,
                 broadcast_limit_bytes: int = 256 * 1024 * 1024, persist: bool = False, single_block: bool = True):
        stats = item_factors.agg(
            F.count(F.lit(1)).alias("n"), F.max("id").alias("max_id"), F.max(F.size("features")).alias("rank")
        ).first()
        self.n_items = int(stats["n"] or 0)
        # Size check: broadcast the packed catalogue only when it is small.
        catalogue_bytes = self.n_items * (int(stats["rank"] or 0) * 4 + 16)
        self.broadcast = catalogue_bytes <= broadcast_limit_bytes
        if self.broadcast and single_block:
            # A catalogue that fits in one broadcast is one block: every user
            # block meets it once and no per-user merge is needed.
            item_block_size = int(stats["max_id"] or 0) + 1
        self.n_blocks = (int(stats["max_id"]) // item_block_size + 1) if self.n_items else 0
        self.blocks = _blocks(item_factors, item_block_size, "items")
        self.articles = item_factors.select(F.col("id").alias("item_index"), "article") if "article" in item_factors.columns else None
        if persist:
            self.blocks = self.blocks.persist()

    def release(self) -> None:
        self.blocks.unpersist()


def recommend(
    user_factors: DataFrame,
    item_factors: DataFrame | None = None,
    n: int = TOP_N,
    user_block_size: int = 4096,
    item_block_size: int = 4096,
    broadcast_limit_bytes: int = 256 * 1024 * 1024,
    catalogue: Catalogue | None = None,
    single_block: bool = True,
) -> DataFrame:
    """Top-``n`` items for every row of ``user_factors``.

    Returns ``(id, recommendations ARRAY<STRUCT<item_index INT, rating FLOAT>>)``, with
    DOUBLE ratings if the users' features are DOUBLE,
    best first, equal ratings ordered by higher item_index, each list holding
    ``min(n, items)`` distinct items. Users with no factors are simply absent.
    If the items have a column ``article``, a list holds only the best item of each.
    """
    if catalogue is None:
        catalogue = Catalogue(item_factors, item_block_size, broadcast_limit_bytes, single_block=single_block)
    precise = user_factors.schema["features"].dataType.elementType.typeName() == "double"
    id_type, recs_type = user_factors.schema["id"].dataType.simpleString(), PRECISE_RECS_TYPE if precise else RECS_TYPE
    if not catalogue.n_items:
        return user_factors.sparkSession.createDataFrame([], f"id {id_type}, recommendations {recs_type}")
    user_blocks = _blocks(user_factors, user_block_size, "users").withColumnRenamed("block", "ublock")
    pairs_left = user_blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(catalogue.n_blocks - 1))))
    items = F.broadcast(catalogue.blocks) if catalogue.broadcast else catalogue.blocks
    pairs = pairs_left.join(items, "block")
    run = _score_blocks(n, pa.float64() if precise else pa.float32())
    scored = pairs.select("users", "items").mapInArrow(run, f"id long, recs {recs_type}")
    if catalogue.n_blocks > 1:
        # Merge the per-block lists of each user: at most n per item block.
        if catalogue.articles is not None:
            entries = scored.select("id", F.inline("recs")).join(catalogue.articles, "item_index")
            best = entries.groupBy("id", "article").agg(F.max(F.struct("rating", "item_index")).alias("e"))
            scored = best.select("id", F.array(F.struct("e.item_index", "e.rating")).alias("recs"))
        merged = scored.groupBy("id").agg(F.flatten(F.collect_list("recs")).alias("recs"))
        ordered = F.sort_array(F.transform("recs", lambda e: F.struct((-e["rating"]).alias("r"), (-e["item_index"]).alias("i"))))
        scored = merged.select(
            "id",
            F.transform(F.slice(ordered, 1, n), lambda e: F.struct((-e["i"]).alias("item_index"), (-e["r"]).alias("rating"))).alias("recs"),
        )
    return scored.select(F.col("id").cast(id_type), F.col("recs").cast(recs_type).alias("recommendations"))


def recommendations_json(lists: F.Column) -> F.Column:
    """JSON text ``[{"item_index":I,"rating":R},...]`` of a list of entries.
    Ratings are written with the digits of their exact value, so the parsed
    number equals the FLOAT rating."""
    exact = F.transform(lists, lambda e: F.struct(e["item_index"].alias("item_index"), e["rating"].cast("double").alias("rating")))
    return F.to_json(exact)


def explode_recommendations(recs: DataFrame, list_col: str = "recommendations") -> DataFrame:
    """One row per list entry with its 1-based ``rank``."""
    return recs.select(
        *[c for c in recs.columns if c != list_col],
        F.posexplode(list_col).alias("pos", "entry"),
    ).select(
        *[c for c in recs.columns if c != list_col],
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.item_index").alias("item_index"),
        F.col("entry.rating").alias("rating"),
    )


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  user_col: str = "user_index", item_col: str = "item_index") -> DataFrame:
    """Add ``prediction`` to each pair; pairs whose user or item has no factors
    (cold start) are dropped, never filled."""
    uf = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    return (
        pairs.join(uf, user_col, "inner")
        .join(itf, item_col, "inner")
        .withColumn("prediction", dot(F.col("_uf"), F.col("_if")))
        .drop("_uf", "_if")
    )
