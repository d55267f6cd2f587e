"""Near-duplicate embeddings by cosine similarity.

Vectors are scaled to length 1 and turned so that the first coordinates carry
most of their length. Near vectors then lie close together in the first two
coordinates, so only vectors in neighbouring cells of a grid over them are
compared, tile by tile. A comparison adds up the leading coordinates first; the
lengths of what is left of two vectors bound the rest of their product, and
pairs that cannot reach the threshold any more are dropped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.llm.components import Groups
from ratewise.operators.components import connected_components
from ratewise.session import stored
from ratewise.sources.tables import read_table

THRESHOLD = 0.95

# Vectors in a tile; a task holds two tiles. Cells with more have more tiles.
TILE_ROWS = 4096
# Rows of a tile that are compared at once.
STRIP_ROWS = 512
# Leading coordinates after which pairs are dropped.
STAGES = (12, 32)
# Products this close to the threshold are taken again from the vectors as given.
ROUNDING = 1e-9


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """The vectors of an Arrow list column in double precision, zero-filled to ``dim``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), dim))
    out[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # very small and large components stay finite
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Axes (columns) by falling share of the squared length of all unit vectors."""

    def products(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            unit = _unit(_matrix(batch.column(0), dim))
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * dim)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros(dim * dim)
    for row in vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row.cell] = row.value
    return np.linalg.eigh(total.reshape(dim, dim))[1][:, ::-1]


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float):
    """Yield index arrays of the rows of ``a`` and ``b`` (unit vectors) with a
    cosine of at least ``threshold``, strip by strip."""
    turned_a, turned_b = a @ axes, b @ axes
    stops = [*(s for s in STAGES if s < a.shape[1]), a.shape[1]]
    rest_a, rest_b = ([np.sqrt((x[:, s:] ** 2).sum(axis=1)) for s in stops] for x in (turned_a, turned_b))
    for low in range(0, len(a), STRIP_ROWS):
        rows, columns = np.arange(low, min(low + STRIP_ROWS, len(a))), np.arange(len(b))
        product, begin = np.zeros((len(rows), len(columns))), 0
        for k, stop in enumerate(stops):
            product += turned_a[rows, begin:stop] @ turned_b[columns, begin:stop].T
            alive = product + np.outer(rest_a[k][rows], rest_b[k][columns]) >= threshold - ROUNDING
            keep_rows, keep_columns = alive.any(axis=1), alive.any(axis=0)
            rows, columns, begin = rows[keep_rows], columns[keep_columns], stop
            if not len(rows):
                break
            product = product[np.ix_(keep_rows, keep_columns)]
        else:
            i, j = np.nonzero(product >= threshold - ROUNDING)
            value, i, j = product[i, j], rows[i], columns[j]
            unsure = np.flatnonzero(value < threshold + ROUNDING)
            value[unsure] = (a[i[unsure]] * b[j[unsure]]).sum(axis=1)
            yield i[value >= threshold], j[value >= threshold]


def _compare_tiles(dim: int, axes: np.ndarray, threshold: float):
    """Task function: links between two tiles, or within one."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        key, tile, copies = (table[c].to_numpy() for c in ("key", "tile", "copies"))
        unit = _unit(_matrix(table["vector"].combine_chunks(), dim))
        first = np.flatnonzero(tile == tile.min())
        second = np.flatnonzero(tile != tile.min())
        within = table["one"][0].as_py() == table["two"][0].as_py()
        other = first if within else second
        groups, links = Groups(len(key)), np.zeros(len(key), np.int64)
        for i, j in near_pairs(unit[first], unit[other], axes, threshold) if len(other) else ():
            if within:
                i, j = i[i < j], j[i < j]
            i, j = first[i], other[j]
            links += np.bincount(i, copies[j], len(key)).astype(np.int64) + np.bincount(j, copies[i], len(key)).astype(np.int64)
            groups.link(i, j)
        found = np.flatnonzero(links)
        return pa.table({"key": key[found], "links": links[found], "group": key[groups.label[found]]})

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and groups of all rows of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold`` (above 0). Returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable by
    links) and ``kept`` (whether that is its own).

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, nor do vectors of different lengths with each other.
    Repeated vectors are compared once and count each time. Other columns are
    ignored; an empty table gives an empty result.
    """
    share_code(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(finite, F.col("embedding")).alias("vector"))
    known = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(known.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    dim = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(distinct, dim)

    # Unit vectors that are near enough are no farther apart than this.
    width = math.sqrt(max(2 - 2 * threshold, 0)) * (1 + 1e-6) + 1e-6

    def locate(batches):
        for batch in batches:
            cells = np.floor(_unit(_matrix(batch.column(1), dim)) @ axes[:, :2] / width).astype(np.int32)
            columns = [pa.array(cells[:, 0]), pa.array(cells[:, -1] if dim > 1 else cells[:, 0] * 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "x", "y"])

    kind = distinct.schema["vector"].dataType.simpleString()
    located = stored(distinct.select("key", "vector", "copies").mapInArrow(locate, f"key long, vector {kind}, copies long, x int, y int"), "located-vectors")
    # At most a few cells for each side of the unit square's width, and vector length.
    cells = sorted(map(tuple, located.groupBy(F.size("vector"), "x", "y").count().collect()))
    tiles, n_tiles = {}, 0
    for size, x, y, n in cells:
        tiles[size, x, y] = range(n_tiles, n_tiles := n_tiles + -(-n // TILE_ROWS))
    near = {
        (size, x, y): [t for dx in (-1, 0, 1) for dy in (-1, 0, 1) for t in tiles.get((size, x + dx, y + dy), ())] for size, x, y in tiles
    }
    plan = vectors.sparkSession.createDataFrame(
        [(*cell, own.start, len(own), near[cell]) for cell, own in tiles.items()], "size int, x int, y int, first int, n int, near array<int>"
    )
    tile = (F.col("first") + F.pmod(F.xxhash64("key"), F.col("n"))).cast("int")
    placed = located.withColumn("size", F.size("vector")).join(F.broadcast(plan), ["size", "x", "y"]).withColumn("tile", tile)
    sent = placed.withColumn("other", F.explode("near"))
    pairs = sent.select(F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile", "key", "copies", "vector")
    compared = pairs.groupBy("one", "two").applyInArrow(_compare_tiles(dim, axes, threshold), "key long, links long, `group` long")
    found = stored(compared, "vector-links")

    components = connected_components(found.select("key", "group")).withColumnRenamed("node", "key")
    n_links = found.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = distinct.join(n_links, "key", "left").join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("lowest"))
    classes = grouped.join(lowest, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "lowest")
    component = F.coalesce("lowest", "vec_id")
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))
