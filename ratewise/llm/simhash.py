"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked. Such a pair
agrees on at least one of ``max_bits + 1`` blocks of bits (on two of
``max_bits + 2``, and so on), so it is enough to compare fingerprints that share
blocks. Those that do form a binary trie over their other bits, which is joined
with itself: pairs of nodes are descended together and dropped as soon as their
prefixes differ in too many bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.llm.components import Groups
from ratewise.operators.components import connected_components
from ratewise.session import stored
from ratewise.sources.tables import read_table

WORDS = 4
MAX_BITS = 4
SEED = 42

# Fingerprints compared in one step of a task; larger sets are dealt out as
# pairs of smaller ones. Bounds memory, not results.
BLOCK_ROWS = 20_000
# Two trie nodes with at most this many pairs are compared directly.
LEAF_PAIRS = 256
# Node pairs that are descended at once.
FRONTIER = 200_000


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z count as lower case and words end at ASCII white space. Fewer
    than ``words`` words form one shingle; a text without words gives zero. A
    bit is set when it is set in more than half of the shingles' hashes.
    """
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return 0
    joined, size = b" ".join(parts), len(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, size) + 1) - 1
    starts = [0, *(ends[: max(0, size - words)] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[min(words, size) - 1 :].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of each row of ``docs``."""
    share_code(docs.sparkSession)

    def sign(batches):
        for batch in batches:
            values = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(sign, "doc_id long, fingerprint long")


def _bit_orders(n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Orders of the 64 bits that bring shared blocks to the front, with the
    number of bits in those blocks. More fingerprints share more blocks, which
    keeps the sets that agree on them small."""
    shared = 1
    while n >> (64 * shared // (max_bits + shared)) > 4096:
        shared += 1
    blocks = np.array_split(np.arange(64), max_bits + shared)
    orders = []
    for chosen in combinations(range(len(blocks)), shared):
        front = np.concatenate([blocks[i] for i in chosen])
        orders.append(([*front.tolist(), *np.setdiff1d(np.arange(64), front).tolist()], len(front)))
    return orders


def _reordered(values: np.ndarray, order: list[int]) -> np.ndarray:
    out = np.zeros(len(values), np.uint64)
    for to, bit in enumerate(order):
        out |= (values >> np.uint64(63 - bit) & np.uint64(1)) << np.uint64(63 - to)
    return out


def join_tries(codes: np.ndarray, roots: np.ndarray, first_bit: int, max_bits: int) -> np.ndarray:
    """Group codes that differ in at most ``max_bits`` bits, through others too.

    ``codes`` is sorted within the ranges that ``roots`` names: each of its rows
    (a_from, a_to, b_from, b_to) is a pair of sets to compare, whose codes agree
    before ``first_bit``. Returns each position's group. Node pairs whose codes
    are already in one group are skipped, so a dense cluster costs little more
    than its links need.
    """
    groups = Groups(len(codes))
    ones: dict[int, np.ndarray] = {}
    stack = [(first_bit, np.column_stack([roots, np.zeros(len(roots), np.int64)]))]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(bit, pairs[i : i + FRONTIER]) for i in range(0, len(pairs), FRONTIER)]
            continue
        label = groups.label
        changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        a, a_end, b, b_end, apart = pairs.T
        joined = (label[a] == label[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        pairs = pairs[~joined]
        a, a_end, b, b_end, apart = pairs.T
        size = (a_end - a) * (b_end - b)
        leaf = (size <= LEAF_PAIRS) | (bit == 64)
        if leaf.any():
            n, wide = size[leaf], (b_end - b)[leaf]
            for part in np.array_split(np.arange(len(n)), 1 + int(n.sum()) // 4_000_000):
                at = np.arange(n[part].sum()) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
                x = np.repeat(a[leaf][part], n[part]) + at // np.repeat(wide[part], n[part])
                y = np.repeat(b[leaf][part], n[part]) + at % np.repeat(wide[part], n[part])
                near = np.bitwise_count(codes[x] ^ codes[y]) <= max_bits
                groups.link(x[near], y[near])
        if leaf.all():
            continue
        a, a_end, b, b_end, apart = pairs[~leaf].T
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(codes >> np.uint64(63 - bit) & np.uint64(1)).astype(np.int64)])
        a_mid, b_mid = (to - (ones[bit][to] - ones[bit][start]) for start, to in ((a, a_end), (b, b_end)))
        children = [(a, a_mid, b, b_mid, apart), (a_mid, a_end, b_mid, b_end, apart), (a, a_mid, b_mid, b_end, apart + 1)]
        other = (a_mid, a_end, b, b_mid, apart + 1)
        twice = a == b  # a set with itself: its halves meet once
        children.append(tuple(x[~twice] for x in other))
        down = np.concatenate([np.column_stack(x) for x in children])
        stack.append((bit + 1, down[(down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3]) & (down[:, 4] <= max_bits)]))
    return groups.label


def _link_sorted_sets(max_bits: int, front: dict[int, tuple[list[int], int]]):
    """Task function: link the fingerprints of each set in rows sorted by set.

    A set is (``order``, ``block``, ``i``, ``j``): the fingerprints that agree on
    a block, of its parts i and j. Whole sets are gathered until there are
    enough rows for one vectorised pass.
    """

    def solve(table: pa.Table):
        order, block, i, j, part, value = (table[c].to_numpy() for c in ("order", "block", "i", "j", "part", "fingerprint"))
        for k in np.unique(order):
            own = order == k
            bits, n_front = front[int(k)]
            codes = _reordered(value[own].view(np.uint64), bits)
            keys = [codes, part[own], j[own], i[own], block[own]]
            at = np.lexsort(keys)
            codes, values = codes[at], value[own][at]
            keys = np.column_stack([x[at] for x in keys[1:]])
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            ends = np.append(starts[1:], len(codes))
            of_set, first = keys[starts, 1:], keys[starts, 0]
            alone = of_set[:, 0] == of_set[:, 1]
            pair = np.flatnonzero((of_set[1:] == of_set[:-1]).all(axis=1) & (first[1:] != first[:-1]))
            roots = np.concatenate([
                np.column_stack([starts, ends, starts, ends])[alone],
                np.column_stack([starts[pair], ends[pair], starts[pair + 1], ends[pair + 1]]),
            ])
            label = join_tries(codes, roots, n_front, max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], ["a", "b"])

    def link(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < 5 * BLOCK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            keys = np.column_stack([table[c].to_numpy() for c in ("order", "block", "i", "j")])
            cut = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1:].sum()) + 1 if (keys[0] != keys[-1]).any() else 0
            if cut:
                yield from solve(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield from solve(pa.Table.from_batches(held))

    return link


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect every group of near fingerprints.

    ``distinct`` has one ``fingerprint`` per row. Not every near pair becomes a
    row: each task returns one link per fingerprint and set, which keeps the
    groups whole.
    """
    share_code(distinct.sparkSession)
    orders = _bit_orders(distinct.count(), max_bits)

    def block(order: list[int], n_front: int):
        mask = sum(1 << (63 - bit) for bit in order[:n_front])
        return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))

    keyed = distinct.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(k).alias("order"), block(*o).alias("block")) for k, o in enumerate(orders)))).alias("key"),
    ).select("fingerprint", "key.*")
    sizes = keyed.groupBy("order", "block").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    with_part = keyed.join(sizes.withColumn("parts", parts), ["order", "block"]).withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    sets = with_part.withColumn("other", other).select(
        "order", "block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "fingerprint"
    )
    keys = ["order", "block", "i", "j"]
    return (
        sets.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_link_sorted_sets(max_bits, dict(enumerate(orders))), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Rows
    with a null ``doc_id`` take part, and a group of nothing else has a null
    ``component_id``. Repeated rows are each returned.
    """
    signed = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    of = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    of = of.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = of.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return signed.join(of.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the
    smallest ``doc_id``. Rows with a null ``doc_id`` cannot be told apart and stay."""
    groups = near_duplicates(docs, words, max_bits).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(groups, docs["doc_id"] == groups["_copy_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
