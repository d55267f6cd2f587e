"""Packing documents into training sequences of a fixed number of tokens.

How full the sequences get depends only on how many pieces there are of each
length. That table has at most ``capacity`` rows at any corpus size, so one
small search plans the sequences of the whole corpus, and the pieces then look
up their places in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.llm.tokens import default_tokenizer, id_encoder
from ratewise.session import stored
from ratewise.sources.tables import read_table

CAPACITY = 2048
END_ID = 0

# Fillings tried for one sequence, and fillings applied in the whole search
# before the best plan so far is taken. They bound planning time only: every
# plan places every piece.
FILLINGS = 100
SEARCH_STEPS = 4_000

Plan = list[tuple[tuple[int, ...], int]]  # lengths in one sequence, number of such sequences


def best_fit_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each piece goes where it leaves the least room.

    Pieces of one length, and sequences filled alike, are handled together.
    """
    rooms: list[int] = []  # distinct free rooms, ascending
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def add(pattern: tuple[int, ...], n: int) -> None:
        room = capacity - sum(pattern)
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append((pattern, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = min(left, capacity // length)
                add((length,) * fit, left // fit)
                left %= fit
                continue
            room = rooms[at]
            pattern, n = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            used = min(n, left)
            if n > used:
                add(pattern, n - used)
            add((*pattern, length), used)
            left -= used
    return [entry for entries in open_.values() for entry in entries]


def _fillings(room: int, counts: dict[int, int], lengths: list[int]):
    """Ways to fill ``room`` to which no remaining piece can be added, long pieces first."""
    chosen: list[int] = []

    def extend(room: int, below: int):
        full = True
        for at in range(min(bisect_right(lengths, room), below) - 1, -1, -1):
            length = lengths[at]
            if chosen.count(length) < counts[length]:
                full = False
                chosen.append(length)
                yield from extend(room - length, at + 1)
                chosen.pop()
        if full and not any(chosen.count(x) < counts[x] for x in lengths[: bisect_right(lengths, room)]):
            yield room, tuple(chosen)

    yield from extend(room, len(lengths))


def _dominated(waste: int, filling: tuple[int, ...], counts: dict[int, int], lengths: list[int]) -> bool:
    """Whether a longer piece could stand in for one or two of the filling's pieces."""
    spare = [x for x in {*filling, *(a + b for i, a in enumerate(filling) for b in filling[i + 1 :])}]
    for size in spare:
        low = bisect_right(lengths, size) if size in filling else bisect_left(lengths, size)
        for length in lengths[low : bisect_right(lengths, size + waste)]:
            if filling.count(length) < counts[length]:
                return True
    return False


def _completions(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated fillings around the longest remaining piece, least waste first."""
    longest = max(counts)
    rest = {k: n - (k == longest) for k, n in counts.items() if n > (k == longest)}
    lengths = sorted(rest)
    found = []
    for waste, filling in islice(_fillings(capacity - longest, rest, lengths), FILLINGS):
        if not waste:
            return [(0, (longest, *filling)), *found[:3]]
        if not found or not _dominated(waste, filling, rest, lengths):
            found.append((waste, (longest, *filling)))
    return sorted(found, key=lambda x: x[0])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Place ``counts[length]`` pieces of each length into few sequences.

    Bin completion: branch over the undominated fillings around the longest
    remaining piece, and give up a branch when the waste so far already rules
    out fewer sequences than the incumbent, which best-fit decreasing provides.
    A filling is used as often as the counts allow, so the depth of the search
    follows the number of lengths, not of pieces.
    """
    best = best_fit_plan(counts, capacity)
    fewest = sum(n for _, n in best)
    total = sum(k * n for k, n in counts.items())
    least = max(-(-total // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
    left, plan, branches, used, steps = dict(counts), [], [], 0, 0
    while fewest > least and steps < SEARCH_STEPS:
        bound = used + max(-(-total // capacity), sum(n for k, n in left.items() if 2 * k > capacity))
        if not left and used < fewest:
            best, fewest = list(plan), used
        branches.append(iter(_completions(left, capacity)) if left and bound < fewest else iter(()))
        while branches:
            if (step := next(branches[-1], None)) is not None:
                break
            branches.pop()
            if plan:  # undo the filling that led to this branch
                pattern, n = plan.pop()
                used -= n
                total += n * sum(pattern)
                for length in pattern:
                    left[length] = left.get(length, 0) + n
        if not branches:
            break
        pattern = step[1]
        n = min(left[x] // pattern.count(x) for x in set(pattern))
        plan.append((pattern, n))
        used, total, steps = used + n, total - n * sum(pattern), steps + 1
        for length in pattern:
            left[length] -= n
            if not left[length]:
                del left[length]
    return best


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (packed little-endian unsigned
    32-bit integers), and ``part`` and ``nth``, which number the pieces of one
    length within a stored part of the table. Only a document's first piece can
    be shorter than ``capacity``. A null or empty text gives one piece that
    holds the end id.
    """

    share_code(docs.sparkSession)
    encode = id_encoder(tokenizer, end_id)

    # Both steps run in one Python process: each process that has encoded keeps a vocabulary.
    def cut(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in encode(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b], part, int(seen[b - a])))
                    seen[b - a] += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
    schema = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema), "pieces")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``cut_pieces`` a ``sequence_id`` and its ``offset`` there.

    Sequences have no gaps. Other columns are kept; an empty table stays empty.
    """
    share_code(pieces.sparkSession)
    by_part = stored(pieces.where(F.col("length") < capacity).groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)

    # The pieces of one length take the places for that length in plan order.
    taken, first, places = dict.fromkeys(counts, 0), 0, []
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            places.append((length, taken[length], first, offset))
            taken[length] += n
            offset += length
        first += n
    length, start, sequence, offset = np.array(sorted(places), np.int64).reshape(-1, 4).T
    key = (length << 48) + start
    n_planned = first

    def place(batches):
        for batch in batches:
            size, before, part, nth = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "before", "part", "nth"))
            full = size == capacity
            ids, offsets = n_planned + (part << 36) + nth, np.zeros(len(size), np.int64)
            rank = (before + nth)[~full]
            at = np.searchsorted(key, (size[~full] << 48) + rank, side="right") - 1
            ids[~full] = sequence[at] + rank - start[at]
            offsets[~full] = offset[at]
            kept = [batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids), pa.array(offsets)], [*columns, "sequence_id", "offset"])

    columns = [c for c in pieces.columns if c not in ("part", "nth")]
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = by_part.select("length", "part", earlier.alias("before"))  # a row per length and part at most
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    numbered = pieces.join(before, ["length", "part"], "left").fillna(0, ["before"])
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack the whole texts of ``docs`` into sequences of at most ``capacity`` ids.

    Each document's ids end with ``end_id``. One row per piece with its ids and
    its place; ordering a ``sequence_id`` by ``offset`` gives the sequence.
    """
    return place_pieces(cut_pieces(docs, tokenizer, capacity, end_id), capacity)


def packed_document_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents and describe the ids of each piece by their CRC-32."""
    pieces = cut_pieces(read_table(spark, sf_dir, "documents"), default_tokenizer())
    placed = place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
