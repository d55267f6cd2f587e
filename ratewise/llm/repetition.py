"""Passages that repeat the same few words over and over, in whole texts.

A run is a stretch of words in which each word equals the one ``period`` words
before it, for at least four periods. For each period, only places on a grid are
looked at: every run crosses one. From there the run reaches as far as the words
from the place on equal those from one period later on, both ways.

How far two places agree is told without reading on: places whose number leaves
certain remainders (a difference cover) are sorted by the words that follow them.
For any two places, a few words farther on both are such places, and the smallest
agreement between neighbours in the sorted list is theirs.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.common import share_code

MIN_WORDS = 6
MIN_PERIODS = 4

# Remainders modulo 31 of which any two numbers' difference is the difference of two.
MODULUS = 31
COVER = np.array([0, 1, 3, 8, 12, 18])

# Characters of text, and places on the grids, that are handled at once.
SLICE_CHARACTERS = 1_000_000
GRID_PLACES = 1 << 20


class Agreement:
    """How many words from two places on agree, for any two places in ``words``.

    The last word must differ from all others.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        # Steps from a place with remainder r to one where another, d places on, is sampled too.
        self.steps = np.empty((MODULUS, MODULUS), np.int64)
        for difference in range(MODULUS):
            both = COVER[np.isin((COVER + difference) % MODULUS, COVER)]
            self.steps[:, difference] = ((both[:, None] - np.arange(MODULUS)) % MODULUS).min(axis=0)
        self.sorted = False

    def _sort(self) -> None:
        """Sort the sampled places, and note how far neighbours in that order agree."""
        words, n = self.words, len(self.words)
        self.sorted = True
        places = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        self.number = np.full(n + 1, -1)
        self.number[places] = np.arange(len(places))

        def classes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return np.unique(first * (int(second.max()) + 2) + second + 1, return_inverse=True)[1]

        # By their first 31 words, then by twice as many each time.
        rank = words[places]
        for k in range(1, MODULUS):
            at = places + k
            rank = classes(rank, np.where(at < n, words[np.minimum(at, n - 1)], -1))
            if rank.max() + 1 == len(places):
                break
        levels, reach = [(MODULUS, rank)], MODULUS
        while rank.max() + 1 < len(places):
            at = self.number[np.minimum(places + reach, n)]
            rank = classes(rank, np.where(at >= 0, rank[at], -1))
            reach *= 2
            levels.append((reach, rank))
        order = np.argsort(rank)

        # Neighbours agree at least as far as their ranks are equal at some reach.
        one, two, agree = places[order[:-1]], places[order[1:]], np.zeros(max(len(order) - 1, 0), np.int64)
        for reach, rank in reversed(levels):
            x, y = self.number[np.minimum(one + agree, n)], self.number[np.minimum(two + agree, n)]
            agree += reach * ((x >= 0) & (y >= 0) & (rank[x] == rank[y]))
        agree += self._compare(one + agree, two + agree, np.full(len(agree), MODULUS))

        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))
        self.least = [agree]
        while 2 ** len(self.least) <= len(agree):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreeing words from ``a`` and ``b`` on, read one by one up to ``most``."""
        agree, going, last = np.zeros(len(a), np.int64), np.arange(len(a)), len(self.words) - 1
        for k in range(int(most.max(initial=0))):
            x, y = a[going] + k, b[going] + k
            going = going[(k < most[going]) & (np.maximum(x, y) <= last) & (self.words[np.minimum(x, last)] == self.words[np.minimum(y, last)])]
            if not len(going):
                break
            agree[going] += 1
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of agreeing words from the places ``a`` and later places ``b`` on."""
        steps = self.steps[a % MODULUS, (b - a) % MODULUS]
        agree = self._compare(a, b, steps)
        on = np.flatnonzero((agree == steps) & (b + steps < len(self.words)))
        if len(on):
            if not self.sorted:
                self._sort()
            x, y = (self.position[self.number[z[on] + steps[on]]] for z in (a, b))
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp((high - low).astype(float))[1] - 1
            for k in np.unique(level):
                at = level == k
                agree[on[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        return agree


def _places(lengths: np.ndarray, starts: np.ndarray):
    """Yield places and periods: for each text and period, a grid that every run crosses."""
    longest = lengths // MIN_PERIODS
    ends = np.cumsum(longest)
    text = np.repeat(np.arange(len(lengths)), longest)
    period = np.arange(len(text)) - (ends - longest)[text] + 1
    # So many words of a run equal the word one period later.
    edge = np.maximum(MIN_WORDS, MIN_PERIODS * period) - period
    counts = -(-(lengths[text] - period) // edge)
    total = np.cumsum(counts)
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + GRID_PLACES, "right")))
        n = counts[low:high]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        periods = np.repeat(period[low:high], n)
        yield np.repeat(starts[text[low:high]], n) + step * np.repeat(edge[low:high], n), periods
        low = high


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in texts of ``lengths`` words, given as numbers one after the other.

    Returns rows of text, start, length and smallest period, by text, start and period.
    """
    # A number of its own after each text keeps runs inside it.
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths - 1
    marked = np.empty(ends[-1] if len(ends) else 0, np.int64)
    inside = np.ones(len(marked), bool)
    inside[ends - 1] = False
    marked[inside] = words
    marked[~inside] = words.max(initial=-1) + 1 + np.arange(len(ends))
    # Backwards, texts begin with their mark, so one more is needed at the very end.
    forward, backward, last = Agreement(marked), Agreement(np.append(marked[::-1], marked.max(initial=0) + 1)), len(marked) - 1
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _places(lengths, starts):
        equal = marked[at] == marked[at + period]
        at, period = at[equal], period[equal]
        before = backward(last - at - period, last - at) - 1
        enough = np.maximum(MIN_WORDS, MIN_PERIODS * period) - period
        length = before + forward(at, at + period)
        keep = length >= enough
        found.append(np.stack([(at - before)[keep], (length + period)[keep], period[keep]], axis=1))
    runs = np.concatenate(found)
    # A run of period 2 is one of period 4 too: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])[: len(runs)]]
    text = np.searchsorted(ends, runs[:, 0], "right")
    runs = np.column_stack([text, runs[:, 0] - starts[text], runs[:, 1], runs[:, 2]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(texts: list[bytes | None]) -> tuple[np.ndarray, list[bytes]]:
    """Runs of all texts, and the texts with one period of each."""
    split = [(text or b"").split() for text in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = np.fromiter((numbers[word] for words in split for word in words), np.int64, lengths.sum())
    runs = find_runs(words, lengths)
    starts = np.cumsum(lengths) - lengths
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, starts[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept = np.cumsum(change)[:-1] == 0
    for i in np.unique(runs[:, 0]):
        split[i] = [split[i][k] for k in np.flatnonzero(kept[starts[i] : starts[i] + lengths[i]])]
    return runs, [b" ".join(words) for words in split]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs in each row of ``docs``, and its text with one period of each left.

    Words are what lies between ASCII white space. A run is a stretch of at least
    6 words and four times its smallest period that cannot be made longer. Returns
    ``doc_id``, ``runs`` (array of start, length and period in words, by start and
    period) and ``text``, in which each run ends after its first period and single
    spaces part the words.

    Null and empty texts have no runs and become empty. Repeated rows stay, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    share_code(docs.sparkSession)

    def collapse(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARACTERS, "right")))
                part = batch.slice(start, stop - start)
                runs, texts = _collapse(part.column(1).to_pylist())
                offsets = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
                yield pa.RecordBatch.from_arrays([part.column(0), listed, pa.array(texts, pa.binary()).cast(pa.string(), safe=False)], ["doc_id", "runs", "text"])
                start = stop

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all its runs and of what is left."""
    runs = F.col("runs")
    # The greatest by length, then the smallest by start and period.
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
