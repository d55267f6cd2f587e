"""Byte-pair encoding of whole texts with a vocabulary of lower-case words, and back.

A text is cut at white space, and each piece into words: letters, a digit or other
characters. The symbols of a word lie side by side, and next to them the ranks of
joining neighbours. After each join the smallest rank is looked for again, which
for short words is faster than any queue; many words are joined at once.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Callable
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.llm.memory import RecurringWords
from ratewise.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"

# Words with more symbols are joined with a queue, whose time does not grow with
# the square of their length. Both ways give the same ids.
SHORT_WORD = 128
# Pieces of text whose ids a worker remembers.
REMEMBERED_PIECES = 300_000
# Characters that are encoded at once.
SLICE_CHARACTERS = 2_000_000

# Words whose symbols are joined at once, all of about the same length.
BLOCK_WORDS = 8192

NEVER = 1 << 40
# Python splits at these too, but they are no white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def join_symbols(ids: np.ndarray, rank_of: Callable[[np.ndarray, np.ndarray], np.ndarray], joined: np.ndarray, free: int) -> np.ndarray:
    """Join neighbours in each row by rising rank, the leftmost first, until no pair has a rank.

    A row holds the symbols of one word, filled up with ``free``. Beside it lie
    the ranks of its neighbours. Each step looks for a row's smallest rank, takes
    out the boundary there and ranks the new symbol's two neighbours again.
    """
    ids = ids.copy()
    ranks, rows, columns = rank_of(ids[:, :-1], ids[:, 1:]), np.arange(len(ids)), np.arange(ids.shape[1])
    parts, adjacent = ids, ranks
    while adjacent.shape[1]:
        at = adjacent.argmin(axis=1)
        best = adjacent[np.arange(len(at)), at]
        going = best != NEVER
        if not going.all():
            done = ~going
            ids[rows[done], : parts.shape[1]] = parts[done]
            ids[rows[done], parts.shape[1] :] = free
            parts, adjacent, rows, at, best = parts[going], adjacent[going], rows[going], at[going], best[going]
            if not len(rows):
                return ids
        here = np.arange(len(rows))
        parts[here, at] = joined[best]
        parts = np.where(columns[: parts.shape[1] - 1] > at[:, None], parts[:, 1:], parts[:, :-1])
        adjacent = np.where(columns[: adjacent.shape[1] - 1] >= at[:, None], adjacent[:, 1:], adjacent[:, :-1])
        left, right = np.flatnonzero(at > 0), np.flatnonzero(at < adjacent.shape[1])
        adjacent[left, at[left] - 1] = rank_of(parts[left, at[left] - 1], parts[left, at[left]])
        adjacent[right, at[right]] = rank_of(parts[right, at[right]], parts[right, at[right] + 1])
    ids[rows, : parts.shape[1]] = parts
    ids[rows, parts.shape[1] :] = free
    return ids


def join_many_symbols(ids: list[int], ranks: dict[int, int], joined: list[int], size: int) -> list[int]:
    """The same as ``join_symbols`` for long words: ranks wait in a queue."""
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    queue = [(ranks[pair], at) for at, pair in enumerate(a * size + b for a, b in zip(ids, ids[1:])) if pair in ranks]
    heapq.heapify(queue)
    while queue:
        rank, at = heapq.heappop(queue)
        right = after[at]
        # An entry whose symbols have changed since has lost its rank.
        if ids[at] < 0 or right == len(ids) or ranks.get(ids[at] * size + ids[right]) != rank:
            continue
        ids[at], ids[right], after[at] = joined[rank], -1, after[right]
        if after[at] < len(ids):
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < len(ids) and (new := ranks.get(ids[left] * size + ids[after[left]])) is not None:
                heapq.heappush(queue, (new, left))
    return [x for x in ids if x >= 0]


class WordBpe:
    """Encodes and decodes with a ``tokenizers`` file whose words carry an end mark.

    ``encode`` gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``,
    ``tokens`` the text of each id. Other kinds of files are refused.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added, splitter = content["model"], content["added_tokens"], content["pre_tokenizer"]["pretokenizers"]
        steps = [x["type"] for x in [*content["normalizer"]["normalizers"], *splitter]]
        plain = not any(x[k] for x in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or model["end_of_word_suffix"] != WORD_END or not plain:
            raise ValueError(f"{path} does not describe lower-case words with end marks")
        vocabulary: dict[str, int] = model["vocab"]
        specials = {x["content"]: x["id"] for x in added}
        self.free = max(*vocabulary.values(), *specials.values()) + 1
        self.tokens: list[str | None] = [None] * self.free
        for token, i in (vocabulary | specials).items():
            self.tokens[i] = token

        # Every byte has a character of its own, alone and at the end of a word.
        self.symbol, self.last_symbol = np.full(512, self.free), np.full(512, self.free)
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.symbol[ord(token)] = i
            elif len(token) == 1 + len(WORD_END) and token.endswith(WORD_END):
                self.last_symbol[ord(token[0])] = i
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.joined = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([vocabulary[a] * (self.free + 1) + vocabulary[b] for a, b in pairs])
        self.rank_by_pair = dict(zip(keys.tolist(), range(len(keys))))
        self.pair_ranks = np.argsort(keys)
        self.pairs = keys[self.pair_ranks]

        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.ascii_words = regex.compile(splitter[0]["pattern"]["Regex"] + "| ").findall
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))))
        self.marks = list(specials)
        self.pieces = RecurringWords(self._encode_pieces, REMEMBERED_PIECES, {token: np.int32(i).tobytes() for token, i in specials.items()})

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * (self.free + 1) + b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NEVER)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word begins and the last ends."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.symbol[codes]
        symbols[ends - 1] = self.last_symbol[codes[ends - 1]]

        order = np.argsort(lengths, kind="stable")
        short = int(np.searchsorted(lengths[order], SHORT_WORD, "right"))
        found, counts = [], np.zeros(len(words), np.int64)
        for low in range(0, short, BLOCK_WORDS):
            block = order[low : min(low + BLOCK_WORDS, short)]
            columns = np.arange(lengths[block[-1]])
            inside = columns < lengths[block, None]
            places = np.where(inside, (ends - lengths)[block, None] + columns, 0)
            ids = join_symbols(np.where(inside, symbols[places], self.free), self._rank, self.joined, self.free)
            counts[block] = (ids != self.free).sum(axis=1)
            found.append(ids[ids != self.free])
        for at in order[short:]:
            ids = join_many_symbols(symbols[ends[at] - lengths[at] : ends[at]].tolist(), self.rank_by_pair, self.joined, self.free + 1)
            counts[at] = len(ids)
            found.append(np.array(ids))
        # The ids lie by word length so far.
        starts = np.concatenate([[0], np.cumsum(counts)])
        return np.concatenate(found)[_ranges((np.cumsum(counts[order]) - counts[order])[np.argsort(order)], counts)], starts

    def _split_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """All words of ``pieces``, which hold no white space, and the number of words in each."""
        # The library's own tables decide what characters beyond ASCII are.
        plain = np.fromiter((piece.isascii() and piece.isprintable() for piece in pieces), bool, len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        found = self.ascii_words(" ".join(compress(pieces, plain)).lower())
        gaps = np.fromiter((word == " " for word in found), bool, len(found))
        if plain.any():
            counts[plain] = np.bincount(np.cumsum(gaps)[~gaps], minlength=plain.sum())
        words = list(compress(found, ~gaps))
        other = self.normalize(" ".join(compress(pieces, ~plain)))
        if other:
            found = self.split(other)
            ends = np.cumsum([len(piece) + 1 for piece in other.split(" ")])
            counts[~plain] = np.bincount(np.searchsorted(ends, [start for _, (start, _) in found], "right"), minlength=len(ends))
            words += [word for word, _ in found]
        # The words of plain pieces came first.
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        places = np.empty(len(pieces), np.int64)
        places[order] = np.cumsum(counts[order]) - counts[order]
        return [words[i] for i in _ranges(places, counts).tolist()], counts

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words, counts = self._split_pieces(pieces)
        if not words:
            return [b""] * len(pieces)
        numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
        ids, starts = self._encode_words(list(numbers))
        at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        lengths = starts[at + 1] - starts[at]
        data = ids[_ranges(starts[at], lengths)].astype("<i4").tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b] for a, b in pairwise(ends.tolist())]

    def _pieces(self, text: str | None) -> list[str]:
        text = text or ""
        if any(mark in text for mark in self.marks):
            text = self.specials.sub(r" \g<0> ", text)
        return text.split() if not _SEPARATORS.search(text) else regex.findall(r"\S+", text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        split = [self._pieces(text) for text in texts]
        known = self.pieces(piece for pieces in split for piece in pieces).__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``lengths[i]`` numbers each, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """The encoder of this process; later tasks go on with what it remembers."""
    return WordBpe(path)


def _slices(texts: pa.Array):
    """Ranges of rows with few enough characters to encode at once; a longer text has its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_CHARACTERS, "right")))
        yield start, stop - start
        start = stop


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``.

    The ids are those of the whole text; strings of special tokens inside it get
    their special id. Null and empty texts have no ids. Repeated rows stay, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    share_code(docs.sparkSession)

    def encode(batches):
        encoder = word_bpe(vocabulary)
        for batch in batches:
            for start, length in _slices(batch.column(1)):
                part = batch.slice(start, length)
                packed = encoder.encode(part.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``: the tokens of its ids, a
    space between them, as the vocabulary spells them.

    Null ids and ids that the vocabulary lacks are left out; a null list gives an
    empty text. Other columns are ignored.
    """
    share_code(encoded.sparkSession)

    def decode(batches):
        tokens = pa.array(word_bpe(vocabulary).tokens, pa.string())
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                ids, parents = part.column(1).flatten(), pc.list_parent_indices(part.column(1))
                inside = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
                found = tokens.take(pc.if_else(inside, ids, None))
                known = pc.is_valid(found)
                counts = np.bincount(parents.filter(known).to_numpy(), minlength=part.num_rows)
                words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), found.filter(known))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(words, " ")], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text read back from them."""
    vocabulary = default_vocabulary()
    decoded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents"), vocabulary), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
