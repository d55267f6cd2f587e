"""Fast tokenization of whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.llm.memory import RecurringWords

VOCABULARY_FILE = "byte_bpe_50k.json"

# Words whose ids a worker process remembers.
REMEMBERED_WORDS = 250_000

# A space between two words always starts a new piece of the tokenizer's split
# pattern, so the ids of a text are the ids of its words, each with the space
# before it.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words that come back.

    ``encode(texts)`` returns the ids of each text as little-endian unsigned
    32-bit integers, equal to ``Tokenizer.encode(text,
    add_special_tokens=False).ids``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        spaced = [(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)]
        self.starts_word = np.array(spaced)
        self.words = RecurringWords(self._encode_words, REMEMBERED_WORDS)

    def _ids(self, text: str) -> np.ndarray:
        # The fast variant leaves out character offsets, which are not needed.
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many words in one text, and cut the ids at the spaces."""
        found = []
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            ids = self._ids(" " + " ".join(part))
            cuts = np.flatnonzero(self.starts_word[ids])
            if len(cuts) != len(part):  # an added token swallowed a space
                found += [self._ids(" " + w).tobytes() for w in part]
                continue
            data, ends = ids.tobytes(), [*(cuts[1:] * 4).tolist(), 4 * len(ids)]
            found += map(data.__getitem__, map(slice, (cuts * 4).tolist(), ends))
        return found

    def _split(self, texts: list[str | None]) -> tuple[list[list[str]], Callable[[str], bytes]]:
        """The words of each text, and the ids of all but the first of each."""
        split = []
        for text in texts:
            text = text or ""
            split.append(text.split(" ") if "  " not in text and text[-1:] != " " else _WORD_START.split(text))
        return split, self.words(word for words in split for word in words[1:]).__getitem__

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split, known = self._split(texts)
        return [self._ids(words[0]).tobytes() + b"".join(map(known, words[1:])) for words in split]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        split, known = self._split(texts)
        return [len(self._ids(words[0])) + sum(map(len, map(known, words[1:]))) // 4 for words in split]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; its remembered words serve all later tasks."""
    return WordTokenizer(path)


def id_encoder(tokenizer: str, end_id: int, dtype: str = "<u4"):
    """Task function from batches of ids and texts to ``doc_id`` and ``ids``: those of
    the whole text (null counts as empty), then ``end_id``, as packed integers of ``dtype``.
    """

    def encode(batches):
        encoder = word_tokenizer(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = (x + end for x in encoder.encode(part.column(1).to_pylist()))
                if dtype != "<u4":
                    ids = (np.frombuffer(x, "<u4").astype(dtype).tobytes() for x in ids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode


def with_ids(docs: DataFrame, tokenizer: str, end_id: int, dtype: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``, as by ``id_encoder``."""
    share_code(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(id_encoder(tokenizer, end_id, dtype), "doc_id long, ids binary")


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens`` in place of ``text``: the number of ids of the
    whole text (null counts as empty) and the end id after it.
    """
    share_code(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]

    def count(batches):
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                n = [n + 1 for n in encoder.count(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.array(n, pa.int64())], [*others, "n_tokens"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.mapInArrow(count, f"{schema}, n_tokens long")
