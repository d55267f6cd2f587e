"""What a worker process remembers of the words that it has encoded."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class RecurringWords:
    """The encoded form of words, kept only for words that come back.

    ``encode_all`` takes a list of words and returns their encoded forms. Most
    distinct words of a corpus occur once or twice, so a word is remembered from
    its second call on; a fixed table of marks tells which were there before. At
    most ``limit`` words stay, then all are forgotten. Forgetting costs time
    only: the word is encoded again.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[bytes]], limit: int, fixed: dict[str, bytes] | None = None):
        self.encode_all, self.limit, self.fixed = encode_all, limit, fixed or {}
        self.words = dict(self.fixed)
        self.met = bytearray(1 << 23)
        self.passing: list[str] = []

    def __call__(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encoded forms that hold all of ``words`` until the next call."""
        for word in self.passing:
            del self.words[word]
        if len(self.words) > self.limit:
            self.words = dict(self.fixed)
        new = list(set(words).difference(self.words))
        self.words.update(zip(new, self.encode_all(new)))
        self.passing = []
        met, last = self.met, len(self.met) - 1
        for word in new:
            mark = hash(word) & last
            if not met[mark]:
                met[mark] = 1
                self.passing.append(word)
        return self.words
