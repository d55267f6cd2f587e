"""Periodic runs against a search that compares all words."""

import random

import numpy as np

from ratewise.llm.repetition import COVER, MODULUS, Agreement, collapse_runs, find_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_the_cover_has_every_difference():
    assert {int(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_agreement_of_any_two_places():
    draw = random.Random(2)
    for size, kinds in ((5, 1), (400, 1), (400, 2), (400, 30)):
        words = np.array([draw.randrange(kinds) for _ in range(size)] * 2 + [99])
        a, b = np.triu_indices(len(words), 1)
        want = np.zeros((len(words) + 1, len(words) + 1), int)
        for i in range(len(words) - 1, -1, -1):
            want[i, :-1] = np.where(words[i] == words, want[i + 1, 1:] + 1, 0)
        assert (Agreement(words)(a, b) == want[a, b]).all()


def test_all_runs_are_found():
    draw = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(0, 6)):
            kinds = draw.choice([1, 2, 3, 6])
            words = [draw.randrange(kinds) for _ in range(draw.choice([0, 1, 5, 20, 60, 300]))]
            if words and draw.random() < 0.5:
                start = draw.randrange(len(words))
                period = 1 + (len(words) - start) // draw.randint(3, 10)
                words = [word if i < start else words[start + (i - start) % period] for i, word in enumerate(words)]
            texts += [words] * draw.choice([1, 1, 2])
        got = find_runs(np.array(sum(texts, []), np.int64), np.array([len(words) for words in texts], np.int64))
        assert [tuple(run) for run in got.tolist()] == [(i, *run) for i, words in enumerate(texts) for run in runs_of(words)]


def test_odd_texts(documents, odd_rows):
    rows = odd_rows + [(8, "x " + "ha " * 100_000), (9, "so it goes " * 4 + "so it\x1cgoes"), (10, "é\xa0é " * 6)]
    got = {r.doc_id: (r.runs, r.text) for r in collapse_runs(documents(rows)).collect()}
    assert got[8] == ([(1, 100_000, 1)], "x ha")
    assert got[9] == ([(0, 13, 3)], "so it goes it\x1cgoes")
    assert got[10] == ([(0, 6, 1)], "é\xa0é")
    assert got[1] == ([], "One two three four five.")
    assert got[2] == got[3] == got[4] == ([], "")
    assert got[7] == ([], "a b c")
    # 977 words, 30 times over.
    assert [tuple(run) for run in got[5][0]] == [(0, 30_000, 977)] and len(got[5][1].split()) == 977
    assert collapse_runs(documents(rows)).count() == len(rows)


def test_empty_table(documents):
    assert collapse_runs(documents([])).count() == 0
