"""Token files and packing: exact round trips and a brute-force packing bound."""

import collections
import random

import numpy as np
import pytest

from ratewise.llm.packing import CAPACITY, best_fit_plan, pack_documents, plan_sequences
from ratewise.llm.token_files import pack, read_token_files, unpack, write_token_files
from ratewise.llm.tokens import word_tokenizer


def ids_of(path, text, end):
    return [*word_tokenizer(path).tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("text", ["", " ", "a  b", " a b ", "a   b  \n c", "x \n  y\n\n z", "it's  o'k 12 3a", "é　b\x85 c \x1c d", "<|endoftext|> a <|endoftext|>"])
def test_words_give_the_ids_of_the_whole_text(tokenizer_file, text):
    encoder = word_tokenizer(tokenizer_file)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids_of(tokenizer_file, text, 0)[:-1]


def test_packed_ranks_read_back():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], "<u4")
    for n in range(len(ranks) + 1):
        assert unpack(*pack(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_round_trip(spark, documents, odd_rows, tokenizer_file, folder):
    write_token_files(documents(odd_rows), f"{folder}/corpus", tokenizer_file)
    got = read_token_files(spark, f"{folder}/corpus").orderBy("start").collect()
    assert len(got) == len(odd_rows) and got[0].doc_id is None
    assert [r.doc_id for r in got[1:]] == [1, 2, 3, 4, 5, 5, 6, 7]
    texts, start = dict(odd_rows), 0
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == ids_of(tokenizer_file, texts[row.doc_id], 2)
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens


def test_empty_table(spark, documents, tokenizer_file, folder):
    write_token_files(documents([]), f"{folder}/corpus", tokenizer_file)
    assert read_token_files(spark, f"{folder}/corpus").count() == 0
    assert pack_documents(documents([]), tokenizer_file).count() == 0


@pytest.mark.parametrize("low, high, n", [(1, 20, 30), (1, 100, 500), (34, 50, 200), (20, 60, 1000)])
def test_plan_places_every_piece_and_beats_best_fit(low, high, n):
    draw = random.Random(n)
    counts = dict(collections.Counter(draw.randint(low, high) for _ in range(n)))
    plan = plan_sequences(counts, 100)
    placed = collections.Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 100
        for length in pattern:
            placed[length] += times
    assert placed == counts
    assert sum(t for _, t in plan) <= sum(t for _, t in best_fit_plan(counts, 100))


def test_search_finds_what_best_fit_misses():
    # Best-fit decreasing joins 5 and 4 and then has no room for the last 2.
    counts = {5: 1, 4: 2, 3: 1, 2: 2}
    assert sum(n for _, n in best_fit_plan(counts, 10)) == 3
    assert sorted(plan_sequences(counts, 10)) == [((4, 4, 2), 1), ((5, 3, 2), 1)]


def test_sequences_have_no_gaps(documents, odd_rows, tokenizer_file):
    rows = pack_documents(documents(odd_rows), tokenizer_file).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY
    whole = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 6), key=lambda r: r.piece))
    assert np.frombuffer(whole, "<u4").tolist() == ids_of(tokenizer_file, dict(odd_rows)[6], 0)
    assert all(r.length == CAPACITY for r in rows if r.doc_id == 6 and r.piece)
