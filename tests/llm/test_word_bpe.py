"""Word encoding against the tokenizers library."""

import hashlib
import os
import random

import pytest

from ratewise.llm.word_bpe import decode_ids, default_vocabulary, document_bpe_digests, encode_texts


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_vocabulary())


def test_ids_and_texts_are_those_of_the_library(spark, documents, odd_rows, library):
    draw = random.Random(5)
    # Made-up mixtures of scripts, marks, separators and special tokens.
    parts = ["'s", "don't", "É", "é", " ", "\t", "\x1c", "\x00", "\xa0", "　", "İ", "Σ", "ß", "٣", "漢字", "가", "가", "<|endoftext|>", "<|", "🙂", "-", "the", "\U000323af", "Ᲊ"]
    mixed = [(100 + i, "".join(draw.choices(parts, k=draw.randint(1, 30)))) for i in range(2000)]
    long_words = [(5000 + n, "".join(draw.choices("aeinthrs", k=n))) for n in (127, 128, 129, 130, 5000)] + [(9999, "a" * 3000)]
    rows = odd_rows + mixed + long_words
    texts = dict(rows)
    got = decode_ids(encode_texts(documents(rows), default_vocabulary()), default_vocabulary()).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_unknown_ids_are_left_out(spark):
    rows = [(1, [320, None, -1, 10**9, 49407]), (2, None), (3, [])]
    got = dict(decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), default_vocabulary()).select("doc_id", "text").collect())
    assert got == {1: "a</w> <|endoftext|>", 2: "", 3: ""}


def test_empty_table(documents):
    assert decode_ids(encode_texts(documents([]), default_vocabulary()), default_vocabulary()).count() == 0


def test_other_kinds_of_vocabulary_are_refused(tokenizer_file):
    from ratewise.llm.word_bpe import WordBpe

    with pytest.raises((ValueError, KeyError, TypeError)):
        WordBpe(tokenizer_file)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_of_stored_documents(spark, data_dir, library, folder):
    root = os.path.join(data_dir, folder)
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    got = document_bpe_digests(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
