"""What the jobs return for the stored tables, against plain readings of them."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from ratewise.llm import embeddings, exact_dedup, line_dedup, packing, secrets, simhash, token_files, toxicity
from ratewise.llm.tokens import default_tokenizer


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4") for i, text in texts.items()}


def reachable(near):
    """The smallest member of each one's group, from a table of direct links."""
    label = np.arange(len(near))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label
        label = lower


def test_token_files(spark, root, ids):
    start, rows = 0, token_files.corpus_token_digests(spark, root).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(ids)
    for r in rows:
        own = np.append(ids[r.doc_id], np.uint32(2)).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_fingerprints(spark, root, texts):
    prints, order = {}, sorted(texts)
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(len(words) - 3, min(len(words), 1)))]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    values = np.array([prints[i] for i in order], np.uint64)
    component = reachable(np.bitwise_count(values[:, None] ^ values) <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_documents(spark, root).collect()}
    assert got == {i: (f"{prints[i]:016x}", order[component[k]]) for k, i in enumerate(order)}


def test_packed_sequences(spark, root, ids):
    rows = packing.packed_document_digests(spark, root).collect()
    full, pieces = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        full.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in full.values():
        places.sort()
        assert [offset for offset, _ in places] == np.cumsum([0, *(length for _, length in places)])[:-1].tolist()
        assert sum(length for _, length in places) <= 2048
    assert set(pieces) == set(ids)
    for i, own in pieces.items():
        whole, start = np.append(ids[i], np.uint32(0)).astype("<u4"), 0
        assert len(own) == -(-len(whole) // 2048)
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, start, zlib.crc32(whole[start : start + r.length].tobytes()))
            start += r.length
        assert start == len(whole)


def test_near_embeddings(spark, root):
    rows = sorted((r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect())
    usable = np.array([v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows])
    matrix = np.array([v if ok else [0.0] * 64 for (_, v), ok in zip(rows, usable)])
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    component = reachable(near)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_embeddings(spark, root).collect()}
    assert got == {i: (int(near[k].sum()) - 1, rows[component[k]][0], component[k] == k) for k, (i, _) in enumerate(rows)}


def test_secrets(spark, root, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in secrets.document_secrets(spark, root).collect():
        text = texts[r.doc_id]
        spans = [("assign", m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(kind == k for k, _ in spans) for kind in ("assign", "access", "hex"))
        spans.sort(key=lambda s: (s[1][0], ("assign", "access", "hex").index(s[0])))
        listed = [f"{kind}:{start}:{end}" for kind, (start, end) in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_exact_copies(spark, root, texts):
    groups = {}
    for i in sorted(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", texts[i]), []).append(i)
    want = {i: (own[0], len(own), i == own[0], hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own}
    assert {r.doc_id: tuple(r)[1:5] for r in exact_dedup.exact_duplicate_documents(spark, root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want


def test_no_repeated_passage_is_left(spark, root, texts):
    """No run of whole lines with 50 words or more stands in two documents afterwards,
    but for lines that a cut has brought together."""
    rows = line_dedup.documents_without_repeated_passages(spark, root).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    seen = {}
    for r in rows:
        if (r.text or "") == texts[r.doc_id]:
            lines = (r.text or "").split("\n")
            for start in range(len(lines)):
                words, end = 0, start
                while words < 50 and end < len(lines):
                    words, end = words + len(lines[end].split()), end + 1
                if words >= 50 and lines[start].strip():
                    assert seen.setdefault("\n".join(lines[start:end]), r.doc_id) == r.doc_id


def test_rejected_documents_are_the_toxic_ones(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scores = {r.doc_id: (r.score, r.predicted) for r in toxicity.document_toxicity(spark, root).collect()}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores.values())
    kept = toxicity.drop_toxic(docs, labels.where(~toxicity.held_out(labels["doc_id"])))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, (_, predicted) in scores.items() if not predicted}


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.run(spark, root)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert left < {r.doc_id for r in docs.select("doc_id").collect()} and len(left) > docs.count() / 4
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
