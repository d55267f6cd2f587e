"""Near and exact duplicates against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import embeddings, simhash
from ratewise.operators.components import connected_components
from ratewise.llm.exact_dedup import deduplicate
from ratewise.llm.line_dedup import remove_repeated_passages


def groups(near):
    """Smallest index reachable from each index through a boolean matrix."""
    label = np.arange(len(near))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label
        label = lower


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(50)}


@pytest.mark.parametrize("block_rows", [20_000, 37])
def test_near_fingerprints_are_linked(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(0)
    values = {int(base) ^ sum(1 << int(k) for k in draw.choice(64, draw.integers(0, 7), replace=False)) for base in draw.integers(0, 2**63, 20) for _ in range(40)}
    values = np.array(sorted(values), np.uint64)
    expected = groups(np.bitwise_count(values[:, None] ^ values) <= 4)
    found = connected_components(simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")))
    component = {r.node: r.component for r in found.collect()}
    pairs = {(int(g), component.get(v, v)) for g, v in zip(expected, values.view(np.int64).tolist())}
    assert len(pairs) == len({g for g, _ in pairs}) == len({c for _, c in pairs})


def test_near_duplicate_documents_with_odd_rows(documents, odd_rows):
    rows = simhash.near_duplicates(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[2] == component[3] == component[4] == 2 and component[5] == component[6] == 5
    assert {r.fingerprint for r in rows if r.doc_id in (2, 3, 4)} == {0}
    kept = simhash.drop_near_duplicates(documents(odd_rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 5, 7] and "digest" in kept.columns
    assert simhash.near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_over_several_batches(spark, documents, odd_rows, folder, weak):
    rows = [*odd_rows, *((10 + i, f"text {i % 7}" + " " * (i % 3)) for i in range(60))]
    documents(rows).repartition(3).write.parquet(f"{folder}/docs")
    # A digest of one hexadecimal digit makes different texts collide.
    digest = {"digest": lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)} if weak else {}
    got = deduplicate(spark, f"{folder}/docs", f"{folder}/state", files_per_batch=1, **digest).collect()
    assert len(got) == len(rows)
    same = {}
    for i, text in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    of = {i: ids for ids in same.values() for i in ids}
    for r in got:
        assert (r.keep_id, r.group_size) == (min(of[r.doc_id], key=lambda i: (i is None, i)), len(of[r.doc_id]))
    assert sum(r.kept for r in got) == len(same)


@pytest.mark.parametrize("tile_rows", [4096, 60])
def test_similar_vectors(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 24))
    vectors = np.concatenate([c + draw.normal(size=(25, 24)) * draw.uniform(0.05, 0.35) for c in centres]).astype(np.float32)
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.similar_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    component = groups(near)
    expected = {i: (int(near[i].sum()) - 1, int(c), i == c) for i, c in enumerate(component)}
    assert got == expected | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert 1 < len(set(component.tolist())) < len(rows)


def test_repeated_passages_are_cut_once(documents, odd_rows):
    passage = " ".join(f"passage{i}" for i in range(60))
    lines = "\n".join(f"shared line {i}" for i in range(40))
    rows = [*odd_rows, (20, f"First.\n{passage}\nEnd."), (21, f"Other.\n{passage}"), (22, lines), (23, f"Own start.\n{lines}\nOwn end."), (24, "First.\nalone")]
    got = {r.doc_id: r for r in remove_repeated_passages(documents(rows)).collect()}
    texts = dict(rows)
    assert got[21].text == "Other." and got[21].removed_lines == 1
    assert got[23].removed_lines == 40 and got[23].text == "Own start.\nOwn end."
    assert all(got[i].text == texts[i] for i in (1, 2, 3, 4, 5, 7, 20, 22, 24, None))
    assert remove_repeated_passages(documents([])).count() == 0


def test_passages_of_few_short_lines_are_cut_in_any_surroundings(documents):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows, expected = [], {}
    for k in range(2, 7):
        for t in range(8):
            sizes = [*[-(-48 // (k - 1))] * (k - 1), 3]  # 51 words or a few more, the last line short
            passage = [line(f"p{k}t{t}l{j}w", n) for j, n in enumerate(sizes)]
            for copy in range(2):
                i = 1000 * copy + 10 * k + t
                before, after = ([line(f"{side}{i}n{j}w", 4 + j) for j in range(1 + (t + copy) % 3)] for side in "ab")
                rows.append((i, "\n".join([*before, *passage, *after])))
                expected[i] = "\n".join([*before, *(passage if not copy else []), *after])
    got = {r.doc_id: r.text for r in remove_repeated_passages(documents(rows)).collect()}
    assert got == expected


def test_lines_that_repeat_apart_stay(documents):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, f"{a}\nx\n{b}"), (2, f"{b}\n{a}"), (3, f"{a}\n{b}"), (4, f"{c}\n{c}\n{c}"), (5, f"{c}\n\n{c}"), (6, f"y\n{c}\n{c}\nz")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(documents(rows)).collect()}
    assert got == dict(rows) | {6: "y\nz"}


def test_spaces_do_not_make_words(documents):
    rows = [(i, f"own text {i}\nTotal{' ' * 60}12\nmore of {i}") for i in range(3)]
    once = remove_repeated_passages(documents(rows))
    assert [r.text for r in once.orderBy("doc_id").collect()] == [text for _, text in rows]
    # Its own result is valid input.
    assert remove_repeated_passages(once).columns == once.columns
