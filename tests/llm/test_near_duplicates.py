"""Near duplicates of texts and vectors against comparisons of all pairs."""

import itertools
import random

import numpy as np

from cepdim.llm.components import connected_components
from cepdim.llm.embedding_dedup import near_duplicate_vectors
from cepdim.llm.minhash_dedup import near_duplicates, similar_pairs
from tests.llm.rows import ODD_TEXTS, documents, passage, smallest_reachable


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _changed(text, seed, count):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), count):
        words[i] = f"new{seed}"
    return " ".join(words)


def test_components_of_a_random_graph_with_a_long_chain(spark):
    pick = random.Random(1)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(120)] + [(i, i + 1) for i in range(300, 360)]
    expected = smallest_reachable({x for a, b in links if a != b for x in (a, b)}, links) if links else {}
    edges = spark.createDataFrame([*links, *links[:5], (7, None)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == expected
    assert connected_components(edges.limit(0)).count() == 0


def test_documents_are_grouped_as_by_comparing_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for group in range(12):
        first = passage(group, 120)
        texts += [first, first.upper(), *(_changed(first, 100 * group + i, i) for i in range(1, 7))]
    texts += ["one two", "One  two", "one two three"]
    sets = {i: _shingles(text, 4) for i, text in enumerate(texts, 1)}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(sets, links)
    found = near_duplicates(documents(spark, texts), width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_a_large_group_of_near_copies_is_one_component(spark):
    first = passage(5, 200)
    texts = [_changed(first, i, 2) for i in range(1200)]
    found = near_duplicates(documents(spark, texts)).groupBy("component_id").count().collect()
    assert [tuple(r) for r in found] == [(1, 1200)]


def test_repeated_rows_and_rows_without_an_id(spark):
    text = passage(6, 30)
    docs = spark.createDataFrame([(3, text), (3, text), (4, text), (None, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_duplicates(docs).collect())
    assert found == [(0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similar_pairs_counts_shared_hashes():
    pick = np.random.default_rng(2)
    sets = [np.unique(pick.integers(0, 30, 25)).astype(np.uint64) for _ in range(40)]
    expected = {
        (i, j)
        for i, j in itertools.combinations(range(40), 2)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 60 * len(np.union1d(sets[i], sets[j]))
    }
    assert set(zip(*map(np.ndarray.tolist, similar_pairs(sets, 60, cells=200)))) == expected != set()


def test_vectors_are_linked_as_by_comparing_all_pairs(spark):
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((60, 64))
    vectors = np.concatenate([c + 0.12 * pick.standard_normal((10, 64)) for c in centres]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:5], 3 * vectors[:2]])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, key int, node string")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    expected = smallest_reachable([i for i, _ in rows], list(zip(a.tolist(), b.tolist())))
    assert {i: r["component_id"] for i, r in found.items()} == expected
    links = np.bincount(np.r_[a, b], minlength=len(vectors))
    counted = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (counted <= links).all() and counted.sum() >= 0.99 * links.sum() > 0
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.where("vec_id >= 1000")).count() == len(odd)
