"""The shape of the sharding tree, and forward-backward against all label sequences."""

import itertools

import numpy as np
import pytest

from cepdim.llm import sharding
from cepdim.llm.language_id import _Chains, fit_languages, label_languages
from cepdim.session import materialize


def test_leaves_are_boxes_along_the_widest_dimension(spark):
    # The first dimension is wide, the second narrow but for one far row.
    rows = [(i, 1.5**i, 5 + i % 2, 1) for i in range(64)] + [(64, 1.5**64, 10**9, 1)]
    table = materialize(spark.createDataFrame(rows, "id long, wide double, narrow long, weight long"), "places")
    found = sharding.split_into_leaves(table, ["narrow", "wide"], "weight", len(rows) / 8).orderBy("id").collect()
    leaves = [r["leaf"] for r in found]
    assert leaves == sorted(leaves) and set(leaves) == set(range(8))
    assert all(leaves.count(leaf) in (8, 9) for leaf in range(8))


@pytest.mark.parametrize("broadcast_leaves", [0, 1 << 17])
def test_rows_that_agree_split_into_more_leaves_than_steps(spark, monkeypatch, broadcast_leaves):
    monkeypatch.setattr(sharding, "STEPS", 8)
    monkeypatch.setattr(sharding, "BROADCAST_LEAVES", broadcast_leaves)
    table = materialize(spark.range(6400).selectExpr("id", "'same' as source", "1L as weight"), "equal-rows")
    sizes = [r["count"] for r in sharding.split_into_leaves(table, ["source"], "weight", 200).groupBy("leaf").count().collect()]
    assert len(sizes) == 32 and sum(sizes) == 6400 and max(sizes) < 400


def test_columns_named_like_those_of_the_tree(spark):
    table = materialize(spark.range(40).selectExpr("id as leaf", "id as _at", "-id as _cut", "1L as weight"), "named-rows")
    found = sharding.split_into_leaves(table, ["leaf"], "weight", 10)
    assert found.columns == ["_at", "_cut", "weight", "leaf"]
    assert sorted(r["count"] for r in found.groupBy("leaf").count().collect()) == [10] * 4
    assert all(r["_cut"] == -r["_at"] for r in found.collect())


def test_marginals_equal_those_over_all_label_sequences():
    random = np.random.default_rng(3)
    lengths, k = [1, 4, 3], 3
    evidence, moves = random.normal(size=(sum(lengths), k)), random.normal(size=(k, k))
    marginals, expected = _Chains(np.array(lengths)).marginals(evidence, moves, True)
    first, all_moves = 0, np.zeros((k, k))
    for length in lengths:
        words, total = np.zeros((length, k)), 0.0
        pairs = np.zeros((k, k))
        for labels in itertools.product(range(k), repeat=length):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(sum(evidence[first + i, x] for i, x in enumerate(labels)) + sum(moves[s] for s in steps))
            total += weight
            words[range(length), labels] += weight
            for step in steps:
                pairs[step] += weight
        assert np.allclose(marginals[first : first + length], words / total)
        all_moves += pairs / total
        first += length
    assert np.allclose(expected, all_moves)


def test_languages_are_learnt_from_passages_of_long_texts(spark):
    # Made-up words of two made-up languages, and one text far beyond what the fit reads.
    texts = {"aa": "kala mika tula nika ", "bb": "strond grelf drunsk plorf "}
    rows = [(i, texts[lang] * (5 + 5000 * (i == 0)), lang) for i, lang in enumerate(["aa", "bb"] * 10)] + [(99, None, "cc"), (98, "", "dd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, longest=200)
    assert model.languages == ["aa", "bb"]
    found = {r["doc_id"]: r["lang_pred"] for r in label_languages(docs, model).collect()}
    assert all(found[i] == lang for i, text, lang in rows if text) and found[99] == found[98] == "und"
    assert fit_languages(docs.where("lang = 'cc'")) is None
