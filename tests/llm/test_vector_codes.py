"""Compression of vectors, compared with a plain version in Python's whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from cepdim.llm.jobs import compress_embeddings
from cepdim.llm.vector_codes import NearestEntry

SCHEMA = "vec_id long, embedding array<float>, label int, error long, label_key string"


def compressed(rows, parts=8, entries=16, rounds=6):
    """(vec_id, label, code, error) of each usable row, and the digest of the codebooks."""
    kept = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in kept]
    whole.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(whole[0][1]) // parts if whole else 0
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in whole]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for c in cut:
                held.setdefault(nearest(p, c[p])[1], []).append(c[p])
            for k, members in held.items():
                books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    out = []
    for (i, _, label), c in zip(whole, cut):
        found = [nearest(p, c[p]) for p in range(parts)]
        out.append((i, label, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return out, hashlib.sha256(numbers.encode()).hexdigest()


def vectors(count, width, seed=1):
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        v = [float(np.float32(pick.gauss(0.2, 0.3))) for _ in range(width)]
        rows.append((i, v, None if i % 3 == 0 else i % 5))
    return rows


@pytest.mark.parametrize("rows", [
    vectors(400, 16),
    vectors(5, 8),
    # Repeated rows and ids, ties, no id, equal components, and vectors that cannot be used.
    vectors(60, 16)[30:] * 2 + [(None, [0.5] * 16, 1), (3, [0.0] * 16, None), (3, [-0.0] * 16, 7), (4, None, 1),
     (5, [float("nan")] + [0.0] * 15, 1), (6, [float("-inf")] + [0.0] * 15, 1), (7, [None] + [0.0] * 15, 1)],
    [],
], ids=["many", "few", "odd", "none"])
def test_codes_equal_those_of_the_plain_version(spark, scratch, rows):
    table = [(i, v, label, 1, "x") for i, v, label in rows]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    got = compress_embeddings(spark, scratch).collect()
    expected, digest = compressed(rows)
    sums = {}
    for _, label, _, error in expected:
        sums[label] = sums.get(label, 0) + error
    order = lambda r: (r[0] is None, *map(str, r))
    assert sorted([(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in got], key=order) == sorted(
        [(i, code, error, sums[label]) for i, label, code, error in expected], key=order)
    assert {r["codebooks_sha256"] for r in got} <= {digest}


def test_vectors_of_other_lengths_and_sizes(spark, scratch):
    rows = [(1, [], 1), (2, [1e30, -1e30, 1.0], 1), (3, [0.5] * 9, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    got = {r["vec_id"]: r for r in compress_embeddings(spark, scratch).collect()}
    assert sorted(got) == [1, 2, 3] and all(len(r["code"]) == 16 and r["error"] == 0 for r in got.values())


def test_only_entries_that_can_be_nearest_are_measured():
    pick = np.random.default_rng(3)
    book = pick.integers(-2000, 2000, (16, 2))
    points = pick.integers(-3000, 3000, (5000, 2))
    finder = NearestEntry(book)
    nearest, distance = finder(points)
    every = ((points[:, None] - book) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert len(finder.candidates) < 100 and np.mean([c.sum() for c in finder.candidates.values()]) < 12
