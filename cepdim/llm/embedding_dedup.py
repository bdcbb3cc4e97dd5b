"""Near-duplicate embeddings by learned binary codes and multi-index Hamming tables.

1. Iterative quantisation learns rotations under which the signs of a vector's components
   are balanced bits that lose little of the angles.  Each rotation starts from
   another random one and gives another code.
2. The codes are cut into substrings, and every substring has a table.  Vectors at a
   small angle differ in few bits, so they share a bucket of some table.
3. The vectors of a bucket are compared by cosine on their original components, in double
   precision.  A bucket with many vectors is cut into blocks, and every pair of
   blocks is a piece of work of its own.
4. Links are counted where they are found, in the first table that two vectors share,
   and only a spanning forest of each block leaves the task: never the pairs themselves.

Equal vectors are compared once and counted with their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.blocks import BLOCK, pairs_of_parts, roots, whole_blocks
from cepdim.llm.components import connected_components
from cepdim.llm.sampling import bounded_sample
from cepdim.session import materialize


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    tables: int = 32,
    substring_bits: int = 16,
    fit_sample: int = 10_000,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept): groups of vectors linked by a cosine of ``min_cosine``.

    ``embeddings`` needs a unique ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks that vector.
    A vector that is null, empty or zero, or holds a null, NaN or infinity, is linked with
    nothing and kept, and so is a row without ``vec_id``; a shorter vector counts as filled up
    with zeros.  An empty table
    gives an empty result.

    The rotations are learnt on about ``fit_sample`` vectors; all are searched.  With 32 tables of
    16 bits, 1 pair in 600 at a cosine of exactly 0.95 shares no bucket, and 1 in a million
    at 0.98.  For billions of vectors take more bits (the logarithm of their
    number) and more tables, so that buckets stay small.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("vec_id").isNotNull()
        & (F.size(vector) > 0)
        & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    rows = embeddings.select(
        "vec_id",
        F.when(usable, F.col("embedding")).alias("vector"),
        F.when(usable, F.xxhash64("embedding")).alias("key"),
        F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("key2"),
    )
    distinct = materialize(
        rows.where("vector is not null")
        .groupBy("key", "key2")
        .agg(F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("copies"))
        .select("key", "key2", F.col("first.vec_id").alias("node"), "copies", "first.vector"),
        "distinct-vectors",
    )
    found = materialize(_search(distinct, min_cosine, tables, substring_bits, fit_sample), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = (
        distinct.select("key", "key2", "node", "copies")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "key",
            "key2",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", "key", "key2")
        .join(groups, ["key", "key2"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _search(distinct: DataFrame, min_cosine: float, tables: int, bits: int, fit_sample: int) -> DataFrame:
    """(node, links, root): links counted and joined up by every block."""
    sample = [r["vector"] for r in bounded_sample(distinct, "node", fit_sample).select("vector").collect()]
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    bits = min(bits, width)
    rotations = learn_rotations(_filled(sample, width), -(-tables // (width // bits)))
    coded = materialize(
        distinct.select("node", "copies", "vector").mapInArrow(
            lambda batches: _encode(batches, rotations, bits, tables),
            "node long, copies long, vector binary, keys array<int>",
        ),
        "codes",
    )
    members = coded.select("*", F.posexplode("keys").alias("slot", "key")).withColumn(
        "bucket", F.col("slot").cast("long") * 2**32 + F.col("key")
    )
    shared = members.groupBy("bucket").count().where("count > 1")
    return (
        pairs_of_parts(members, shared, "node")
        .select(*BLOCK, "slot", "part", "node", "copies", "vector", "keys")
        .repartition(*BLOCK)
        .sortWithinPartitions(*BLOCK)
        .mapInArrow(lambda batches: _compare(batches, min_cosine), "node long, links long, root long")
    )


def _filled(vectors: list, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros to the same length."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    # Scaled first, so that squares of very large or small components stay in range.
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def learn_rotations(vectors: np.ndarray, count: int, steps: int = 30) -> list[np.ndarray]:
    """Orthogonal matrices under which the signs of ``vectors`` are close to the vectors (ITQ)."""
    width = vectors.shape[1]
    axes = np.linalg.eigh(vectors.T @ vectors)[1]
    projected = vectors @ axes
    random = np.random.default_rng(11)
    rotations = []
    for _ in range(count):
        rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(steps):
            codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ codes)
            rotation = left @ right
        rotations.append(axes @ rotation)
    return rotations


def _encode(
    batches: Iterable[pa.RecordBatch], rotations: list[np.ndarray], bits: int, tables: int
) -> Iterator[pa.RecordBatch]:
    width = len(rotations[0])
    each = width // bits
    weights = 1 << np.arange(bits)
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _filled(batch.column(2).to_pylist(), width)
        keys = [
            ((vectors @ r >= 0)[:, : each * bits].reshape(-1, each, bits) * weights).sum(axis=2)
            for r in rotations
        ]
        keys = np.concatenate(keys, axis=1)[:, :tables].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array([v.tobytes() for v in vectors], pa.binary()),
                pa.array(list(keys), pa.list_(pa.int32())),
            ],
            names=["node", "copies", "vector", "keys"],
        )


def _compare(batches: Iterable[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_blocks(batches):
        _, low, high, slot, part, node, copies = (rows.column(i).to_numpy() for i in range(7))
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(node), -1)
        keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        pairs = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
            if end - start > 1:
                block = vectors[start:end]
                pairs.append(np.argwhere(np.triu(block @ block.T >= min_cosine, 1)) + start)
        if not sum(map(len, pairs)):
            continue
        a, b = np.concatenate(pairs).T
        # Two different parts of a bucket meet only to compare one with the other.
        once = (low[a] == high[a]) | (part[a] != part[b])
        a, b = a[once], b[once]
        first = (keys[a] == keys[b]).argmax(axis=1) == slot[a]
        links = np.zeros(len(node), np.int64)
        np.add.at(links, a[first], copies[b[first]])
        np.add.at(links, b[first], copies[a[first]])
        some = np.unique(np.r_[a, b])
        columns = [pa.array(x[some]) for x in (node, links, roots(node, a, b))]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "links", "root"])
