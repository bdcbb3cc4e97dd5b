"""Near-duplicate documents by one-permutation MinHash with star-shaped candidate edges.

1. A document's set holds the hashes of its distinct word shingles.  One hash
   function serves as the only permutation: its range is cut into bins and the
   smallest hash of each bin is one value of the signature.  An empty bin copies a
   non-empty one, searched in an order of its own (optimal densification), so two
   short sets agree in a bin as often as long ones of the same similarity.
2. Documents with equal sets are represented by the one with the smallest id.
3. Signatures are cut into bands.  Representatives that agree in a band share a
   bucket, and each is compared only with the smallest and the largest id of
   the bucket: at most two pairs per member instead of all pairs.
   Pairs whose set sizes already rule out the similarity are left out.
4. Where a bucket then still holds more than one component, all its members are
   compared, in blocks, so that no link is lost.  Only a spanning forest of the links
   leaves a block, never the pairs.
5. Every link is confirmed on the full sets of the two whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.blocks import BLOCK, pairs_of_parts, roots, whole_blocks
from cepdim.llm.components import connected_components
from cepdim.llm.words import jaccard_at_least, mix, shingle_set, text_blocks
from cepdim.session import materialize

# At a similarity of 0.8, one pair in 20,000 shares no band of these.
BANDS = 25
ROWS_PER_BAND = 5


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of near-duplicate documents.

    ``docs`` needs unique ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when ``percent`` of the shingles of either lie in both,
    and ``component_id`` is the smallest id reachable by links.  ``kept`` marks that
    document.  Letters A-Z count as lower case.  A text with fewer words than
    ``width`` is one shingle; a null, empty or blank text has none and is linked
    with nothing, so it is kept, and so is a row without ``doc_id``.  Repeated rows are
    one document and share its result.  An empty table gives an empty result.
    """
    sketches = materialize(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _sketch(batches, width),
            "doc_id long, n_shingles long, set_key binary, bands array<long>",
        ),
        "sketches",
    )
    distinct = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("set_key", "first.*"),
        "distinct-sets",
    )
    links = _links(docs, distinct, width, percent)
    components = connected_components(links)
    first = distinct.select("set_key", F.col("doc_id").alias("node"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(first, "set_key", "left")
        .join(components, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _links(docs: DataFrame, distinct: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed pairs (a, b) that connect every group of linked representatives."""
    members = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    ends = (
        members.groupBy("band")
        .agg(
            F.min(F.struct("doc_id", "n_shingles")).alias("low"),
            F.max(F.struct("doc_id", "n_shingles")).alias("high"),
        )
        .where("low.doc_id < high.doc_id")
    )
    stars = (
        members.join(ends, "band")
        .select("doc_id", "n_shingles", F.explode(F.array("low", "high")).alias("end"))
        .where("doc_id <> end.doc_id")
        .where(100 * F.least("n_shingles", "end.n_shingles") >= percent * F.greatest("n_shingles", "end.n_shingles"))
        .select(
            F.greatest("doc_id", "end.doc_id").alias("a"), F.least("doc_id", "end.doc_id").alias("b")
        )
        .distinct()
    )
    linked = materialize(_confirmed(docs, stars, width, percent), "links")

    components = connected_components(linked)
    placed = (
        members.join(ends.select("band"), "band")
        .join(components, F.col("doc_id") == F.col("node"), "left")
        .select(F.col("band").alias("bucket"), "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    placed = materialize(placed, "bucket-members")
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("count"))
        .where("low < high")
    )
    blocks = (
        pairs_of_parts(placed.drop("component"), mixed.select("bucket", "count"), "doc_id")
        .join(docs.select("doc_id", "text"), "doc_id")
        .select(*BLOCK, "doc_id", "text")
        .repartition(*BLOCK)
        .sortWithinPartitions(*BLOCK)
    )
    between = blocks.mapInArrow(lambda batches: _compare_blocks(batches, width, percent), "a long, b long")
    return linked.unionByName(materialize(between, "links"))


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    first = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(lambda batches: _compare(batches, width, percent), "a long, b long")
    )


def _compare(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    last_b, set_b = None, None
    for batch in batches:
        for part, texts in text_blocks([batch], text="text_a"):
            ids_a, ids_b = part.column(0).to_pylist(), part.column(1).to_pylist()
            others = part.column(3)
            keep = []
            for i, text in enumerate(texts):
                if ids_b[i] != last_b:
                    last_b = ids_b[i]
                    set_b = shingle_set(others[i].as_py().encode(), width)
                keep.append(jaccard_at_least(shingle_set(text, width), set_b, percent))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare_blocks(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_blocks(batches):
        ids = rows.column("doc_id").to_numpy()
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            texts = rows.column("text").slice(start, end - start).to_pylist()
            a, b = similar_pairs([shingle_set(text.encode(), width) for text in texts], percent)
            root = roots(ids[start:end], a, b)
            found = root != ids[start:end]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[start:end][found]), pa.array(root[found])], names=["a", "b"]
            )


def similar_pairs(sets: list[np.ndarray], percent: int, cells: int = 8_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with 100 * |a and b| >= percent * |a or b|.

    Shared hashes are the columns of a matrix of zeros and ones, built in pieces of about
    ``cells`` cells, whose product with itself counts what two sets have in common.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = count[column] > 1
    row = np.repeat(np.arange(n), sizes)[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n))
    step = max(1, cells // n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [first, first + step])
        has = np.zeros((n, min(step, int(column[-1]) + 1 - first)), np.float32)
        has[row[low:high], column[low:high] - first] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes - common
    return np.nonzero(np.triu((common > 0) & (100 * common >= percent * either), 1))


def _sketch(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    bins = BANDS * ROWS_PER_BAND
    # Every bin looks for a substitute in a fixed random order of all bins.
    order = np.argsort(np.random.default_rng(20).random((bins, bins)), axis=1)
    seeds = np.random.default_rng(21).integers(1, 2**63, ROWS_PER_BAND).astype(np.uint64) | np.uint64(1)
    number = np.arange(1, BANDS + 1).astype(np.uint64)
    for part, texts in text_blocks(batches):
        counts, keys, bands = [], [], []
        for text in texts:
            hashes = shingle_set(text, width)
            counts.append(len(hashes))
            if not len(hashes):
                keys.append(None)
                bands.append(None)
                continue
            signature = _signature(hashes, order)
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            rows = mix(signature.reshape(BANDS, ROWS_PER_BAND)) * seeds
            bands.append(mix(rows.sum(axis=1, dtype=np.uint64) + mix(number * seeds[0])).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                part.column(part.schema.get_field_index("doc_id")),
                pa.array(counts, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _signature(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; an empty bin takes that of the first non-empty one in its order.

    ``hashes`` are sorted, so the bins (equal slices of the hash range) are runs of them.
    """
    bins = len(order)
    of = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(of, return_index=True)
    signature = np.zeros(bins, np.uint64)
    full = np.zeros(bins, bool)
    filled = filled.astype(np.int64)
    signature[filled] = hashes[first]
    full[filled] = True
    empty = np.flatnonzero(~full)
    if len(empty):
        source = order[empty, np.argmax(full[order[empty]], axis=1)]
        signature[empty] = signature[source]
    return signature
