"""Compression of vectors to short codes by product quantisation in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position.  Codebooks are learned in rounds over all vectors.

A coarse grid saves distances: all parts in one grid cell have the same few candidates, since an
entry that is farther from every point of the cell than another entry is from any of them can
never be the nearest.  Tasks remember the candidates of the cells that they meet and
measure exact distances to these alone.  All arithmetic is in whole numbers, so the result does
not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.session import materialize

# Parts of one position that are compared at once, and cells remembered for one position.
BLOCK, CELLS = 4096, 50_000


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebook of each part.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Vectors that are
    null or hold null or non-finite components are left out.  Components x become
    floor(scale * x).  Shorter vectors count as filled up with zeros to the longest one, and that to a
    multiple of ``parts``.  Components so large that a squared distance would exceed 64 bits count
    as the largest that does not.

    The codebook of a part starts as that part of the vectors with the smallest ids (null ids last, equal
    ids by their components), fewer if there are not ``entries`` vectors.  In each round
    every part goes to its nearest entry, on ties to the first, and each entry with parts becomes
    their mean, rounded down.

    Returns rows (vec_id, label, codes binary with a byte for each part, error long), where ``error`` is
    the squared distance to the entries, and the codebooks as arrays (entries, width).  Without
    vectors both are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so there are 1 to 256 entries")
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    kept = vectors.select("vec_id", "label", "embedding").where(usable)
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) * parts
    whole = materialize(
        kept.select("vec_id", "label", "embedding").mapInArrow(
            lambda batches: _whole_numbers(batches, width, scale), _as_schema(kept, "components binary")
        ),
        "whole-vectors",
    )
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).select("components").collect()
    start = np.stack([np.frombuffer(r[0], np.int32).astype(np.int64) for r in first]) if first else np.zeros((0, width), np.int64)
    books = np.split(start, parts, axis=1)
    for _ in range(rounds if first else 0):
        books = _moved(whole, books)
    codes = whole.mapInArrow(lambda batches: _codes(batches, books), _as_schema(kept, "codes binary, error long"))
    return codes, books


def _as_schema(vectors: DataFrame, more: str) -> str:
    types = dict(vectors.dtypes)
    return f"vec_id {types['vec_id']}, label {types['label']}, {more}"


def _whole_numbers(batches: Iterable[pa.RecordBatch], width: int, scale: int) -> Iterator[pa.RecordBatch]:
    # Two components at opposite limits, in every place, are less than 2**63 apart when squared and added.
    limit = int((2**61 / max(width, 1)) ** 0.5) // 2
    for batch in batches:
        column = batch.column(2)
        sizes = np.diff(column.offsets.to_numpy())
        numbers = np.zeros((batch.num_rows, width), np.int32)
        filled = np.arange(width) < sizes[:, None]
        exact = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        numbers[filled] = np.clip(exact, -limit, limit).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in numbers], pa.binary())],
            names=["vec_id", "label", "components"],
        )


def _moved(whole: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every used entry moved to the mean of its parts."""
    sums = (
        whole.select("components")
        .mapInArrow(lambda batches: _part_sums(batches, books), "part int, entry int, count long, sums array<long>")
        .select("part", "entry", "count", F.posexplode("sums").alias("place", "sum"))
        .groupBy("part", "entry", "place")
        .agg(F.sum(F.col("sum").cast("decimal(38,0)")), F.sum("count"))
    )
    moved = [book.copy() for book in books]
    # As many rows as the codebooks have numbers.
    for part, entry, place, total, count in sums.collect():
        moved[part][entry, place] = int(total) // count
    return moved


def _part_sums(batches: Iterable[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    finders = [NearestEntry(book) for book in books]
    counts = np.zeros((len(books), len(books[0])), np.int64)
    sums = np.zeros((len(books), *books[0].shape), np.int64)
    for rows in _blocks(batches):
        for part, (points, finder) in enumerate(zip(np.split(rows, len(books), axis=1), finders)):
            nearest, _ = finder(points)
            counts[part] += np.bincount(nearest, minlength=len(counts[part]))
            np.add.at(sums[part], nearest, points)
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(part, pa.int32()),
            pa.array(entry, pa.int32()),
            pa.array(counts[part, entry]),
            pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
        ],
        names=["part", "entry", "count", "sums"],
    )


def _codes(batches: Iterable[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    finders = [NearestEntry(book) for book in books]
    for batch in batches:
        codes, errors = [], []
        for rows in _blocks([batch.select(["components"])]):
            found = [finder(points) for points, finder in zip(np.split(rows, len(books), axis=1), finders)]
            codes += [row.tobytes() for row in np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)]
            errors.append(np.sum([distance for _, distance in found], axis=0))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array(codes, pa.binary()),
                pa.array(np.concatenate(errors) if errors else [], pa.int64()),
            ],
            names=["vec_id", "label", "codes", "error"],
        )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The components of up to ``BLOCK`` vectors at a time."""
    for batch in batches:
        column = batch.column(0)
        for start in range(0, len(column), BLOCK):
            part = column.slice(start, BLOCK)
            yield np.frombuffer(b"".join(part.to_pylist()), np.int32).astype(np.int64).reshape(len(part), -1)


class NearestEntry:
    """Finds the nearest entry of one codebook, the first on ties, and its squared distance."""

    def __init__(self, book: np.ndarray):
        self.book = book
        # Cells about as wide as the entries lie from their mean, so that many points share one.
        spread = np.abs(book - book.mean(axis=0)).mean() if book.size else 0
        self.width = 1 << int(spread).bit_length()
        self.candidates: dict[bytes, np.ndarray] = {}

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not points.shape[1]:
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        row, entry = np.nonzero(self._near(points // self.width))
        distances = np.full((len(points), len(self.book)), np.iinfo(np.int64).max)
        distances[row, entry] = ((points[row] - self.book[entry]) ** 2).sum(axis=1)
        nearest = distances.argmin(axis=1)
        return nearest, distances[np.arange(len(points)), nearest]

    def _near(self, cells: np.ndarray) -> np.ndarray:
        """For every cell, which entries can be the nearest to a point in it."""
        keys = np.ascontiguousarray(cells).view(f"V{cells.shape[1] * cells.itemsize}").ravel()
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        names = [keys[i].tobytes() for i in first]
        new = [i for i, name in enumerate(names) if name not in self.candidates]
        if len(self.candidates) + len(new) > CELLS:
            self.candidates, new = {}, list(range(len(names)))
        if new:
            low = cells[first[new]][:, None] * self.width
            high = low + self.width - 1
            outside = np.maximum(np.maximum(low - self.book, self.book - high), 0)
            across = np.maximum(np.abs(self.book - low), np.abs(self.book - high))
            least, most = (outside**2).sum(axis=2), (across**2).sum(axis=2)
            self.candidates.update(zip((names[i] for i in new), least <= most.min(axis=1)[:, None]))
        return np.stack([self.candidates[name] for name in names])[which]
