"""Comparing all members of a bucket block by block, whatever the size of the bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns that name a block.
BLOCK = ["bucket", "low", "high"]
# Members of a bucket that are compared in one piece, on average.
MEMBERS = 512


def pairs_of_parts(members: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """``members`` once for every block that they belong to, with ``low``, ``high`` and ``part``.

    Both have a column ``bucket``; ``sizes`` holds the ``count`` of the buckets to compare.
    A bucket is cut by the hash of ``key`` into parts of about ``MEMBERS`` rows, and each
    pair of parts is a block, so large buckets are compared by many tasks.
    """
    parts = sizes.select("bucket", F.ceil(F.col("count") / MEMBERS).cast("int").alias("parts"))
    return (
        members.join(parts, "bucket")
        .withColumn("part", F.pmod(F.xxhash64(key), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("parts", "other")
    )


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by block as tables of whole blocks, with the row where each block starts.

    The columns of ``BLOCK`` come first.  A block may span several batches.
    """
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        starts = _starts(rows)
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
            rows = rows.slice(starts[-1])
        rest = rows
    if rest is not None and rest.num_rows:
        yield rest, _starts(rest)


def _starts(rows: pa.Table) -> np.ndarray:
    if not rows.num_rows:
        return np.zeros(0, int)
    block = np.stack([rows.column(i).to_numpy() for i in range(len(BLOCK))])
    return np.r_[0, np.flatnonzero((block[:, 1:] != block[:, :-1]).any(axis=0)) + 1]


def roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row the smallest id that it reaches over the links between rows ``a`` and ``b``."""
    root = ids.copy()
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (root == before).all():
            return root
