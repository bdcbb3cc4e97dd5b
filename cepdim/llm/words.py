"""Words, word hashes and shingles of UTF-8 texts, used inside tasks.

A word is a run of bytes other than the space and the control characters
U+0009 to U+000D, which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64
)
_FINISH = np.uint64(0xFF51AFD7ED558CCD)


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4_000_000, text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into blocks of whole rows with about ``max_bytes`` of text each.

    It bounds what a task holds as Python objects; a longer text is a block of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum([0, *(n or 0 for n in _lengths(column))])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + max_bytes, "right")) - 1)
            part = batch.slice(start, end - start)
            yield part, column.slice(start, end - start).cast(pa.binary()).to_pylist()
            start = end


def _lengths(column: pa.Array) -> list[int | None]:
    import pyarrow.compute as pc

    return pc.binary_length(column).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _FINISH
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text with A-Z lower-cased.

    A text with fewer words is one shingle of all its words; without words or
    text the set is empty.  ``width`` is 4 or 5.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    if len(h) < width:
        return np.array([xxhash.xxh3_64_intdigest(h.tobytes(), seed=len(h))], np.uint64)
    n = len(h) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * _MIX[1] + mix(h[i : i + n] * _MIX[i % 4])
    return np.unique(mix(total))


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b| for two sorted sets of hashes."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    common = int((a[at] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
