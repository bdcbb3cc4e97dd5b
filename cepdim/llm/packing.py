"""Packing of tokenised documents into training sequences by Karmarkar-Karp differencing.

Every task tokenises its documents and cuts those longer than a sequence into full
sequences and a rest.  The rests and the short documents are then packed in groups: the two
partial partitions of a group with the largest imbalance are merged so that the
full windows of one meet the empty windows of the other, until one partition is
left.  Its windows are nearly equal.  While one of them exceeds the
capacity, the group is packed again into more windows.  Nothing is shuffled, and a
task holds one group at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cepdim.llm.vocabulary import ranked_encoding
from cepdim.llm.words import text_blocks

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
# Items packed together.  More give less padding and take more time for each item.
GROUP = 512


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks_file`` is
    a byte-level vocabulary with ranks, readable on every executor.  A document is
    its token ids followed by ``end_id``, so a null or empty text is one token.
    Per piece: ``start`` and ``length`` in its document of ``doc_tokens`` ids; ``ids``
    as little-endian unsigned 32-bit integers; ``sequence_id``; ``offset`` in that
    sequence.  Every id lies in exactly one piece, repeated rows are packed
    one by one, and an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, ranks_file, capacity, end_id), SCHEMA
    )


def _pack(
    batches: Iterable[pa.RecordBatch], ranks_file: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = ranked_encoding(ranks_file)
    end = np.uint32(end_id).tobytes()
    sequence = TaskContext.get().partitionId() << 40
    waiting: list[tuple] = []
    for part, texts in text_blocks(batches):
        full = []
        ids = part.column(part.schema.get_field_index("doc_id")).to_pylist()
        for doc_id, text in zip(ids, texts):
            tokens = encode((text or b"").decode()) + end
            n = len(tokens) // 4
            for start in range(0, n, capacity):
                piece = tokens[4 * start : 4 * (start + capacity)]
                item = (doc_id, start, len(piece) // 4, piece, n)
                if item[2] == capacity:
                    full.append((*item, sequence, 0))
                    sequence += 1
                else:
                    waiting.append(item)
        while len(waiting) >= GROUP:
            full += _packed(waiting[:GROUP], capacity, sequence)
            sequence = full[-1][5] + 1
            del waiting[:GROUP]
        yield _rows(full)
    if waiting:
        yield _rows(_packed(waiting, capacity, sequence))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in _NAMES]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)


_NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def _packed(items: list[tuple], capacity: int, first_sequence: int) -> list[tuple]:
    """The items with sequence and offset, in the order of both."""
    out = []
    windows = balanced_windows([item[2] for item in items], capacity)
    for number, members in enumerate(windows, first_sequence):
        offset = 0
        for i in members:
            out.append((*items[i], number, offset))
            offset += items[i][2]
    return out


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` dealt to windows with near-equal sums of at most ``capacity``.

    No size may be 0 or exceed ``capacity``.
    """
    count = -(-sum(sizes) // capacity)
    while True:
        windows = [w for w in difference(sizes, count) if w]
        excess = max((sum(sizes[i] for i in w) for w in windows), default=0) - capacity
        if excess <= 0:
            return windows
        count += 1 + count * excess // (2 * capacity)


def difference(sizes: list[int], count: int) -> list[list[int]]:
    """Karmarkar-Karp differencing of ``sizes`` into ``count`` windows."""
    if not sizes:
        return []
    # A partial partition: window sums less the smallest, in falling order, and a node for each window.
    # Node i < len(sizes) is item i; later ones join two nodes; -1 is an empty window.
    heap = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(count, np.int64), np.full(count, -1)
        sums[0], nodes[0] = size, i
        heap.append((-size if count > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    joined: list[np.ndarray] = []
    made = len(sizes)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums_a, a = heapq.heappop(heap)
        _, _, sums_b, b = heapq.heappop(heap)
        b = b[::-1]
        sums = sums_a + sums_b[::-1]
        nodes = np.maximum(a, b)
        both = np.flatnonzero((a >= 0) & (b >= 0))
        if len(both):
            joined.append(np.stack([a[both], b[both]], axis=1))
            nodes[both] = np.arange(made, made + len(both))
            made += len(both)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, nodes[order]))
    pairs = np.concatenate(joined).tolist() if joined else []
    return [_items(int(node), pairs, len(sizes)) for node in heap[0][3]]


def _items(node: int, pairs: list[list[int]], n_items: int) -> list[int]:
    found, todo = [], [node] if node >= 0 else []
    while todo:
        node = todo.pop()
        if node < n_items:
            found.append(node)
        else:
            todo += pairs[node - n_items]
    return sorted(found)
