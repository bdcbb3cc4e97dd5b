"""Byte-pair encoding and decoding as recursive SQL, run by DuckDB inside every task.

A vocabulary with ranks becomes a merge table: two neighbouring tokens join when their
bytes together are a token, and that token's id is the rank of the pair.  A task splits
its texts into words, and for the words it has not met yet a recursive query turns each
word's tokens into (word, position) rows, joins them with the merge table and contracts
the leftmost pair of the smallest rank wherever the word has it, until no word changes.  Decoding joins the ids
with the vocabulary and puts the bytes together in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from cepdim.llm.vocabulary import SPLIT_PATTERN, read_ranks
from cepdim.llm.words import text_blocks

# Characters of words that a worker remembers before it starts afresh, words of a text that are looked up
# at once, and characters merged by one query.  They bound memory, not what is encoded.
REMEMBERED, LOOKED_UP, MERGED = 5_000_000, 1_000_000, 1_000_000
# Bytes of texts or ids that a worker turns into rows at once, which take many times that.
BLOCK = 1_000_000

# Tokens are written as the characters after the first 65,536, so that one word is one string.
_MERGE = """
WITH RECURSIVE word(w, tokens) USING KEY (w) AS (
    SELECT w, tokens FROM words
  UNION ALL
    SELECT w, replace(tokens, substring(tokens, best % 4294967296, 2), chr((65536 + best // 4294967296)::INT))
    FROM word
    JOIN (
        SELECT w, min(merged * 4294967296 + position) AS best
        FROM (
            SELECT w,
                   unnest(range(1, len(split))) AS position,
                   unnest(list_transform(list_zip(split[:-2], split[2:]), lambda p: p[1] || p[2])) AS pair
            FROM (SELECT w, string_split(tokens, '') AS split FROM word WHERE length(tokens) > 1)
        )
        JOIN merges USING (pair)
        GROUP BY w
    ) USING (w)
)
SELECT tokens FROM word ORDER BY w
"""

_DECODE = """
SELECT text, array_to_string(list(piece ORDER BY position), '') AS piece
FROM ids JOIN vocabulary USING (id)
GROUP BY text
ORDER BY text
"""


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks_file`` is a
    byte-level vocabulary with ranks (fewer than 65,536 tokens, all single bytes among
    them), readable on every executor.  ``ids`` holds little-endian unsigned 32-bit
    integers.  Special tokens are ordinary text.  A null or empty text has no tokens.
    Repeated rows are encoded one by one; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, ranks_file), "doc_id long, n_tokens long, ids binary"
    )


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with its ``ids`` replaced by the bytes they stand for, as ``decoded``.

    No ids, or null, decode to no bytes.  All other columns are kept.
    """
    others = [field for field in encoded.schema if field.name not in ("ids", "decoded")]
    schema = StructType([*others, StructField("decoded", BinaryType())])
    names = [field.name for field in others]
    return encoded.select(*names, "ids").mapInArrow(
        lambda batches: _decode(batches, ranks_file), schema
    )


def _encode(batches: Iterable[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(ranks_file)
    for part, texts in text_blocks(batches, max_bytes=BLOCK):
        ids = tokenizer.encode([(t or b"").decode() for t in texts])
        yield pa.RecordBatch.from_arrays(
            [
                part.column(part.schema.get_field_index("doc_id")),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            names=["doc_id", "n_tokens", "ids"],
        )


def _decode(batches: Iterable[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(ranks_file)
    for part, ids in text_blocks(batches, max_bytes=BLOCK, text="ids"):
        decoded = tokenizer.decode([x or b"" for x in ids])
        yield pa.RecordBatch.from_arrays(
            [*part.columns[:-1], pa.array(decoded, pa.binary())],
            names=[*part.schema.names[:-1], "decoded"],
        )


@lru_cache(maxsize=1)
def _tokenizer(ranks_file: str) -> Tokenizer:
    """One tokenizer for each worker process, which remembers words from task to task."""
    return Tokenizer(read_ranks(ranks_file))


def _parts(words: list[str]) -> Iterator[list[str]]:
    """The words in groups of about ``MERGED`` characters."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word)
        if size >= MERGED:
            yield part
            part, size = [], 0
    yield part


class Tokenizer:
    """Encodes and decodes with the tables of one vocabulary in an in-memory database."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte = {b: 65536 + ranks[bytes([b])] for b in range(256)}
        self._split = regex.compile(SPLIT_PATTERN)
        self._words: dict[str, bytes] = {}
        self._remembered = 0
        self._stored: set[str] = set()
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})

    def _store(self, name: str, rows: pa.Table) -> None:
        self._stored.add(name)
        self._db.register("given", rows)
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _rows(self, name: str, rows: pa.Table, query: str) -> pa.Table:
        self._db.register(name, rows)
        result = self._db.sql(query).to_arrow_table()
        self._db.unregister(name)
        return result

    def _store_merges(self) -> None:
        ranks = self._ranks
        halves = [
            (chr(65536 + ranks[token[:i]]) + chr(65536 + ranks[token[i:]]), rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs, merged = zip(*halves)
        self._store("merges", pa.table({"pair": pairs, "merged": merged}))

    def _store_vocabulary(self) -> None:
        # Bytes as the characters of the same number, as SQL joins text and not bytes.
        pieces = [token.decode("latin-1") for token in self._ranks]
        self._store("vocabulary", pa.table({"id": pa.array(self._ranks.values(), pa.uint32()), "piece": pieces}))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if "merges" not in self._stored:
            self._store_merges()
        ids = [[] for _ in texts]
        for some in self._slices(texts):
            if self._remembered > REMEMBERED:
                self._words.clear()
                self._remembered = 0
            new = sorted(set().union(*(words for _, words in some)).difference(self._words))
            self._remembered += sum(map(len, new))
            for part in _parts(new):
                self._words.update(self._merge(part))
            for text, words in some:
                ids[text].append(b"".join(map(self._words.__getitem__, words)))
        return [b"".join(parts) for parts in ids]

    def _slices(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """The words of all texts with the number of their text, about ``LOOKED_UP`` of them at a time."""
        some, size = [], 0
        for i, text in enumerate(texts):
            for words in self._words_of(text):
                some.append((i, words))
                size += len(words)
                if size >= LOOKED_UP:
                    yield some
                    some, size = [], 0
        yield some

    def _words_of(self, text: str) -> Iterator[list[str]]:
        if len(text) <= LOOKED_UP:
            yield self._split.findall(text)
            return
        found = (match[0] for match in self._split.finditer(text))
        while words := list(islice(found, LOOKED_UP)):
            yield words

    def _merge(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        spelled = [word.encode() for word in words]
        # A word that is a token needs no merges.
        whole = [self._ranks.get(s) for s in spelled]
        yield from ((w, np.array(r, "<u4").tobytes()) for w, r in zip(words, whole) if r is not None)
        words = [w for w, r in zip(words, whole) if r is None]
        spelled = [s for s, r in zip(spelled, whole) if r is None]
        if not words:
            return
        # One character for each byte, then for each token.
        tokens = [s.decode("latin-1").translate(self._byte) for s in spelled]
        merged = self._rows("words", pa.table({"w": range(len(words)), "tokens": tokens}), _MERGE)
        for word, tokens in zip(words, merged.column("tokens").to_pylist()):
            yield word, (np.frombuffer(tokens.encode("utf-32-le"), "<u4") - np.uint32(65536)).tobytes()

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        if "vocabulary" not in self._stored:
            self._store_vocabulary()
        sizes = [len(ids) // 4 for ids in texts]
        flat = np.frombuffer(b"".join(texts), "<u4")
        table = pa.table(
            {"text": np.repeat(np.arange(len(texts)), sizes), "position": np.arange(len(flat)), "id": flat}
        )
        found = self._rows("ids", table, _DECODE)
        decoded = [b""] * len(texts)
        for text, piece in zip(found.column("text").to_pylist(), found.column("piece").to_pylist()):
            decoded[text] = piece.encode("latin-1")
        return decoded
