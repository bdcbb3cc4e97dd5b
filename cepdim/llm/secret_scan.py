"""Secrets in texts: known shapes, and random strings found by how badly they tokenise.

A vocabulary of common character sequences covers ordinary words with long tokens and
random strings with very short ones.  A long unbroken string with few characters per
token is therefore reported, unless it is a known kind of digest or an identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from cepdim.llm.vocabulary import ranked_encoding
from cepdim.llm.words import text_blocks

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_UUID = re.compile(r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}")
# A word with up to four closing digits, or a number.
_PLAIN = re.compile("([A-Za-z]*)[0-9]{0,4}|[0-9]+")
# A UUID, or what lies between two separators.
_PART = re.compile(rf"(?<![A-Za-z0-9]){_UUID.pattern}(?![A-Za-z0-9])|[A-Za-z0-9]+")
_SEPARATORS = frozenset("+/_=-")
# Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}


@dataclass(frozen=True)
class RandomStrings:
    """A string of at least ``min_chars`` characters is random below ``chars_per_token``.

    Letters count as words from ``letters_per_token`` on, which few words of 16 or more
    letters miss and few random ones reach.
    """

    min_chars: int = 16
    chars_per_token: float = 2.2
    letters_per_token: float = 1.9


def find_secrets(docs: DataFrame, ranks_file: str, random: RandomStrings = RandomStrings()) -> DataFrame:
    """(doc_id, secrets): the spans (kind, start, end) of every whole text, in order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Positions count
    code points and ``end`` is exclusive.  ``assign`` is a value of 12 or more
    characters given to a password, secret, token or API key; ``access`` an access
    key of 18 or more; ``hex`` 16 or more hexadecimal digits; ``random`` any other
    string that tokenises badly, also next to one of the others.  ``random`` spans
    overlap no other span.  A null or empty text has no secrets, repeated rows each
    get their row, and an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _find(batches, ranks_file, random),
        "doc_id long, secrets array<struct<kind: string, start: long, end: long>>",
    )


def mask_secrets(
    docs: DataFrame, ranks_file: str, random: RandomStrings = RandomStrings(), mask: str = "[secret]"
) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    All columns are kept, and texts without secrets are unchanged, null and empty ones
    among them.
    """
    return docs.mapInArrow(lambda batches: _mask(batches, ranks_file, random, mask), docs.schema)


def _find(batches: Iterable[pa.RecordBatch], ranks_file: str, random: RandomStrings) -> Iterator[pa.RecordBatch]:
    encode = ranked_encoding(ranks_file)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for part, texts in text_blocks(batches):
        found = [
            [{"kind": k, "start": a, "end": b} for k, a, b in spans((t or b"").decode(), encode, random)]
            for t in texts
        ]
        yield pa.RecordBatch.from_arrays(
            [part.column(part.schema.get_field_index("doc_id")), pa.array(found, pa.list_(span))],
            names=["doc_id", "secrets"],
        )


def _mask(
    batches: Iterable[pa.RecordBatch], ranks_file: str, random: RandomStrings, mask: str
) -> Iterator[pa.RecordBatch]:
    encode = ranked_encoding(ranks_file)
    for part, texts in text_blocks(batches):
        masked = [None if t is None else _masked(t.decode(), encode, random, mask) for t in texts]
        at = part.schema.get_field_index("text")
        yield part.set_column(at, part.schema.field(at), pa.array(masked, part.schema.field(at).type))


def _masked(text: str, encode, random: RandomStrings, mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans(text, encode, random):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def spans(text: str, encode, random: RandomStrings) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then in the order of ``KINDS``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    rest = _blanked(text, found)
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{%d,}" % random.min_chars, rest):
        found += [("random", m.start() + a, m.start() + b) for a, b in _random_parts(m[0], encode, random)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _blanked(text: str, found: list[tuple[str, int, int]]) -> str:
    """A text with spaces for the spans found so far and for the separators that join them to what is left."""
    if not found:
        return text
    chars = list(text)
    for _, start, end in found:
        start -= text[start - 1 : start] in _SEPARATORS
        end += text[end : end + 1] in _SEPARATORS
        chars[start:end] = " " * (end - start)
    return "".join(chars)


def _random_parts(string: str, encode, random: RandomStrings) -> Iterator[tuple[int, int]]:
    """(start, end) of the whole string if it is random, or else of every random stretch between separators.

    A stretch grows while its parts have more tokens than ``chars_per_token`` allows, and
    ends where that excess is largest.  So the words of a path hide no key in it, and a key
    that has separators itself stays in one piece.
    """
    if _is_random(string, encode, random):
        yield 0, len(string)
        return
    parts = [m.span() for m in _PART.finditer(string)]
    excess = [_excess(string[a:b], encode, random) for a, b in parts]
    first = 0
    while first < len(parts):
        total, most, last = 0.0, 0.0, first
        for i in range(first, len(parts)):
            total += excess[i]
            if total <= 0:
                break
            if total > most:
                most, last = total, i
        start, end = parts[first][0], parts[last][1]
        if most > 0 and end - start >= random.min_chars and _is_random(string[start:end], encode, random):
            yield start, end
        first = last + 1


def _excess(part: str, encode, random: RandomStrings) -> float:
    """How many characters a part lacks for its tokens; digests and UUIDs lack none."""
    return (0 if _is_digest(part) else random.chars_per_token * _tokens(part, encode)) - len(part)


def _is_random(string: str, encode, random: RandomStrings) -> bool:
    if _is_digest(string) or _is_identifier(string, encode, random):
        return False
    return len(string) < random.chars_per_token * _tokens(string, encode)


def _tokens(string: str, encode) -> int:
    return len(encode(string)) // 4


def _is_digest(string: str) -> bool:
    """Whether a string is a digest or a UUID."""
    return bool(_UUID.fullmatch(string) or re.fullmatch("[0-9A-Fa-f]+", string) and len(string) in _DIGEST_LENGTHS)


def _is_identifier(string: str, encode, random: RandomStrings) -> bool:
    """Whether a string is made of plain numbers and of words that tokenise as such.

    Short words, whose few tokens say little, are measured together, and names in capitals
    like ``MAX_DATATYPE_LEN`` as if in small letters, which vocabularies cover better.
    Up to three letters can be any abbreviation and are not measured.
    """
    parts = [_PLAIN.fullmatch(part) for part in re.split("[+/_=-]", string)]
    if not all(parts):
        return False
    words = [part[1] for part in parts if len(part[1] or "") > 3]
    groups = [[word] for word in words if len(word) >= random.min_chars]
    groups.append([word.lower() if word.isupper() else word for word in words if len(word) < random.min_chars])
    return all(
        sum(map(len, group)) >= random.letters_per_token * sum(_tokens(word, encode) for word in group)
        for group in groups
    )
