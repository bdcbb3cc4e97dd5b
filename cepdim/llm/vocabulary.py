"""Byte-level vocabularies with ranks.

A rank file has a line for each token: its bytes in base64, a space, and its id.  A text is
first split by ``SPLIT_PATTERN``; each match is encoded by itself.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex as re
import tiktoken

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LONG_SPACE = re.compile(r"\p{White_Space}{10000,}+")


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """The id of every token of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def ranked_encoding(path: str) -> Callable[[str], bytes]:
    """A function that encodes a text to little-endian unsigned 32-bit ids, without special tokens.

    Very long white space is encoded by itself, as the library's pattern search would exhaust the stack on it.
    """
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        ids, start = array("I"), 0
        for run in _LONG_SPACE.finditer(text):
            # The last character belongs to what follows, if anything does.
            end = run.end() - (run.end() < len(text))
            ids.extend(encoding.encode_ordinary(text[start : run.start()]))
            ids.extend(whole.encode_ordinary(text[run.start() : end]))
            start = end
        ids.extend(encoding.encode_ordinary(text[start:]))
        return ids.tobytes()

    return encode
