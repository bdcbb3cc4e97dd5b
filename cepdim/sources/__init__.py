"""Readers of the input tables and insert-only writers of the two target tables."""

from cepdim.sources.codes import read_codes, read_source_codes, tag_origin
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target, read_seen_keys, seen_keys

__all__ = [
    "TableSet",
    "Target",
    "read_codes",
    "read_seen_keys",
    "read_source_codes",
    "seen_keys",
    "tag_origin",
]
