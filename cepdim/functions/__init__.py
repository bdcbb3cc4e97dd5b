"""Column expressions.  Each takes and returns ``Column`` objects and stays JVM-side."""

from cepdim.functions.address import (
    coordinate_from_double,
    fold_search_text,
    geocode_query,
    null_marker,
    parse_address,
    to_coordinate,
)
from cepdim.functions.codes import (
    ascii_digit_count,
    code_text,
    is_kept_code,
    normalize_code,
)
from cepdim.functions.json import is_json_object, json_kind, parse_json
from cepdim.functions.stamps import ingestion_stamps, time_of_day_micros

__all__ = [
    "ascii_digit_count",
    "code_text",
    "coordinate_from_double",
    "fold_search_text",
    "geocode_query",
    "ingestion_stamps",
    "is_json_object",
    "is_kept_code",
    "json_kind",
    "normalize_code",
    "null_marker",
    "parse_address",
    "parse_json",
    "time_of_day_micros",
    "to_coordinate",
]
