"""JSON helpers built on Spark's VARIANT type.

``try_parse_json`` gives null for text that is not JSON, and the variant keeps the
JSON type of each value, so objects, arrays, strings and numbers can be told apart
without a Python parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: Column) -> Column:
    """Parse ``text`` into a VARIANT; null when it is null or not exactly one JSON value.

    The parser stops after the first value.  Text that can stand both in a list and in an
    object holds nothing else.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def json_kind(value: Column) -> Column:
    """Kind of a parsed JSON value: object, array, null, string, number, boolean; null if absent."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed (as ``parsed``) into a JSON object.

    Looking at the first non-blank character is cheaper than computing the
    variant's full schema and equivalent once the text is known to parse.
    """
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def field(parsed: Column, path: str, type_name: str = "string") -> Column:
    """Value at JSON ``path`` cast to ``type_name``; null when absent, JSON null or of another shape."""
    return F.try_variant_get(parsed, path, type_name)


# Numbers as Spark prints them.
_NUMBER = r"^-?[0-9]+([.][0-9]+)?(E-?[0-9]+)?$"


def exact_number(text: Column, value: Column, path: str) -> Column:
    """``value``, the string at ``path``, with a number exactly as ``text`` spells it, such as ``-23.50`` or ``1e-05``.

    JSON readers give numbers back in their own spelling, so the number after the field's name
    is taken from the text if it has the same value.
    """
    name = path.rsplit(".", 1)[-1]
    spelled = F.regexp_extract(text, rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
    # Most values that look like numbers are strings, which a search for the quoted text tells quickly.
    quoted = F.contains(text, F.concat(F.lit('"'), value, F.lit('"')))
    return F.when(value.rlike(_NUMBER) & ~quoted & (spelled.try_cast("double") == value.try_cast("double")), spelled).otherwise(value)


def present(parsed: Column, path: str) -> Column:
    """True when JSON ``path`` exists and holds a value other than JSON null."""
    value = F.try_variant_get(parsed, path, "variant")
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(True))
