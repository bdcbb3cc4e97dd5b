"""Address-directory responses: field extraction, null markers, coordinates, search text."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.functions.json import exact_number, field, is_json_object, parse_json, present
from cepdim.schemas import COORDINATE

# Fields read from a directory response, as (output column, JSON path).
ADDRESS_FIELDS = (
    ("cep", "$.cep"),
    ("logradouro", "$.logradouro"),
    ("complemento", "$.complemento"),
    ("bairro", "$.bairro"),
    ("city_name", "$.cidade.nome"),
    ("state_code", "$.estado.sigla"),
    ("latitude", "$.latitude"),
    ("longitude", "$.longitude"),
)

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction, optional exponent.  Anything else ('n/a', 'NaN', '-23,5', '') is not a coordinate.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_address(df: DataFrame, body: str = "body", fields: Collection[str] | None = None) -> DataFrame:
    """Add the parsed fields of the JSON response in column ``body``.

    Adds ``is_object`` (the body is a JSON object), the eight fields of
    ``ADDRESS_FIELDS`` (or only those named in ``fields``) and ``has_cidade`` /
    ``has_estado`` (the parent object is present and not JSON null; an empty object
    counts as present).  Strings come back with escapes decoded and otherwise
    unchanged, numbers as their text, and absent keys or JSON null as null.
    When the body is not an object every field is null.  The body is parsed once per row.
    """
    wanted = [(name, path) for name, path in ADDRESS_FIELDS if fields is None or name in fields]
    parsed = df.withColumn("_parsed", parse_json(F.col(body)))
    is_obj = is_json_object(F.col(body), F.col("_parsed"))
    cols = [is_obj.alias("is_object")]
    for name, path in wanted:
        cols.append(F.when(is_obj, field(F.col("_parsed"), path)).alias(name))
    cols.append(F.coalesce(is_obj & present(F.col("_parsed"), "$.cidade"), F.lit(False)).alias("has_cidade"))
    cols.append(F.coalesce(is_obj & present(F.col("_parsed"), "$.estado"), F.lit(False)).alias("has_estado"))
    # A step of its own, so that each value is taken from the parsed body once.
    exact = {name: exact_number(F.col(body), F.col(name), path) for name, path in wanted}
    names = ["is_object", *exact, "has_cidade", "has_estado"]
    found = F.struct(*[exact.get(name, F.col(name)).alias(name) for name in names])
    # Exploding a list of one keeps later filters behind the parsing.  Spark would otherwise repeat
    # the parsing inside them for every mention of a field.
    taken = parsed.select("*", *cols).withColumn("_found", F.explode(F.array(found)))
    return taken.drop("_parsed", *names).select("*", "_found.*").drop("_found")


def null_marker(text: Column) -> Column:
    """Null when ``text`` is exactly ``None`` (case-sensitive); any other value unchanged."""
    return F.when(text == F.lit("None"), F.lit(None).cast("string")).otherwise(text)


def to_coordinate(text: Column) -> Column:
    """Coordinate text as ``decimal(38,9)``, rounded half up; null for anything not a number."""
    return F.when(text.rlike(_NUMBER), text.try_cast(COORDINATE))


def coordinate_from_double(value: Column) -> Column:
    """A geocoder coordinate as ``decimal(38,9)``: the double's decimal text rounded half up."""
    return value.try_cast(COORDINATE)


def geocode_query(cep: Column, street: Column, city: Column) -> Column:
    """Geocoder search text: code, street and city joined by single spaces.

    A null street or city leaves an empty slot, so a missing street gives two
    spaces in a row.  Nothing is trimmed or case-folded.
    """
    return F.concat(cep, F.lit(" "), F.coalesce(street, F.lit("")), F.lit(" "), F.coalesce(city, F.lit("")))


def fold_search_text(text: Column) -> Column:
    """Search text with case folded and runs of spaces, tabs and line breaks made one space, trimmed.

    Two texts that fold to the same value differ only in spelling the geocoder
    may ignore; exact matching treats them as different searches.
    """
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))
