"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

import collections
import datetime
import decimal

import duckdb

TABLES = (
    "source_rows",
    "address_dim",
    "code_rejects",
    "lookup_responses",
    "geo_results",
    "request_log",
    "source_catalog",
)


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.000000001")))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records):
    return collections.Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def duckdb_rows(con, sql):
    result = con.execute(sql)
    return [d[0] for d in result.description], rows_of(result.fetchall())


def assert_same(spark_df, con, sql):
    columns, expected = duckdb_rows(con, sql)
    got = rows_of(spark_df.collect())
    assert spark_df.columns == columns
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
