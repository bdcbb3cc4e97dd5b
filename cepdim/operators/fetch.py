"""Calling a lookup service once per distinct key, spread over the cluster.

The directory and the geocoder are web services.  ``fetch_lookups`` turns a
caller-supplied client into a response table: keys are deduplicated, spread
over ``partitions`` tasks, and each task calls the client for its keys in
Arrow batches, pacing its own calls.  The total call rate is therefore at most
``partitions / min_interval_s``.  A failed call becomes a row marked as failed,
so the code stays pending instead of being rejected.

A retried task repeats its calls.  ``fetch_with_journal`` bounds that: it asks for the keys in chunks
and stores the answers of each one before it starts the next.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cepdim.operators.numbering import number_in_order
from cepdim.schemas import GEO_RESULTS, LOOKUP_RESPONSES
from cepdim.session import new_work_dir, read_if_exists

# The HTTP status of a service that wants fewer calls.
TOO_MANY_CALLS = 429

# The task code below runs in Python workers, which may not have this package
# installed; ship this module's functions and classes with each task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str], dict[str, Any]]


def fetch_lookups(
    keys: DataFrame,
    fetch: Fetch,
    schema: StructType,
    partitions: int,
    key_column: str = "key",
    min_interval_s: float = 0.0,
    on_error: Callable[[str, BaseException], dict[str, Any]] | None = None,
    first_pause_s: float = 1.0,
    tries: int = 5,
) -> DataFrame:
    """Call ``fetch(key)`` once per distinct non-null key of ``keys[key_column]``.

    ``fetch`` returns a dict of the non-key columns of ``schema``; the key goes
    into the first field of ``schema``.  Exceptions are turned into a row by
    ``on_error``; by default the row of a failed call, which keeps the code pending.  A
    client with a ``prefetch(keys)`` method is given each Arrow batch of keys first, so it
    can ask for them in one request.

    When an answer has ``http_status`` 429, or an exception has it as ``code`` or ``status``, the service asks
    for fewer calls.  The task then waits ``first_pause_s``, twice as long each further time, and
    asks again, at most ``tries`` times in all; the last answer counts.
    """
    spread = _distinct(keys, key_column).repartition(partitions)
    return _ask(spread, fetch, schema, key_column, min_interval_s, on_error, first_pause_s, tries)


def _distinct(keys: DataFrame, key_column: str) -> DataFrame:
    return keys.select(key_column).where(F.col(key_column).isNotNull()).distinct()


def _ask(
    keys: DataFrame,
    fetch: Fetch,
    schema: StructType,
    key_column: str,
    min_interval_s: float = 0.0,
    on_error: Callable[[str, BaseException], dict[str, Any]] | None = None,
    first_pause_s: float = 1.0,
    tries: int = 5,
) -> DataFrame:
    """``fetch_lookups`` for distinct keys that are already spread over the tasks that shall call."""
    key_field = schema.fields[0].name
    other = [f.name for f in schema.fields[1:]]
    on_error = on_error or _FAILURES[key_field]

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        prefetch = getattr(fetch, "prefetch", None)
        for batch in batches:
            if prefetch is not None:
                prefetch(batch[key_column].tolist())
            out = []
            for key in batch[key_column]:
                for pause in [*(first_pause_s * 2**i for i in range(tries - 1)), None]:
                    wait = last + min_interval_s - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    try:
                        values = fetch(key)
                        too_many = values.get("http_status") == TOO_MANY_CALLS
                    except Exception as exc:  # a failed call must not fail the job
                        values = on_error(key, exc)
                        too_many = TOO_MANY_CALLS in (getattr(exc, "code", None), getattr(exc, "status", None))
                    if pause is None or not too_many:
                        break
                    time.sleep(pause)
                row = {key_field: key}
                row.update({name: values.get(name) for name in other})
                out.append(row)
            yield pd.DataFrame(out, columns=[key_field, *other])

    return keys.mapInPandas(call_all, schema)


def fetch_with_journal(
    keys: DataFrame,
    fetch: Fetch,
    schema: StructType,
    partitions: int,
    journal: str,
    key_column: str = "key",
    chunk: int = 1000,
    **options: Any,
) -> DataFrame:
    """``fetch_lookups`` with answers that last: returns all rows of the folder ``journal``.

    Every task calls for at most ``chunk`` keys before their answers are stored, so losing a
    task, or the whole run, costs no more calls than that.  Called again with the same journal, it
    asks only for keys without an answer there.  ``options`` are those of ``fetch_lookups``.
    """
    spark = keys.sparkSession
    missing = _distinct(keys, key_column)
    answered = read_if_exists(spark, journal)
    if answered is not None:
        missing = missing.join(answered.select(F.col(schema.names[0]).alias(key_column)), key_column, "left_anti")
    numbered = number_in_order(missing, key_column, "number")
    # A folder for each chunk, so that asking for one does not read the keys of all others.
    due, chunks = new_work_dir(spark, "due-keys"), F.floor((F.col("number") - 1) / (chunk * partitions))
    numbered.select(key_column, chunks.alias("chunk")).write.partitionBy("chunk").parquet(due)
    for i in range(-(-numbered.count() // (chunk * partitions))):
        part = spark.read.schema(StructType([keys.schema[key_column]])).parquet(f"{due}/chunk={i}")
        rows = _ask(part.repartition(partitions), fetch, schema, key_column, **options)
        rows.write.mode("append").parquet(journal)
    stored = read_if_exists(spark, journal)
    return spark.createDataFrame([], schema) if stored is None else spark.read.schema(schema).parquet(journal)


def directory_failure(key: str, exc: BaseException) -> dict[str, Any]:
    """A failed directory call: null status and body, so the code gets status ``retry``."""
    return {"http_status": None, "body": None, "fetched_at": datetime.now(timezone.utc)}


def geocoder_failure(key: str, exc: BaseException) -> dict[str, Any]:
    """A failed geocoder call: ``geo_failed`` true, so the hit goes back to ``retry``."""
    return {"geo_lat": None, "geo_lon": None, "geo_failed": True, "fetched_at": datetime.now(timezone.utc)}


# The failure row of each response table, by its key column.
_FAILURES = {"request_code": directory_failure, "geo_query": geocoder_failure}


__all__ = [
    "GEO_RESULTS",
    "LOOKUP_RESPONSES",
    "directory_failure",
    "fetch_lookups",
    "fetch_with_journal",
    "geocoder_failure",
]
