"""Working off the request log: table requests become code lists, and code lists are loaded."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.operators.batches import BATCH_SIZE, assign_batches
from cepdim.operators.discovery import exclude_seen
from cepdim.operators.filters import drop_null_code, kept_codes, kept_or_null
from cepdim.plans.load import LoadResult, listed_codes, load_outcomes, stage, stage_unusable
from cepdim.plans.resolve import resolve_codes
from cepdim.session import broadcast_if_small, materialize, new_work_dir
from cepdim.sources.codes import code_choice
from cepdim.sources.messages import JSON_CONTENT_TYPE, code_lists, route_requests
from cepdim.sources.targets import Target, read_seen_keys

# Columns of the source rows that a table request may name.
CODE_COLUMNS = ("postal_code", "delivery_code", "postal_code_num")
# Eight digits give at most this many codes, and so batches, for one request.
_MOST_BATCHES = 10**8


def _named_column():
    """The code column that a request names in any letter case; null if there is none."""
    named = F.lit(None).cast("string")
    for column in CODE_COLUMNS:
        named = F.when(F.lower("code_column") == column, F.lit(column)).otherwise(named)
    return named


def table_requests(log: DataFrame) -> DataFrame:
    """``request_id, received_at, table_origin, code_column``: the earliest request for every table and column."""
    routed = route_requests(log).where(F.col("kind") == "table_request")
    known = routed.select("msg_id", "received_at", "table_origin", _named_column().alias("code_column")).where(
        F.col("code_column").isNotNull()
    )
    first = first_by(known, ["table_origin", "code_column"], [F.col("received_at"), F.col("msg_id")])
    return first.withColumnRenamed("msg_id", "request_id")


def unknown_columns(log: DataFrame) -> DataFrame:
    """``msg_id, table_origin, code_column`` of the table requests that name no code column."""
    routed = route_requests(log).where(F.col("kind") == "table_request")
    return routed.where(_named_column().isNull()).select("msg_id", "table_origin", "code_column")


def requested_codes(requests: DataFrame, source: DataFrame, addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """``request_id, zipcode``: the pending codes of every requested table, in one scan of ``source``."""
    wanted = requests.select("request_id", "table_origin", "code_column")
    raw = (
        source.select("table_origin", *CODE_COLUMNS)
        .join(broadcast_if_small(wanted), "table_origin")
        .select("request_id", code_choice(source, "code_column", list(CODE_COLUMNS)).alias("raw_code"))
    )
    codes = drop_null_code(kept_or_null(raw).select("request_id", "zipcode").distinct())
    return exclude_seen(codes, addresses, rejects).select("request_id", "zipcode")


def dispatch_requests(
    log: DataFrame, source: DataFrame, addresses: DataFrame, rejects: DataFrame, size: int = BATCH_SIZE
) -> DataFrame:
    """The pending codes of every requested table as code-list messages of ``size`` codes.

    One row per message: its request, table, column, batch number and codes, and the columns
    ``msg_id, received_at, content_type, body`` of a request log.  New ids follow the
    largest one in ``log``.
    """
    requests = table_requests(log)
    # One row for each table and column, so a single task can number them.
    requests = materialize(
        requests.withColumn("number", F.row_number().over(Window.orderBy("request_id"))), "table-requests"
    )
    last = log.agg(F.max("msg_id")).first()[0] or 0
    batched = assign_batches(requested_codes(requests, source, addresses, rejects), size, group="request_id")
    packed = batched.groupBy("request_id", "batch_id").agg(F.sort_array(F.collect_list("zipcode")).alias("codes"))
    body = F.to_json(F.struct(F.col("table_origin").alias("tabela_origem"), F.col("codes").alias("ceps")))
    return packed.join(requests, "request_id").select(
        "request_id",
        "table_origin",
        "code_column",
        "batch_id",
        "codes",
        (F.lit(last) + F.col("number").cast("long") * _MOST_BATCHES + F.col("batch_id")).alias("msg_id"),
        "received_at",
        F.lit(JSON_CONTENT_TYPE).alias("content_type"),
        body.alias("body"),
    )


def handle_requests(
    spark: SparkSession,
    log: DataFrame,
    source: DataFrame,
    responses: DataFrame,
    geocodes: DataFrame,
    addresses: Target,
    rejects: Target,
    run_ts: datetime | str | None = None,
    work_dir: str | None = None,
) -> LoadResult:
    """Load the pending codes of all requested tables and the codes of all posted lists at once.

    A code belongs to the earliest message that lists it.  Messages that cannot be used
    are written to ``quarantined_messages`` in the work folder, with the reason.
    """
    started = time.time()
    work_dir = work_dir or new_work_dir(spark, "handle-requests")
    stage_unusable(log, f"{work_dir}/quarantined_messages")
    stage(unknown_columns(log), f"{work_dir}/unknown_columns")
    requests = materialize(table_requests(log), "table-requests")
    asked = requested_codes(requests, source, addresses.read(spark), rejects.read(spark)).join(requests, "request_id")
    asked = asked.select("zipcode", "table_origin", "received_at", F.col("request_id").alias("msg_id"))
    codes = first_by(
        asked.unionByName(listed_codes(log, keep_order=True)), ["zipcode"], [F.col("received_at"), F.col("msg_id")]
    )
    outcomes = resolve_codes(codes.select("zipcode", "table_origin"), responses, geocodes, run_ts)
    return load_outcomes(spark, outcomes, addresses, rejects, run_ts, work_dir, started)


def message_outcomes(log: DataFrame, addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """For every posted code list: its distinct codes, and how many are known, rejected or unhandled."""
    lists = code_lists(log)
    elements = kept_codes(lists.select("msg_id", F.explode("ceps").alias("raw_code")))
    marked = elements.select("msg_id", "zipcode").distinct().join(read_seen_keys(addresses, rejects), "zipcode", "left")
    known, rejected = F.coalesce("in_addresses", F.lit(False)), F.coalesce("in_rejects", F.lit(False))
    counts = marked.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(known).alias("known_codes"),
        F.count_if(~known & rejected).alias("rejected_codes"),
        F.count_if(~known & ~rejected).alias("unhandled_codes"),
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]]
    return lists.select("msg_id", "table_origin").join(counts, "msg_id", "left").select("msg_id", "table_origin", *numbers)
