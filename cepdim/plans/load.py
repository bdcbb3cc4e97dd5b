"""Load jobs: resolve codes and append new rows to the two insert-only targets.

Every load follows the same steps:

1. compute the outcome of each code (``resolve_codes``) and stage it as Parquet
   in the run's work folder, because a frame that is anti-joined against a
   target would re-evaluate to nothing once its rows are appended;
2. compute and stage the rows to insert into each target;
3. append the reject rows, then the address rows.

Both appends are insert-if-absent, so a second run appends nothing.  Rejects go
first because they only remove not-found codes from the next pending set,
which never changes any address row; so a rerun after a stop between the two
appends inserts exactly the address rows the stopped run would have.  (The
other order could hide a not-found code behind an address that another code
returned.)  The targets must have one writer at a time.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.functions.address import null_marker
from cepdim.functions.stamps import ingestion_stamps
from cepdim.operators.filters import drop_null_code, kept_or_null
from cepdim.operators.merge import new_addresses, new_rejects
from cepdim.plans.discover import code_owner, pending_codes
from cepdim.plans.resolve import RESOLVED_COLUMNS, resolve_codes
from cepdim.schemas import ADDRESS_COLUMNS, STATUSES
from cepdim.session import new_work_dir
from cepdim.sources.messages import explode_code_lists, route_requests, unloaded_reason
from cepdim.sources.targets import Target

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """What a load did.

    ``codes`` has one row per handled code (``zipcode`` is the requested code)
    with ``table_origin, status, inserted``; the ``inserted_*`` frames are the
    rows appended to each target; ``summary`` is the one-row ``run_summary``.
    All frames are read back from the run's work folder.
    """

    codes: DataFrame
    inserted_addresses: DataFrame
    inserted_rejects: DataFrame
    summary: DataFrame
    work_dir: str


def stage(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return it read back (a fixed copy that cuts lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_unusable(messages: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``msg_id, reason, body`` of the messages that no loader can use to ``path``."""
    held = unloaded_reason(route_requests(messages)).where(F.col("reason").isNotNull())
    return stage(held.select("msg_id", "reason", "body"), path, mode)


def _status_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("codes"), *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES]]


def stage_counted(outcomes: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``outcomes`` written to ``path`` and read back, and one row with their counts, taken while they were written."""
    seen = Observation("outcomes")
    staged = stage(outcomes.observe(seen, *_status_counts()), path)
    names = ["codes", *STATUSES]
    counts = tuple(seen.get[name] for name in names)
    return staged, outcomes.sparkSession.createDataFrame([counts], ", ".join(f"{name} long" for name in names))


def run_summary(outcomes: DataFrame, started: float, ended: float) -> DataFrame:
    """One row: code count, count per status, elapsed seconds and minutes, mean seconds per code."""
    return timed_summary(outcomes.agg(*_status_counts()), started, ended)


def timed_summary(counts: DataFrame, started: float, ended: float) -> DataFrame:
    """``run_summary`` from the counts that ``stage_counted`` returns."""
    elapsed = float(ended - started)
    return counts.select(
        "codes",
        *STATUSES,
        F.lit(elapsed).alias("elapsed_seconds"),
        F.lit(elapsed / 60.0).alias("elapsed_minutes"),
        F.try_divide(F.lit(elapsed), F.col("codes").cast("double")).alias("mean_seconds_per_code"),
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Codes per ``(table_origin, status)`` pair that occurs."""
    return outcomes.groupBy("table_origin", "status").agg(F.count(F.lit(1)).alias("codes"))


def still_pending(outcomes: DataFrame) -> DataFrame:
    """Codes a load of ``outcomes`` leaves in neither target, with ``reason``.

    ``retry`` and ``malformed`` for those statuses, ``other_code`` for a hit
    whose address row is keyed by another code.  A code that another request
    returns as its address key ends up in the dimension and is not listed.
    Each outcome row is read once: it contributes its requested code and, for a
    hit, the key it stores, and one aggregate per code brings the two together.
    """
    entries = F.array(
        F.struct(F.col("request_code").alias("code"), F.lit(False).alias("stored"),
                 F.col("table_origin").alias("origin"), F.col("status").alias("status")),
        F.struct(F.when(F.col("status") == "found", F.col("zipcode")).alias("code"), F.lit(True).alias("stored"),
                 F.lit(None).cast("string").alias("origin"), F.lit(None).cast("string").alias("status")),
    )
    flat = outcomes.select(F.explode(entries).alias("e")).select("e.*").where(F.col("code").isNotNull())
    per_code = flat.groupBy("code").agg(
        F.max("stored").alias("stored"),
        F.max(F.when(~F.col("stored"), F.struct("origin", "status"))).alias("request"),
    )
    left = per_code.where(F.col("request").isNotNull() & ~F.col("stored") & (F.col("request.status") != "not_found"))
    reason = F.when(F.col("request.status") == "found", F.lit("other_code")).otherwise(F.col("request.status"))
    return left.select(F.col("code").alias("zipcode"), F.col("request.origin").alias("table_origin"), reason.alias("reason"))


def load_outcomes(
    spark: SparkSession,
    outcomes: DataFrame,
    addresses: Target,
    rejects: Target,
    run_ts: datetime | str | None,
    work_dir: str,
    started: float | None = None,
) -> LoadResult:
    """Stage ``outcomes`` (rows of ``resolve_codes``), insert what is new into both targets.

    Two tables are staged: the outcomes, and the decision for each requested
    code that gets a row (``address`` under its returned key, or ``reject``).
    Both appends are then projections of the staged outcomes.
    """
    started = time.time() if started is None else started
    staged, counts = stage_counted(outcomes.select(*RESOLVED_COLUMNS), f"{work_dir}/outcomes")
    to_address = new_addresses(staged.where(F.col("status") == "found"), addresses.keys(spark))
    to_reject = new_rejects(staged.where(F.col("status") == "not_found"), rejects.keys(spark), run_ts)
    decisions = stage(
        to_address.select("request_code", F.lit("address").alias("target")).unionByName(
            to_reject.select(F.col("zipcode").alias("request_code"), F.lit("reject").alias("target"))
        ),
        f"{work_dir}/inserts",
    )
    decided = staged.join(decisions, "request_code", "left")
    addr_rows = decided.where(F.col("target") == "address").select(*ADDRESS_COLUMNS)
    day, hour = ingestion_stamps(run_ts)
    reject_rows = decided.where(F.col("target") == "reject").select(
        F.col("request_code").alias("zipcode"), null_marker(F.col("table_origin")).alias("table_origin"), day, hour
    )
    rejects.append(reject_rows)
    addresses.append(addr_rows)
    codes = decided.select(
        F.col("request_code").alias("zipcode"), "table_origin", "status", F.col("target").isNotNull().alias("inserted")
    )
    summary = timed_summary(counts, started, time.time())
    first = summary.first()
    log.info(
        "loaded %s codes in %.1f s (%s s per code): %s",
        first["codes"],
        first["elapsed_seconds"],
        first["mean_seconds_per_code"],
        {s: first[s] for s in STATUSES},
    )
    return LoadResult(codes, addr_rows, reject_rows, summary, work_dir)


def refresh(
    spark: SparkSession,
    source: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    geocodes: DataFrame,
    addresses: Target,
    rejects: Target,
    run_ts: datetime | str | None = None,
    limit: int | None = None,
    work_dir: str | None = None,
) -> LoadResult:
    """Scheduled refresh: discover the pending set of every active source, resolve and load it.

    Each code is owned by the earliest source (smallest rank) holding it, which
    is the origin recorded with a reject.  ``limit`` optionally keeps only the
    smallest pending codes.
    """
    started = time.time()
    work_dir = work_dir or new_work_dir(spark, "refresh")
    pending = code_owner(source, catalog, addresses.read(spark), rejects.read(spark))
    if limit is not None:
        pending = pending.orderBy("zipcode").limit(limit)
    outcomes = resolve_codes(pending, responses, geocodes, run_ts)
    return load_outcomes(spark, outcomes, addresses, rejects, run_ts, work_dir, started)


def refresh_table(
    spark: SparkSession,
    source: DataFrame,
    table_origin: str,
    column: str,
    responses: DataFrame,
    geocodes: DataFrame,
    addresses: Target,
    rejects: Target,
    run_ts: datetime | str | None = None,
    limit: int | None = None,
    work_dir: str | None = None,
) -> LoadResult:
    """One scheduled run for one source table and code column."""
    started = time.time()
    work_dir = work_dir or new_work_dir(spark, "refresh-table")
    rows = source.where(F.col("table_origin") == table_origin)
    pending = pending_codes(rows, addresses.read(spark), rejects.read(spark), column, limit=limit)
    outcomes = resolve_codes(pending.withColumn("table_origin", F.lit(table_origin)), responses, geocodes, run_ts)
    return load_outcomes(spark, outcomes, addresses, rejects, run_ts, work_dir, started)


def listed_codes(log_df: DataFrame, keep_order: bool = False) -> DataFrame:
    """Distinct kept codes of all usable code lists, each with the origin of its earliest message.

    Elements are normalised and filtered like source columns.  The origin is
    that of the earliest received message holding the code (ties: smallest
    ``msg_id``) and may be null.  ``keep_order`` also returns that message's
    ``received_at`` and ``msg_id``.
    """
    elements = kept_or_null(explode_code_lists(log_df)).select("zipcode", "received_at", "msg_id", "table_origin")
    first = drop_null_code(
        first_by(elements, ["zipcode"], [F.col("received_at"), F.col("msg_id"), F.col("table_origin")])
    )
    if keep_order:
        return first.select("zipcode", "table_origin", "received_at", "msg_id")
    return first.select("zipcode", "table_origin")


def load_code_lists(
    spark: SparkSession,
    log_df: DataFrame,
    responses: DataFrame,
    geocodes: DataFrame,
    addresses: Target,
    rejects: Target,
    run_ts: datetime | str | None = None,
    work_dir: str | None = None,
) -> LoadResult:
    """Resolve every code of the usable code-list messages and insert what is new.

    Listed codes are not checked against the targets first, so known and
    rejected codes are resolved again and a code can end up in both tables.
    Messages that cannot be used are written to ``quarantined_messages`` in the work
    folder, with the reason.
    """
    started = time.time()
    work_dir = work_dir or new_work_dir(spark, "load-code-lists")
    stage_unusable(log_df, f"{work_dir}/quarantined_messages")
    outcomes = resolve_codes(listed_codes(log_df), responses, geocodes, run_ts)
    return load_outcomes(spark, outcomes, addresses, rejects, run_ts, work_dir, started)
