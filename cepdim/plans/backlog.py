"""Working off the pending set in rounds of a fixed size, as a daily schedule does.

A scheduled run handles at most 2,000 codes.  ``drain_backlog`` replays such a schedule: each
round takes the smallest codes not attempted yet, resolves them and appends the new rows.

The pending set and the outcome of every code depend only on the recorded responses, so the whole
schedule is planned at once: codes are numbered in order, and the number gives the round.
One thing links the rounds.  A hit can return another code, and if that one's turn comes in a later
round, it is in the dimension by then and is never attempted.  Only codes in such links are
followed one by one; all other work is spread out, and the number of jobs is the same for any backlog.

The plan is stored before anything is appended, and a marker after it, so a stopped run resumes with the
first unfinished round against the targets' actual keys.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.functions.address import null_marker
from cepdim.functions.stamps import ingestion_stamps
from cepdim.operators.merge import new_rejects
from cepdim.operators.numbering import number_in_order
from cepdim.plans.discover import code_owner
from cepdim.plans.load import stage
from cepdim.plans.resolve import RESOLVED_COLUMNS, resolve_codes
from cepdim.schemas import ADDRESS_COLUMNS
from cepdim.session import materialize, new_work_dir, read_if_exists
from cepdim.sources.targets import Target

log = logging.getLogger(__name__)

def hidden_codes(resolved: DataFrame, n: int) -> DataFrame:
    """``request_code`` of the codes that are in the dimension before their turn in rounds of ``n`` codes.

    ``resolved`` has ``request_code``, ``status``, ``zipcode`` and ``number``, the place of the code among all.
    Whether a code is hidden moves all later ones, so the links between two pending codes are
    followed in order by one task.  It reads only the codes at their ends, and holds those still to come.
    """
    links = resolved.where((F.col("status") == "found") & (F.col("zipcode") > F.col("request_code")))
    links = links.select("request_code", F.col("zipcode").alias("returned"))
    links = links.join(resolved.select(F.col("request_code").alias("returned")), "returned", "left_semi")
    ends = links.select("request_code", "returned").unionByName(
        links.select(F.col("returned").alias("request_code"), F.lit(None).cast("string").alias("returned"))
    )
    ends = ends.groupBy("request_code").agg(F.max("returned").alias("returned"))
    in_order = ends.join(resolved.select("request_code", "number"), "request_code").repartition(1).sortWithinPartitions("number")
    return in_order.select("request_code", "returned", "number").mapInPandas(
        lambda frames: _follow(frames, n), "request_code string"
    )


def _follow(frames: Iterable[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    stored_in: dict[str, int] = {}  # the round that stores a code whose turn is still to come
    hidden = 0
    for frame in frames:
        found = []
        for code, returned, number in zip(frame["request_code"], frame["returned"], frame["number"]):
            in_round = (number - hidden - 1) // n
            if stored_in.pop(code, in_round) < in_round:
                hidden += 1
                found.append(code)
            elif returned is not None:
                stored_in.setdefault(returned, in_round)
        yield pd.DataFrame({"request_code": pd.Series(found, dtype="object")})


def plan_rounds(resolved: DataFrame, n: int) -> DataFrame:
    """The attempted rows of ``resolved`` with the ``round`` of each, from 1."""
    numbered = materialize(number_in_order(resolved, "request_code", "number"), "numbered-codes")
    hidden = materialize(hidden_codes(numbered, n), "hidden-codes")
    attempted = numbered.drop("number").join(hidden, "request_code", "left_anti")
    turn = number_in_order(attempted, "request_code", "number")
    return turn.withColumn("round", F.floor((F.col("number") - 1) / n).cast("int") + 1).drop("number")


def _load_rounds(
    spark: SparkSession, rounds: DataFrame, addresses: Target, rejects: Target, run_ts: datetime | str | None, work_dir: str
) -> None:
    """Append the rows of ``rounds``: an address belongs to the first round that finds it."""
    first = first_by(
        rounds.where((F.col("status") == "found") & F.col("zipcode").isNotNull()).select("request_code", "round", *ADDRESS_COLUMNS),
        ["zipcode"],
        [F.col("round"), F.col("request_code") != F.col("zipcode"), F.col("request_code")],
    )
    new = first.join(addresses.keys(spark), "zipcode", "left_anti").select("request_code", F.lit("address").alias("target"))
    missed = new_rejects(rounds.where(F.col("status") == "not_found"), rejects.keys(spark), run_ts)
    decisions = stage(
        new.unionByName(missed.select(F.col("zipcode").alias("request_code"), F.lit("reject").alias("target"))), work_dir
    )
    decided = rounds.join(decisions, "request_code")
    day, hour = ingestion_stamps(run_ts)
    rejects.append(
        decided.where(F.col("target") == "reject").select(
            F.col("request_code").alias("zipcode"), null_marker(F.col("table_origin")).alias("table_origin"), day, hour
        )
    )
    addresses.append(decided.where(F.col("target") == "address").select(*ADDRESS_COLUMNS))


def drain_backlog(
    spark: SparkSession,
    source: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    geocodes: DataFrame,
    addresses: Target,
    rejects: Target,
    work_dir: str,
    n: int = 2000,
    run_ts: datetime | str | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """Attempt the pending set in rounds of at most ``n`` codes until none is left.

    Returns one row per attempted code: ``zipcode`` (requested), ``table_origin``
    (owner), ``round`` and ``status``.  A code that another code's inserted
    address hides before its turn is never attempted.  The rows of all rounds are appended together.
    ``max_rounds`` stops after so many rounds; call again with the same ``work_dir`` and ``n`` to go
    on there, or to resume a stopped run.
    """
    planned = read_if_exists(spark, f"{work_dir}/planned")
    if planned is None or planned.isEmpty():
        pending = code_owner(source, catalog, addresses.read(spark), rejects.read(spark))
        resolved = resolve_codes(pending, responses, geocodes, run_ts).select(*RESOLVED_COLUMNS)
        rounds = plan_rounds(resolved, n)
        stage(rounds, f"{work_dir}/rounds", mode="overwrite")
        planned = stage(spark.createDataFrame([(n,)], "codes_per_round int"), f"{work_dir}/planned", mode="overwrite")
    if planned.first()[0] != n:
        raise ValueError(f"the stored rounds have {planned.first()[0]} codes, not {n}")
    rounds = spark.read.parquet(f"{work_dir}/rounds")

    done = read_if_exists(spark, f"{work_dir}/done")
    finished = (done.agg(F.max("finished")).first()[0] if done is not None else None) or 0
    last = rounds.agg(F.max("round")).first()[0] or 0
    until = last if max_rounds is None else min(last, finished + max_rounds)
    if until > finished:
        log.info("loading rounds %d to %d of %d", finished + 1, until, last)
        due = rounds.where(F.col("round").between(finished + 1, until))
        _load_rounds(spark, due, addresses, rejects, run_ts, new_work_dir(spark, "inserts"))
        spark.createDataFrame([(until,)], "finished int").write.mode("append").parquet(f"{work_dir}/done")
    return rounds.where(F.col("round") <= until).select(
        F.col("request_code").alias("zipcode"), "table_origin", "round", "status"
    )
