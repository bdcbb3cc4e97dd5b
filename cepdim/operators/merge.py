"""Insert-if-absent rows for the two targets: which rows a load appends.

These functions only compute the rows; ``plans.load`` stages and appends them.
Existing rows never change, the first write of a key wins, and merging the same
input twice inserts nothing the second time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.functions.address import null_marker
from cepdim.functions.stamps import ingestion_stamps
from cepdim.schemas import ADDRESS_COLUMNS, REJECT_COLUMNS


def new_addresses(found: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Address rows to insert: one per returned ``zipcode`` that the dimension lacks.

    ``found`` holds resolved rows (``request_code`` plus the 11 dimension
    columns).  Null keys are dropped.  When several requests return the same
    code, the request equal to the code wins, then the smallest request code.
    The result keeps ``request_code`` so callers can tell which request was stored.
    """
    rows = found.select("request_code", *ADDRESS_COLUMNS).where(F.col("zipcode").isNotNull())
    winners = first_by(
        rows, ["zipcode"], [F.col("request_code") != F.col("zipcode"), F.col("request_code")]
    )
    return winners.join(existing_keys, "zipcode", "left_anti").select(*ADDRESS_COLUMNS, "request_code")


def new_rejects(not_found: DataFrame, existing_keys: DataFrame, run_ts: datetime | str | None) -> DataFrame:
    """Reject rows to insert: the requested code, its origin and the run's stamps.

    The reject key is the code that was asked for.  Null keys are dropped, the
    origin text ``None`` becomes null, and a key already in the reject table is
    skipped.  Repeated keys keep the smallest origin.
    """
    day, hour = ingestion_stamps(run_ts)
    rows = not_found.select(
        F.col("request_code").alias("zipcode"), null_marker(F.col("table_origin")).alias("table_origin")
    ).where(F.col("zipcode").isNotNull())
    one = first_by(rows, ["zipcode"], [F.col("table_origin")])
    return one.join(existing_keys, "zipcode", "left_anti").select("zipcode", "table_origin", day, hour).select(
        *REJECT_COLUMNS
    )
