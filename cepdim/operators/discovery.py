"""Discovery: distinct codes, exclusion of keys already seen, the first N codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_codes(kept: DataFrame) -> DataFrame:
    """``zipcode, rows``: one row per distinct kept code and the number of rows giving it.

    The count is a hash aggregate with a partial step in every task, so a code
    held by a large share of the rows is combined before the shuffle.
    """
    return kept.groupBy("zipcode").agg(F.count(F.lit(1)).alias("rows"))


def _keys(table: DataFrame) -> DataFrame:
    return table.select("zipcode").where(F.col("zipcode").isNotNull())


def exclude_known(codes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Codes that are not a stored key of the address dimension (exact text match)."""
    return codes.join(_keys(addresses), "zipcode", "left_anti")


def exclude_rejected(codes: DataFrame, rejects: DataFrame) -> DataFrame:
    """Codes that are not a stored key of the reject table, which acts as a negative cache."""
    return codes.join(_keys(rejects), "zipcode", "left_anti")


def exclude_seen(codes: DataFrame, addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """Codes that are a key of neither target, in a single anti join against both key sets."""
    return codes.join(_keys(addresses).unionByName(_keys(rejects)), "zipcode", "left_anti")


def first_codes(codes: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` smallest codes in string order (a top-k: each task keeps its own ``n`` first)."""
    return codes.orderBy("zipcode").limit(n)
