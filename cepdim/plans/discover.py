"""Discovery of pending codes: codes of source tables that neither target holds yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.functions.codes import ascii_digit_count, code_text, is_kept_code, normalize_code
from cepdim.operators.discovery import exclude_seen, first_codes
from cepdim.operators.filters import drop_null_code, kept_codes, kept_or_null
from cepdim.operators.seen_codes import drop_seen
from cepdim.sources.codes import read_codes, read_source_codes
from cepdim.sources.targets import read_seen_keys


def pending_codes(
    source: DataFrame,
    addresses: DataFrame,
    rejects: DataFrame,
    column: str = "postal_code",
    limit: int | None = None,
    limit_first: bool = False,
) -> DataFrame:
    """Distinct normalised codes of ``column`` that neither target holds.

    Every row counts; spellings of one code collapse into one row.  Stored keys
    are compared exactly as stored, by a bitmap that removes known codes during the scan.  ``limit`` keeps the smallest codes after
    the exclusions; with ``limit_first`` it is applied before them instead, as
    the older discovery did (so seen codes can use up the whole limit).
    """
    if limit is not None and limit_first:
        codes = kept_codes(read_codes(source, column)).select("zipcode").distinct()
        return exclude_seen(first_codes(codes, limit), addresses, rejects)
    codes = drop_seen(kept_or_null(read_codes(source, column)).select("zipcode"), addresses, rejects)
    pending = drop_null_code(codes.distinct())
    if limit is not None:
        pending = first_codes(pending, limit)
    return pending


def code_owner(source: DataFrame, catalog: DataFrame, addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """The pending set of a scheduled refresh over every active catalog source.

    One row per pending code with the source that owns it (the smallest
    ``source_rank`` holding it, on ties the first by name) and ``n_sources``, the number of active sources
    holding it.  All sources are read in one scan of ``source``.
    """
    return owned_codes(read_source_codes(source, catalog), addresses, rejects)


def owned_codes(raw: DataFrame, addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """``code_owner`` for codes already read: ``table_origin, source_rank, raw_code``."""
    rows = kept_or_null(raw).select("zipcode", "source_rank", "table_origin")
    owners = drop_seen(rows, addresses, rejects).distinct().groupBy("zipcode").agg(
        F.min(F.struct("source_rank", "table_origin")).alias("owner"), F.count(F.lit(1)).alias("n_sources")
    )
    return drop_null_code(owners).select("zipcode", "owner.table_origin", "owner.source_rank", "n_sources")


def pending_by_source(source: DataFrame, catalog: DataFrame, addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """Pending codes per active source, as each source's own daily run would see them.

    One row per ``(table_origin, zipcode)`` with the source's rank and the number
    of its rows giving the code.
    """
    kept = kept_or_null(read_source_codes(source, catalog))
    pending = drop_seen(kept.select("table_origin", "source_rank", "zipcode"), addresses, rejects)
    per_source = pending.groupBy("table_origin", "source_rank", "zipcode").agg(F.count(F.lit(1)).alias("rows"))
    return drop_null_code(per_source).select("table_origin", "zipcode", "source_rank", "rows")


def pending_codes_by_first_day(
    source: DataFrame, catalog: DataFrame, addresses: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Per active source and UTC day: how many of its pending codes a row first carried on that day.

    Every row giving a code counts, in any spelling and however late it arrived.
    """
    rows = kept_or_null(read_source_codes(source, catalog, keep=["updated_at"]))
    unseen = drop_seen(rows.select("table_origin", "source_rank", "zipcode", "updated_at"), addresses, rejects)
    first = unseen.groupBy("table_origin", "source_rank", "zipcode").agg(F.min("updated_at").alias("first_seen"))
    pending = drop_null_code(first)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first_seen") / 86_400).cast("int"))
    return pending.groupBy("table_origin", day.alias("first_day")).agg(F.count(F.lit(1)).alias("codes"))


def source_code_profile(
    source: DataFrame, addresses: DataFrame, rejects: DataFrame, column: str = "postal_code"
) -> DataFrame:
    """Per source table: rows, null rows, dropped rows, truncated rows, distinct and pending codes.

    Rows are first reduced to one row per (origin, kept code), with every
    dropped row of an origin folded into a single null-code row, so the later
    join against the seen keys works on distinct codes only.
    """
    return _code_profile(read_codes(source, column), ["table_origin"], addresses, rejects)


def source_code_profile_by_column(
    source: DataFrame, addresses: DataFrame, rejects: DataFrame, columns: list[str]
) -> DataFrame:
    """The profile of ``source_code_profile`` for every column in ``columns``, in one scan.

    Each source row is unpivoted into one ``(code_column, raw_code)`` pair per
    column, so the sources are read once however many columns are compared;
    the result has one row per (origin, column), to choose the column a source
    should be read from.
    """
    missing = [c for c in columns if c not in source.columns]
    if missing:
        raise ValueError(f"source has no columns {missing}; columns are {source.columns}")
    pairs = [
        F.struct(F.lit(c).alias("code_column"), code_text(c, source.schema[c].dataType).alias("raw_code"))
        for c in dict.fromkeys(columns)
    ]
    raw = source.select("table_origin", F.explode(F.array(*pairs)).alias("pair")).select(
        "table_origin", "pair.code_column", "pair.raw_code"
    )
    return _code_profile(raw, ["table_origin", "code_column"], addresses, rejects)


def _code_profile(raw: DataFrame, keys: list[str], addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    code = normalize_code(F.col("raw_code"))
    kept = is_kept_code(code)
    per_code = raw.select(
        *keys,
        F.when(kept, code).alias("zipcode"),
        F.col("raw_code").isNull().alias("is_null"),
        (~F.coalesce(kept, F.lit(False))).alias("dropped"),
        (F.coalesce(kept, F.lit(False)) & (ascii_digit_count(F.col("raw_code")) > 8)).alias("truncated"),
    ).groupBy(*keys, "zipcode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_rows"),
        F.count(F.when(F.col("dropped"), 1)).alias("dropped_rows"),
        F.count(F.when(F.col("truncated"), 1)).alias("truncated_rows"),
    )
    seen = read_seen_keys(addresses, rejects).select("zipcode", F.lit(True).alias("seen"))
    marked = per_code.join(seen, "zipcode", "left")
    return marked.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("null_rows").alias("null_rows"),
        F.sum("dropped_rows").alias("dropped_rows"),
        F.sum("truncated_rows").alias("truncated_rows"),
        F.count("zipcode").alias("distinct_codes"),
        F.count(F.when(F.col("zipcode").isNotNull() & F.col("seen").isNull(), 1)).alias("pending_codes"),
    )


def source_coverage(source: DataFrame, addresses: DataFrame, rejects: DataFrame, column: str = "postal_code") -> DataFrame:
    """Per source table: kept rows split into known, rejected and pending rows.

    A row is known when its code is an address key, rejected when it is only a
    reject key, and pending otherwise; the three always add up to ``kept_rows``.
    """
    rows = kept_or_null(read_codes(source, column))
    per_code = rows.groupBy("table_origin", "zipcode").agg(F.count(F.lit(1)).alias("n"))
    marked = per_code.join(read_seen_keys(addresses, rejects), "zipcode", "left")
    kept = F.col("zipcode").isNotNull()
    in_addr = F.coalesce(F.col("in_addresses"), F.lit(False))
    in_rej = F.coalesce(F.col("in_rejects"), F.lit(False))
    counts = marked.groupBy("table_origin").agg(
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("kept_rows"),
        F.coalesce(F.sum(F.when(kept & in_addr, F.col("n"))), F.lit(0)).alias("known_rows"),
        F.coalesce(F.sum(F.when(kept & ~in_addr & in_rej, F.col("n"))), F.lit(0)).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(kept & ~in_addr & ~in_rej, F.col("n"))), F.lit(0)).alias("pending_rows"),
    )
    return counts.where(F.col("kept_rows") > 0).withColumn("known_share", F.col("known_rows") / F.col("kept_rows"))


def pending_count_estimate(
    source: DataFrame, addresses: DataFrame, rejects: DataFrame, column: str = "postal_code"
) -> DataFrame:
    """Per source, the number of distinct pending codes and of rows, to size lookup budgets.

    Rows are reduced to one per (origin, kept code) before the join with the seen
    keys, so the codes are distinct by then and their exact count costs no more than
    a sketch would.  Origins without a kept row are left out.
    """
    code = normalize_code(F.col("raw_code"))
    per_code = read_codes(source, column).select(
        "table_origin", F.when(is_kept_code(code), code).alias("zipcode")
    ).groupBy("table_origin", "zipcode").agg(F.count(F.lit(1)).alias("n"))
    seen = read_seen_keys(addresses, rejects).select("zipcode", F.lit(True).alias("seen"))
    marked = per_code.join(seen, "zipcode", "left")
    pending = F.when(F.col("zipcode").isNotNull() & F.col("seen").isNull(), F.col("zipcode"))
    return (
        marked.groupBy("table_origin")
        .agg(
            F.count(pending).cast("double").alias("pending_estimate"),
            F.sum("n").alias("rows"),
            F.count("zipcode").alias("_kept"),
        )
        .where(F.col("_kept") > 0)
        .select("table_origin", "pending_estimate", "rows")
    )
