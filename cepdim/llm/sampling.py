"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key``, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def is_sampled(key: str, size: int, count: Column) -> Column:
    """Whether a row is one of about ``size`` among ``count``, or of all if there are fewer, by the hash of ``key``."""
    place = F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(_RANGE))
    return (count <= size) | (place < F.floor(F.lit(size) / count * _RANGE))


def bounded_sample(rows: DataFrame, key: str, size: int, count: int | None = None) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, chosen by the hash of ``key``."""
    count = rows.count() if count is None else count
    return rows if count <= size else rows.where(is_sampled(key, size, F.lit(count)))
