"""Exclusion of codes already seen, by a bitmap that is tested while the source is scanned.

A code has eight digits, so one bit for each of the 10^8 possible codes takes 12.5 MB, and under 20 MB
as a table, however many keys the targets hold.  The bitmap goes to every task, and rows with a
seen code leave before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each row of the bitmap has so many numbers of 64 bits.
WORDS = 8


def seen_bitmap(*targets: DataFrame) -> DataFrame:
    """A bit for every eight-digit ``zipcode`` of the targets: ``block`` and eight numbers, at most 195,313 rows.

    Keys are taken as stored.  One that is null or not eight digits, such as a code without its
    leading zero, equals no normalised code and is left out.
    """
    keys = targets[0].select("zipcode")
    for target in targets[1:]:
        keys = keys.unionByName(target.select("zipcode"))
    code = F.when(F.col("zipcode").rlike(r"^[0-9]{8}\z"), F.col("zipcode")).cast("int")
    codes = keys.where(F.col("zipcode").isNotNull()).select(code.alias("code"))
    bit = F.expr("shiftleft(1L, code & 63)")
    return codes.groupBy(_block(F.col("code")).alias("block")).agg(
        *[F.bit_or(F.when(_word(F.col("code")) == i, bit)).alias(f"word{i}") for i in range(WORDS)]
    )


def _block(code: Column) -> Column:
    return F.shiftright(code, 9)


def _word(code: Column) -> Column:
    return F.shiftright(code, 6).bitwiseAND(WORDS - 1)


def drop_seen(rows: DataFrame, *targets: DataFrame) -> DataFrame:
    """``rows`` without those whose normalised ``zipcode`` is a key of any of the targets.  Null codes stay."""
    joined, is_seen = _looked_up(rows, "left", *targets)
    return joined.where(~F.coalesce(is_seen, F.lit(False))).select(*rows.columns)


def keep_seen(rows: DataFrame, *targets: DataFrame) -> DataFrame:
    """Those of ``rows`` whose normalised ``zipcode`` is a key of any of the targets."""
    joined, is_seen = _looked_up(rows, "inner", *targets)
    return joined.where(is_seen).select(*rows.columns)


def _looked_up(rows: DataFrame, how: str, *targets: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` with their part of the bitmap, and whether it holds their code."""
    bitmap = seen_bitmap(*targets)
    bitmap = bitmap.withColumnsRenamed({name: f"_seen_{name}" for name in bitmap.columns})
    code = F.col("zipcode").cast("int")
    word = F.get(F.array(*[f"_seen_word{i}" for i in range(WORDS)]), _word(code))
    is_seen = F.getbit(word, code.bitwiseAND(63)) == 1
    return rows.join(F.broadcast(bitmap), _block(code) == F.col("_seen_block"), how), is_seen
