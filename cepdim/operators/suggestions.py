"""Known codes that a rejected one was probably meant to be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.functions.codes import CODE_LENGTH
from cepdim.operators.filters import kept_codes
from cepdim.operators.seen_codes import drop_seen, keep_seen


def suggest_codes(rejects: DataFrame, addresses: DataFrame) -> DataFrame:
    """``zipcode, suggested_code, difference, suggestions``: address keys one typing error away from a reject.

    The error is another digit in one place (``digit``) or two neighbouring digits swapped
    (``swap``).  ``suggestions`` counts the codes that fit the same reject.  Rejected codes are
    normalised first, and those that the dimension holds are left out.  Every code has 79
    neighbours at most; a bitmap of the address keys tests them where they are made, so
    only those that exist are shuffled.
    """
    codes = kept_codes(rejects.select(F.col("zipcode").alias("raw_code"))).select("zipcode").distinct()
    unknown = drop_seen(codes, addresses).withColumnRenamed("zipcode", "rejected")
    code = F.col("rejected")
    places = F.sequence(F.lit(1), F.lit(CODE_LENGTH))
    digits = F.sequence(F.lit(0), F.lit(9))
    typed = F.flatten(
        F.transform(places, lambda at: F.transform(digits, lambda d: F.overlay(code, d.cast("string"), at, F.lit(1))))
    )
    swapped = F.transform(
        F.sequence(F.lit(1), F.lit(CODE_LENGTH - 1)),
        lambda at: F.overlay(code, F.reverse(F.substring(code, at, F.lit(2))), at, F.lit(2)),
    )
    neighbours = F.map_from_arrays(F.array(F.lit("digit"), F.lit("swap")), F.array(typed, swapped))
    tried = (
        unknown.select("rejected", F.explode(neighbours).alias("difference", "codes"))
        .select("rejected", "difference", F.explode("codes").alias("zipcode"))
        .where("zipcode != rejected")
    )
    return keep_seen(tried, addresses).select(
        F.col("rejected").alias("zipcode"),
        F.col("zipcode").alias("suggested_code"),
        "difference",
        F.count(F.lit(1)).over(Window.partitionBy("rejected")).alias("suggestions"),
    )
