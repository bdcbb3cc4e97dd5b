"""Incremental discovery of pending codes while source rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cepdim.streaming import exact_glob

from cepdim.operators.filters import kept_codes
from cepdim.sources.codes import read_codes
from cepdim.sources.targets import seen_keys


def pending_codes_stream(
    spark: SparkSession,
    source_path: str,
    source_schema: StructType,
    addresses: DataFrame,
    rejects: DataFrame,
    out_dir: str,
    checkpoint: str,
    column: str = "postal_code",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that writes every new pending code once to ``out_dir``.

    Source rows are read as a Parquet file stream with a fixed schema.  Each
    value is normalised and kept like in batch discovery, codes held by either
    target (a static snapshot for the run) are dropped by a stream-static anti
    join, and ``dropDuplicates`` keeps one row per code across micro-batches in
    the state store.  The Parquet file sink and the checkpoint make the output
    exactly-once: restarting after a stop emits no code twice.
    """
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(exact_glob(source_path))
    codes = kept_codes(read_codes(rows, column)).select("zipcode")
    new = codes.join(seen_keys(addresses, rejects), "zipcode", "left_anti").dropDuplicates(["zipcode"])
    writer = (
        new.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
