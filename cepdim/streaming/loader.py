"""Incremental loading of code-list messages as they arrive in the request log."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cepdim.streaming import exact_glob

from cepdim.frames import first_by
from cepdim.operators.merge import new_addresses, new_rejects
from cepdim.plans.load import listed_codes, stage, stage_unusable
from cepdim.plans.resolve import RESOLVED_COLUMNS, resolve_codes
from cepdim.session import new_work_dir, read_if_exists
from cepdim.sources.messages import first_messages
from cepdim.sources.targets import Target

log = logging.getLogger(__name__)


class CodeListLoader:
    """``foreachBatch`` handler that loads each micro-batch of request messages.

    For every micro-batch: messages already handled by earlier micro-batches
    are skipped, the listed codes are resolved, and new address and reject
    rows are appended if absent.  Everything a micro-batch writes goes to
    folders named after its batch id and is overwritten when Spark replays the
    batch, and the appends check the targets' current keys, so a replay
    appends nothing twice.  The handled message ids are recorded last.
    The keys of the targets' snapshots, which never change, are stored once by their first digits,
    and each micro-batch only reads those that begin like its own codes.
    Messages that cannot be used are written to ``quarantined_messages``, with the reason.
    """

    def __init__(self, responses: DataFrame, geocodes: DataFrame, addresses: Target, rejects: Target,
                 work_dir: str, run_ts: datetime | str | None = None):
        self.responses = responses
        self.geocodes = geocodes
        self.addresses = addresses
        self.rejects = rejects
        self.work_dir = work_dir
        self.run_ts = run_ts
        self.snapshot_keys: dict[str, str] = {}

    def keys_near(self, target: Target, codes: DataFrame) -> DataFrame:
        """The keys of ``target`` that begin like one of ``codes``."""
        if target.path not in self.snapshot_keys:
            folder = new_work_dir(codes.sparkSession, "snapshot-keys")
            target.store_snapshot_keys(codes.sparkSession, folder)
            self.snapshot_keys[target.path] = folder
        return target.keys_near(codes, self.snapshot_keys[target.path])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = first_messages(batch)
        handled = read_if_exists(spark, f"{self.work_dir}/handled")
        if handled is not None:
            earlier = handled.where(F.col("batch") < batch_id).select("msg_id")
            messages = messages.join(earlier, "msg_id", "left_anti")
        messages = stage(messages, f"{self.work_dir}/messages/batch={batch_id}", mode="overwrite")
        stage_unusable(messages, f"{self.work_dir}/quarantined_messages/batch={batch_id}", mode="overwrite")
        codes = listed_codes(messages, keep_order=True)
        outcomes = resolve_codes(codes.select("zipcode", "table_origin"), self.responses, self.geocodes, self.run_ts)
        outcomes = outcomes.select(*RESOLVED_COLUMNS).join(
            codes.select(F.col("zipcode").alias("request_code"), "received_at", "msg_id"), "request_code"
        )
        outcomes = stage(outcomes, f"{self.work_dir}/outcomes/batch={batch_id}", mode="overwrite")
        found, missed = (outcomes.where(F.col("status") == status) for status in ("found", "not_found"))
        asked = missed.select(F.col("request_code").alias("zipcode"))
        addr_rows = stage(
            new_addresses(found, self.keys_near(self.addresses, found)),
            f"{self.work_dir}/new_addresses/batch={batch_id}",
            mode="overwrite",
        )
        reject_rows = stage(
            new_rejects(missed, self.keys_near(self.rejects, asked), self.run_ts),
            f"{self.work_dir}/new_rejects/batch={batch_id}",
            mode="overwrite",
        )
        self.rejects.append(reject_rows)
        self.addresses.append(addr_rows)
        messages.select("msg_id").write.mode("overwrite").parquet(f"{self.work_dir}/handled/batch={batch_id}")
        log.info("micro-batch %d loaded", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """One row per loaded code: the outcome recorded for its earliest received message."""
        outcomes = read_if_exists(spark, f"{self.work_dir}/outcomes")
        if outcomes is None:
            return spark.createDataFrame([], "zipcode string, table_origin string, status string")
        rows = outcomes.select(F.col("request_code").alias("zipcode"), "table_origin", "status", "received_at", "msg_id")
        first = first_by(rows, ["zipcode"], [F.col("received_at"), F.col("msg_id")])
        return first.select("zipcode", "table_origin", "status")


def refresh_stream(
    spark: SparkSession,
    log_path: str,
    log_schema: StructType,
    loader: CodeListLoader,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream over the request log that hands each micro-batch to ``loader``.

    The log is read as a Parquet file stream with a fixed schema, so each
    message arrives whole in one micro-batch.  The checkpoint records which
    files were handled; restarting resumes after the last finished batch.
    """
    reader = spark.readStream.schema(log_schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(exact_glob(log_path))
    writer = stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
