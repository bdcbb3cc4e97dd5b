"""Rewriting a target that many small appends have left in very many files.

All rows go to a new folder beside the table.  Then one row in a small table of versions names that folder, and
from then on ``current`` opens the table there.  A reader therefore finds either the old files or the new
ones, and a rewrite that stops midway changes nothing.  Old folders stay for readers that still use them.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from cepdim.sources.targets import PREFIX, Target, exists, read_or_empty, with_prefix

FILE_BYTES = 256 * 2**20
_VERSIONS = StructType().add("version", LongType()).add("folder", StringType())


def _versions(spark: SparkSession, target: Target) -> DataFrame:
    return read_or_empty(spark, [f"{target.path}.versions"], _VERSIONS)


def current(spark: SparkSession, target: Target) -> Target:
    """``target`` where its rows are now.  Readers and writers open a table that is ever compacted this way."""
    newest = _versions(spark, target).agg(F.max(F.struct("version", "folder"))).first()[0]
    return replace(target, path=newest["folder"], snapshots=()) if newest else target


def stored_bytes(spark: SparkSession, target: Target) -> int:
    """The size of all files of the table.  Only the files' footers are read."""
    total = 0
    for path in (*target.snapshots, target.path):
        if exists(spark, path):
            files = spark.read.schema(target.schema).parquet(path).select("_metadata.file_path", "_metadata.file_size")
            sizes = files.groupBy("file_path").agg(F.max("file_size").alias("size"))
            total += sizes.agg(F.sum("size")).first()[0] or 0
    return total


def compact(spark: SparkSession, target: Target, file_bytes: int = FILE_BYTES) -> Target:
    """Rewrite the table into files of about ``file_bytes`` and return it as readers find it from now on.

    Every row stays as often as it is there, and snapshots become part of the new files.  A
    compaction counts as a writer: nothing else may append while it runs.  ``target`` is always the table
    as first created, not a version of it.
    """
    now = current(spark, target)
    rows, files = now.read(spark), max(1, math.ceil(stored_bytes(spark, now) / file_bytes))
    folder = f"{target.path}.{uuid.uuid4().hex}"
    if target.by_prefix:
        with_prefix(rows).repartition(files, PREFIX).write.partitionBy(PREFIX).parquet(folder)
    else:
        rows.repartition(files).write.parquet(folder)
    _switch(spark, target, folder)
    return current(spark, target)


def _switch(spark: SparkSession, target: Target, folder: str) -> None:
    """Make ``folder`` the place of the table.  The row is a single file, which is there as a whole or not at all."""
    version = (_versions(spark, target).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(version, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{target.path}.versions")
