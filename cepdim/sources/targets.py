"""The two insert-only target tables: the address dimension and the reject table.

Plain Parquet has no ``MERGE``, so an insert-if-absent is an anti join against
the current keys followed by an append.  That is safe for one writer at a time;
with a table format that supports row-level writes the same rows can be passed
to its ``MERGE INTO ... WHEN NOT MATCHED THEN INSERT``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cepdim.schemas import ADDRESS_DIM, CODE_REJECTS

# Partition column of targets stored by prefix: the first two digits of the code.
PREFIX = "code_prefix"
_KEYS_BY_PREFIX = f"zipcode string, {PREFIX} string"


def with_prefix(rows: DataFrame) -> DataFrame:
    """``rows`` with the partition that their ``zipcode`` belongs to."""
    return rows.withColumn(PREFIX, F.substring("zipcode", 1, 2))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.schema("zipcode string").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_or_empty(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The rows at those ``paths`` that exist, with ``schema``."""
    found = [path for path in paths if exists(spark, path)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Target:
    """An insert-only Parquet table.

    ``path`` is the folder that receives appends.  ``snapshots`` are earlier,
    read-only copies of the same table (files or folders) that are read
    together with it, so a job can start from a published snapshot without
    copying it.  With ``by_prefix`` the appended rows are partitioned by the first
    digits of their code, so that a small load only reads the keys near its own.
    """

    path: str
    schema: StructType
    snapshots: tuple[str, ...] = ()
    by_prefix: bool = False

    @classmethod
    def addresses(cls, path: str, *snapshots: str) -> "Target":
        return cls(path, ADDRESS_DIM, tuple(snapshots))

    @classmethod
    def rejects(cls, path: str, *snapshots: str) -> "Target":
        return cls(path, CODE_REJECTS, tuple(snapshots))

    def partitioned(self) -> "Target":
        """The same table, with appended rows partitioned by the first digits of their code."""
        return replace(self, by_prefix=True)

    def ensure(self, spark: SparkSession) -> None:
        """Create the table with its schema if it does not exist yet."""
        if not exists(spark, self.path):
            spark.createDataFrame([], self.schema).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows: the snapshots and everything appended so far.

        Snapshots that do not exist count as empty.  The append folder is created with its schema
        if there is nothing to read yet.
        """
        if self.by_prefix:
            # A partitioned folder cannot be read in one go with files that are not.
            self.ensure(spark)
            appended = spark.read.schema(self.schema).parquet(self.path).select(self.schema.names)
            return read_or_empty(spark, list(self.snapshots), self.schema).unionByName(appended)
        paths = [path for path in (*self.snapshots, self.path) if exists(spark, path)]
        if not paths:
            self.ensure(spark)
        return read_or_empty(spark, paths or [self.path], self.schema)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Distinct non-null ``zipcode`` values, exactly as stored."""
        return self.read(spark).select("zipcode").where(F.col("zipcode").isNotNull()).distinct()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` in the table's column order; a failed write raises."""
        rows = rows.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.by_prefix:
            with_prefix(rows).write.mode("append").partitionBy(PREFIX).parquet(self.path)
        else:
            rows.write.mode("append").parquet(self.path)

    def keys_near(self, codes: DataFrame, snapshot_keys: str) -> DataFrame:
        """Distinct keys that share their first digits with a ``zipcode`` of ``codes``.

        ``snapshot_keys`` is a folder written by ``store_snapshot_keys``.  There, and among the appended rows
        of a partitioned table, Spark finds the prefixes of ``codes`` while it runs and skips
        all other folders.
        """
        spark = codes.sparkSession
        # At most one row for each pair of digits.
        wanted = F.broadcast(with_prefix(codes.where(F.col("zipcode") > "")).select(PREFIX).distinct())
        known = spark.read.schema(_KEYS_BY_PREFIX).parquet(snapshot_keys)
        if self.by_prefix:
            self.ensure(spark)
            appended = spark.read.schema(_KEYS_BY_PREFIX).parquet(self.path)
        else:
            appended = with_prefix(replace(self, snapshots=()).keys(spark))
        near = [keys.join(wanted, PREFIX, "left_semi").select("zipcode") for keys in (known, appended)]
        return near[0].unionByName(near[1]).distinct()

    def store_snapshot_keys(self, spark: SparkSession, folder: str) -> None:
        """Write the keys of the snapshots to a new ``folder``, partitioned by their first digits."""
        keys = read_or_empty(spark, list(self.snapshots), self.schema).select("zipcode")
        keys = with_prefix(keys.where(F.col("zipcode").isNotNull()).distinct())
        keys.repartition(PREFIX).write.partitionBy(PREFIX).parquet(folder)


def seen_keys(addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """Distinct non-null keys of either table, as stored (never normalised)."""
    return (
        addresses.select("zipcode")
        .unionByName(rejects.select("zipcode"))
        .where(F.col("zipcode").isNotNull())
        .distinct()
    )


def read_seen_keys(addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """``zipcode, in_addresses, in_rejects`` for every distinct non-null key of the two tables."""
    tagged = (
        addresses.select("zipcode", F.lit(True).alias("a"), F.lit(False).alias("r"))
        .unionByName(rejects.select("zipcode", F.lit(False).alias("a"), F.lit(True).alias("r")))
        .where(F.col("zipcode").isNotNull())
    )
    return tagged.groupBy("zipcode").agg(
        F.max("a").alias("in_addresses"), F.max("r").alias("in_rejects")
    )
