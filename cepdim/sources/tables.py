"""Named input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cepdim.schemas import ADDRESS_DIM, CODE_REJECTS
from cepdim.sources.targets import read_or_empty


class TableSet:
    """The tables of one deployment, read lazily from Parquet under ``root``.

    Every read goes through ``spark.read.parquet`` so Catalyst can prune columns
    and push filters into the scan.  Each table is listed once per ``TableSet``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def read_target(self, name: str, schema: StructType) -> DataFrame:
        """A target table with its fixed schema; empty as long as nothing has been loaded."""
        if name not in self._frames:
            self._frames[name] = read_or_empty(self.spark, [self.path(name)], schema)
        return self._frames[name]

    @property
    def source_rows(self) -> DataFrame:
        return self.read("source_rows")

    @property
    def address_dim(self) -> DataFrame:
        return self.read_target("address_dim", ADDRESS_DIM)

    @property
    def code_rejects(self) -> DataFrame:
        return self.read_target("code_rejects", CODE_REJECTS)

    @property
    def lookup_responses(self) -> DataFrame:
        return self.read("lookup_responses")

    @property
    def geo_results(self) -> DataFrame:
        return self.read("geo_results")

    @property
    def request_log(self) -> DataFrame:
        return self.read("request_log")

    @property
    def source_catalog(self) -> DataFrame:
        return self.read("source_catalog")
