"""Source tables that are stored in the session's catalog under their own names."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.functions.codes import code_text

log = logging.getLogger(__name__)


def session_name(origin: str, database: str) -> str:
    """The table of ``database`` that holds ``origin``, a name such as ``project.dataset.table``.

    A session's own catalog allows letters, digits and underscores only, so dots become two underscores and
    all other characters one.
    """
    return f"{database}.{re.sub('[^0-9A-Za-z_]', '_', origin.replace('.', '__'))}"


def read_named_codes(spark: SparkSession, catalog: DataFrame, database: str) -> tuple[DataFrame, dict[str, bool]]:
    """``table_origin, source_rank, raw_code`` of all active sources found by name, and which could be read.

    ``catalog`` is the configuration of the sources, one row for each.  A table that is missing, lacks its code
    column or holds floating-point numbers there is logged and left out.
    """
    codes = spark.createDataFrame([], "table_origin string, source_rank int, raw_code string")
    readable = {}
    for source in catalog.where("active").orderBy("source_rank").collect():
        origin, column = source["table_origin"], source["code_column"]
        readable.setdefault(origin, False)
        name = session_name(origin, database)
        try:
            if not spark.catalog.tableExists(name):
                raise ValueError(f"no table {name!r}")
            table = spark.table(name)
            if column not in table.columns:
                raise ValueError(f"no column {column!r}")
            text = code_text(column, table.schema[column].dataType)
        except (TypeError, ValueError) as error:
            log.warning("source %s cannot be read: %s", origin, error)
            continue
        readable[origin] = True
        rank = F.lit(source["source_rank"]).alias("source_rank")
        codes = codes.unionByName(table.select(F.lit(origin).alias("table_origin"), rank, text.alias("raw_code")))
    return codes, readable
