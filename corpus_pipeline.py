"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before kept and is stored before the next one starts, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.llm.jobs import vocabulary
from cepdim.llm.language_id import drop_unidentified, fit_languages
from cepdim.llm.minhash_dedup import near_duplicates
from cepdim.llm.packing import pack_documents
from cepdim.llm.repetition import drop_repetitive
from cepdim.llm.secret_scan import mask_secrets
from cepdim.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return drop_repetitive(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mostly in one of the languages named in the table."""
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicate documents keep the one with the smallest id.

    Every row is a document, also where it has no id or shares one with other rows.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:
        # Numbers in the order of the ids.  The first number splits rows with one id, or none, over many tasks.
        order = [F.asc_nulls_last("doc_id"), F.asc("_row")]
        numbered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(*order)
        rows = materialize(numbered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = found.where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def mask_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings in the texts."""
    masked = mask_secrets(docs, vocabulary("byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_all_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
