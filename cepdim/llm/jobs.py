"""The operators of this package applied to whole tables.

Every job takes the session and the folder that holds the tables as
``<folder>/<name>.parquet``.  Jobs that need a vocabulary take the folder of the vocabulary
files as ``tokenizers``; by default the environment variable TOKENIZER_DIR names it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.llm.byte_pairs import decode_ids, encode_texts
from cepdim.llm.embedding_dedup import near_duplicate_vectors
from cepdim.llm.language_id import fit_languages, label_languages
from cepdim.llm.minhash_dedup import near_duplicates
from cepdim.llm.numbering import number_within
from cepdim.llm.packing import pack_documents
from cepdim.llm.page_text import extract_text
from cepdim.llm.prefix_trie import prefix_trie
from cepdim.llm.quality_classifier import fit_quality, score_quality
from cepdim.llm.repetition import score_repetition
from cepdim.llm.sampling import held_out
from cepdim.llm.secret_scan import find_secrets
from cepdim.llm.sharding import split_into_leaves
from cepdim.llm.vector_codes import compress_vectors
from cepdim.llm.web_archive import index_archives, merge_histories, write_archives
from cepdim.operators.hot_keys import look_up
from cepdim.session import materialize, new_work_dir

# Page n counts as captured n seconds after this time (2024-01-01), as pages carry no time.
FIRST_CAPTURE = 1_704_067_200


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its number there; shards hold near-equal bytes of similar documents.

    ``size`` is the text's length in bytes plus 1, ``text_crc32`` its CRC-32.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(
        _table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            "n_chars",
            "source",
            "lang",
        ),
        "document-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    leaves = split_into_leaves(rows, ["n_chars", "source", "lang"], "size", total / shards)
    return number_within(materialize(leaves, "document-shards"), "leaf", "doc_id", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("leaf").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dedup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def scan_secrets(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those of known shape."""
    found = find_secrets(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizers))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random"),
    )


def check_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and the quality verdict of every document."""
    return score_repetition(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = encode_texts(_table(spark, folder, "documents"), ranks)
    decoded = decode_ids(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    return pack_documents(_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def rate_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document; one fifth of the documents is held out from learning."""
    docs, out = _table(spark, folder, "documents"), held_out("doc_id", 5, 0)
    model = fit_quality(docs.where(~out), _table(spark, folder, "labels").where(~out))
    return score_quality(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one third of the documents is held out from learning."""
    docs, out = _table(spark, folder, "documents"), held_out("doc_id", 3, 1)
    labelled = label_languages(docs, fit_languages(docs.where(~out)))
    return labelled.select("doc_id", out.alias("held_out"), "lang_pred", "score", "n_words", "n_other")


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), width=4)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and read them back as one index in the order of URLs."""
    captured = F.timestamp_seconds(F.lit(FIRST_CAPTURE) + F.col("page_id"))
    archives = new_work_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages").withColumn("captured_at", captured), archives)
    runs = materialize(index_archives(spark, archives), "archive-index")
    return merge_histories(runs).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "captured_at",
        "position",
    )


def share_conversation_prefixes(spark: SparkSession, folder: str, group: int = 20, max_head: int = 3) -> DataFrame:
    """The trie of conversations that begin with up to ``max_head`` turns of the first one of their group."""
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (max_head + 1)
    base = F.col("conv_id") - F.col("conv_id") % group
    return prefix_trie(_table(spark, folder, "conversations"), base, head, max_head)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-part code for every embedding, with its error and that of all vectors of its label.

    ``codebooks_sha256`` is the digest of all components of the codebooks in order.
    """
    codes, books = compress_vectors(_table(spark, folder, "embeddings"))
    # Vectors without a label belong together, apart from every label.
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("none"))
    coded = materialize(codes.select("vec_id", "codes", "error", label.alias("label_key")), "vector-codes")
    sums = coded.groupBy("label_key").agg(F.sum("error").alias("label_error"))
    components = ",".join(str(number) for book in books for number in book.ravel().tolist())
    return look_up(coded, sums, "label_key").select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )
