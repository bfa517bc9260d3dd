"""The operators applied to whole stored tables: ``(spark, data_dir)`` each.

``data_dir`` holds the tables as ``<name>.parquet``. Tokenizer files are found
through the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import bpe, decontamination, infilling, languages, lexical_search, lines, personal_data, quality, simhash, token_files, vector_duplicates, vectors, web_archive


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    written = token_files.write_token_files(table(spark, data_dir, "documents"), path, end_id=2)
    return token_files.read_token_files(spark, written).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), words_per_shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item found."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them."""
    path = bpe.rank_file()
    coded = bpe.decoded(bpe.encoded(table(spark, data_dir, "documents"), path), path)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and language spans of every document.

    The model learns from two thirds of the labelled documents; the rest,
    marked ``held_out``, measures it.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.train(docs.where(~held_out))
    return languages.language_spans(docs, model).withColumn("held_out", held_out)


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, one row for each record."""
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    archives = web_archive.write_archives(pages, date=datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return web_archive.read_archives(spark, archives, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document with the first line of its class."""
    return lines.duplicate_lines(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    return vectors.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, and digests and places of the spans."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    counts = [personal_data.count_of("base", i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.spans_text(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_by_context"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document.

    Two thirds of the hand labels take part; the rest, marked ``held_out``,
    measures the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    return quality.document_quality(table(spark, data_dir, "documents"), labels).withColumn("held_out", held_out)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each item of ``benchmark``."""
    return lexical_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), most=10)


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and put back together."""
    examples = infilling.fill_in_middle(table(spark, data_dir, "documents"))
    hashed = examples.withColumn("output_sha256", F.sha2("output", 256))
    return infilling.with_text(hashed).withColumn("restored_sha256", F.sha2("text", 256)).drop("text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_duplicates.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.9)
