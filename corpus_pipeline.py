"""Turns raw documents into token ids, one stored stage after another.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stages before it kept, and returns the columns of ``documents``; the last one
returns token ids. :func:`run` stores every stage's rows before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import bpe, decontamination, languages, lines, simhash
from linkforge.llm.queries import table
from linkforge.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; fill in a missing ``lang``.

    Without any labelled document there is nothing to learn from, and ``lang``
    becomes ``und``.
    """
    column = "language_" + "_".join(docs.columns)  # longer than any name in use
    found = languages.with_languages(docs, languages.train(docs), column).where(F.size(f"`{column}`.spans") > 0)
    return found.withColumn("lang", F.coalesce("lang", f"`{column}`.lang_pred")).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first of equal or nearly equal lines; all documents stay."""
    return lines.without_duplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words_per_shingle=3, max_bits=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    leaks = decontamination.contaminated(docs, table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document left."""
    return bpe.encoded(docs, bpe.rank_file()).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token ids."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
