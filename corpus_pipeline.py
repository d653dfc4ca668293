"""Turns a table of raw documents into a training corpus, stage by stage.

Each stage takes what the one before it kept and is written out before the
next one starts, so a stage can be inspected and a lost executor costs no more
than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.llm.decontaminate import remove_overlaps
from posrecon.llm.language_id import keep_known_languages
from posrecon.llm.line_dedup import remove_repeated_chunks
from posrecon.llm.mixing import sample_mixture
from posrecon.llm.ngram_join import keep_one_of_each
from posrecon.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are written in one of the corpus's languages."""
    return keep_known_languages(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = remove_repeated_chunks(docs)
    size = F.when(F.col("removed_chunks") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where((F.col("removed_chunks") == 0) | (F.trim("text") != "")).withColumn("n_chars", size).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages; a document that is mostly benchmark text goes."""
    return remove_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares."""
    return sample_mixture(docs)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
