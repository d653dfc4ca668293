"""Removal of passages that repeat across documents, by runs of whole lines.

A passage is a run of lines with at least ``WORDS`` words.  Every stretch of
that many words, widened to whole lines, is such a run, and any longer passage
is made up of them.  So a passage is found line by line wherever it stands,
whatever lines stand next to it and however its words are spread over lines.

Runs that occur more than once are kept where they occur first (by document
id) and removed elsewhere.  They are compared by 128 bits of a cryptographic
digest.  All steps are DataFrame functions.  Counts are partial aggregates, and
a run that occurs very often is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import let
from posrecon.session import materialize

WORDS = 50


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def runs_of(text: Column | str) -> Column:
    """Array of (first, last, key): each stretch of ``WORDS`` words as numbers of its lines and their digest.

    Null for a text of fewer words.  Blank lines count inside a run, and never start or end one.
    """
    def runs(x: Column) -> Column:
        line = lambda word: F.get(x["line_of"], word)

        def differs(word: Column) -> Column:
            return (word == 0) | (line(word) != line(word - 1)) | (line(word + WORDS - 1) != line(word + WORDS - 2))

        def run(word: Column) -> Column:
            own = F.array_join(F.slice(x["lines"], line(word) + 1, line(word + WORDS - 1) - line(word) + 1), "\n")
            return F.struct(line(word).alias("first"), line(word + WORDS - 1).alias("last"),
                            F.substring(F.unhex(F.sha2(own, 256)), 1, 16).alias("key"))

        words = F.size(x["line_of"])
        return F.when(words >= WORDS, F.transform(F.filter(F.sequence(F.lit(0), words - WORDS), differs), run))

    line_of = lambda lines: F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.regexp_count(line, F.lit(r"\S+")))))
    return let(_lines(text), lambda lines: let(F.struct(lines.alias("lines"), line_of(lines).alias("line_of")), runs))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut from ``text``, and the number of cuts in ``removed_chunks``.

    No row is dropped; a text of which only blank lines are left becomes ''.
    Each line that is cut still stands in an earlier place.  Rows that are
    equal in doc_id and text count as one document and keep the same lines.  A
    null text stays null.
    """
    row = F.xxhash64("doc_id", "text")
    runs = materialize(docs.select("doc_id", row.alias("_row"), F.explode(runs_of("text")).alias("_run"))
                       .select("doc_id", "_row", "_run.*"), "line_dedup")
    origins = (runs.groupBy("key").agg(F.min(F.struct("doc_id", "_row", "first", "last")).alias("origin"), F.count("*").alias("n"))
               .where("n > 1").select("key", "origin"))
    # A run that overlaps its own first occurrence is part of it.
    again = (F.col("_row") != F.col("origin._row")) | (F.col("first") > F.col("origin.last"))
    repeats = (runs.join(origins, "key").where(again).groupBy("_row")
               .agg(F.collect_set(F.struct("first", "last")).alias("_runs"))
               .select("_row", F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r["first"], r["last"])))).alias("_cut")))
    rest = let(_lines("text"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_cut"), lambda i: F.get(lines, i)), "\n"))
    cuts = F.size(F.array_except("_cut", F.transform("_cut", lambda i: i + 1)))
    return (docs.withColumn("_row", row).join(repeats, "_row", "left")
            .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text"))
                        .otherwise(let(rest, lambda t: F.when(t.rlike(r"\S"), t).otherwise(""))))
            .withColumn("removed_chunks", F.coalesce(cuts, F.lit(0))).drop("_row", "_cut"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has, and how many were removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("doc_id", "removed_chunks", "text")
