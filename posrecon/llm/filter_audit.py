"""What each quality filter removes, for every order in which a set of filters can be applied.

A document that fails several filters is removed by the first of them, so what
a filter seems to be worth depends on its place.  The audit counts, for every
order and place, what is removed there, what an earlier filter had removed
already, and which wanted and unwanted documents are lost.

Only the set of filters that a document fails matters, so the corpus is first
reduced to counts by such sets.  The orders are numbered as in a dictionary (by
their Lehmer codes).  All orders that start alike then stand side by side, and a
set of failures is removed at a given place in a few ranges of orders.  Counts are
added where a range starts, taken off where it ends, and one running sum over
the numbers gives the figures of every order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.session import materialize


def removal_ranges(filters: int) -> list[tuple[int, int, int, int]]:
    """(set of failures as bits, place, first order, last order + 1) of everything that is removed."""
    found = []

    def place(free: list[int], start: int, passed: int) -> None:
        width = factorial(len(free) - 1)
        for i, f in enumerate(free):
            first = start + i * width
            found.extend((failed, filters - len(free), first, first + width) for failed in range(1 << filters)
                         if failed >> f & 1 and not failed & passed)
            if len(free) > 1:
                place(free[:i] + free[i + 1:], first, passed | 1 << f)

    place(list(range(filters)), 0, 0)
    return found


def _counting(names: list[str], losses: list[str]):
    filters, orders = len(names), factorial(len(names))
    order = np.array(list(permutations(range(filters))))
    ranges = removal_ranges(filters)
    labels = pa.array(["".join(names[f] for f in o) for o in order for _ in o])
    steps = pa.array(np.tile(np.arange(1, filters + 1, dtype=np.int32), orders))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist()):
                counts = np.zeros((1 << filters, 1 + len(losses)), np.int64)
                for s in sets:
                    counts[s["failed"]] = [s["n"], *(s[x] for x in losses)]
                removed = np.zeros((filters, orders + 1, counts.shape[1]), np.int64)
                for failed, step, first, end in ranges:
                    removed[step, first] += counts[failed]
                    removed[step, end] -= counts[failed]
                removed = removed.cumsum(1)[:, :-1].swapaxes(0, 1)  # order, step, measure
                here, failing = removed[..., 0], np.array([[s >> f & 1 for s in range(1 << filters)] for f in range(filters)])
                overall = np.array([here[order == f].sum() for f in range(filters)])
                columns = {
                    "kept": counts[:, 0].sum() - here.cumsum(1), "removed": here,
                    "redundant": (failing @ counts[:, 0])[order] - here,
                    "unique_fails": counts[1 << np.arange(filters), 0][order],
                    **{x: removed[..., i] for i, x in enumerate(losses, 1)}, "shapley": overall[order]}
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(labels), pa.string()), "filter_order": labels, "step": steps,
                    **{k: v.ravel() for k, v in columns.items()}})

    return audit


def audit_filters(docs: DataFrame, part: Column, failures: Mapping[str, Column], losses: Mapping[str, Column]) -> DataFrame:
    """Figures for every part, order of filters and step, zeros included.

    ``failures`` has a condition for each one-letter filter, in the order of the
    letters; a document fails where it is true.  ``losses`` names conditions whose
    documents are counted apart where they are removed.  A null condition is not met.

    Returns part, filter_order, step (from 1), kept (after this step), removed
    (here), redundant (fail this filter, removed earlier), unique_fails (fail
    this filter only), the losses, and shapley (what the filter removes, over all
    orders).  Null parts count as ''.  No documents, no rows.
    """
    bits = [F.when(condition, F.lit(1 << i)).otherwise(0) for i, condition in enumerate(failures.values())]
    sets = (docs.select(F.coalesce(part, F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed"),
                        *[F.when(c, F.lit(1)).otherwise(0).alias(name) for name, c in losses.items()])
            .groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in losses])
            .groupBy("part").agg(F.collect_list(F.struct("failed", "n", *losses)).alias("sets")))
    measures = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return sets.mapInArrow(_counting(list(failures), list(losses)),
                           "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures))


def text_failures(text: Column | str = "text") -> dict[str, Column]:
    """The filters that judge a text by itself.

    A: short (under 200 words).  B: repetitive (under half of its words
    differ).  C: shouting (more than 2% capitals A-Z).  D: holds markup or
    price characters.  Null counts as empty.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds")))[0]
    return {"A": counts["n"] < 200, "B": 100 * counts["kinds"] < 50 * counts["n"],
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text), "D": text.rlike("[#$%&*|]")}


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the text filters A-D and E, exact copies of a document with a smaller id, by source.

    ``labels`` (doc_id, quality, toxic) tells which removed documents were good
    and which toxic.  Copies are told by a digest of the text.  Rows that share an
    id are no copies of each other, and a row without an id is nobody's copy.
    """
    text = F.coalesce("text", F.lit(""))
    failed = text_failures()
    rows = materialize(docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"),
                                   F.struct(*[c.alias(f) for f, c in failed.items()]).alias("fails")), "filter_audit")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = rows.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return audit_filters(judged, F.col("source"), {f: F.col(f"fails.{f}") for f in failed} | {"E": copy},
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in each of their 120 orders."""
    return audit_documents(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")))
