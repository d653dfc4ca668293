"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters
is bound into one vector: each letter's vector is rotated by its place in the
run and the three are multiplied.  A text is the sum (bundle) of its runs, a
language the sum over its labelled documents.  A document gets the language
whose profile has the highest cosine with it.

Profiles are sums, so every partition adds up its own documents and only
languages x dimensions numbers are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.session import materialize

DIMENSIONS = 1024
UNKNOWN = "und"
# Two standard deviations of the cosine of unrelated vectors: below it a score says nothing.
CHANCE = 2 / DIMENSIONS ** 0.5

_CHUNK = 1_000_000  # characters and
_DOCS = 256         # documents handled at once,
_RUNS = 4096        # and distinct letter runs whose vectors are held at once
_SPACE = 32


@lru_cache(None)
def _letters() -> np.ndarray:
    """For every code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else _SPACE for i in range(0x110000)], np.uint32)


@lru_cache(None)
def _vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for t in texts:
        chunk.append((t.as_py() or "").lower())
        size += len(chunk[-1])
        if size >= _CHUNK or len(chunk) >= _DOCS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def bundles(texts: list[str], rows: np.ndarray) -> np.ndarray:
    """Sums of the vectors of all letter runs (row x dimension); ``rows`` tells the row each text is added to.

    Everything between letters counts as one space.
    """
    lengths = np.array([len(t) + 2 for t in texts])
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    letters, doc = _letters()[codes], np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (doc[1:] != doc[:-1])
    letters, doc = letters[keep], doc[keep]
    seen = np.zeros(0x110000, bool)
    seen[letters] = True
    used = np.flatnonzero(seen)
    place = np.zeros(0x110000, np.int32)
    place[used] = np.arange(len(used))
    x, k = place[letters].astype(np.int64), len(used)
    whole = doc[:-2] == doc[2:]
    runs, row = ((x[:-2] * k + x[1:-1]) * k + x[2:])[whole], rows[doc[:-2][whole]]
    if k ** 3 <= 1 << 23:
        there = np.zeros(k ** 3, bool)
        there[runs] = True
        found = np.flatnonzero(there)
        index = np.zeros(k ** 3, np.int32)
        index[found] = np.arange(len(found))
        runs = index[runs]
    else:
        found, runs = np.unique(runs, return_inverse=True)
    table, size = np.stack([_vector(int(c)) for c in used]), int(rows.max()) + 1
    first, second = np.roll(table, 2, 1), np.roll(table, 1, 1)
    out = np.zeros((size, DIMENSIONS), np.float32)
    for start in range(0, len(found), _RUNS):
        part = found[start:start + _RUNS]
        own = (runs >= start) & (runs < start + _RUNS)
        counts = np.bincount(row[own] * len(part) + runs[own] - start, minlength=size * len(part)).reshape(size, -1)
        bound = first[part // (k * k)] * second[part // k % k] * table[part % k]
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their profiles (language x dimension, of length 1) from all documents with a label.

    With no labelled document there are no languages.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, at = batch.column(1).to_pylist(), 0
            for chunk in _chunks(batch.column(0)):
                names, own = np.unique(np.array(labels[at:at + len(chunk)], object), return_inverse=True)
                at += len(chunk)
                for name, bundle_of in zip(names, bundles(chunk, own).astype(np.float64)):
                    sums[name] = sums.get(name, 0) + bundle_of
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "profile": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
             .mapInArrow(bundle, "lang string, profile array<double>"))
    rows = (parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v")))["v"].alias("profile"))
            .orderBy("lang").collect())
    profiles = np.array([r["profile"] for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    return [r["lang"] for r in rows], profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def predict(text: Column | str, languages: list[str], profiles: np.ndarray) -> Column:
    """Struct of the best language and its cosine (0 to 1); 'und' and 0 for a text without letters."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in _chunks(texts):
            own = bundles(chunk, np.arange(len(chunk)))
            cosine = own @ profiles.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
            for t, row in zip(chunk, cosine):
                known = len(languages) and any(map(str.isalpha, t))
                top = int(row.argmax()) if known else 0
                out.append({"lang": languages[top] if known else UNKNOWN,
                            "score": float(min(max(row[top], 0), 1)) if known else 0.0})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    # Else a filter on the result would have every text judged a second time.
    return best.asNondeterministic()(text)


def held_out() -> Column:
    """Every fifth document by a checksum of its id is kept out of learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    languages, profiles = learn_profiles(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predict("text", languages, profiles).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def _lowest_scores(scored: DataFrame) -> list[float]:
    """For texts of 1, 2, 4, 8... letters, the score below which one is in none of the languages.

    It is half of what all but a hundredth of the labelled texts of that length
    reach.  Texts so short that this could be chance cannot be judged: 0.
    """
    reached = dict(scored.where("lang is not null").groupBy("_size").agg(F.percentile_approx("_best.score", 0.01, 10000)).collect())
    lowest = [0.0]
    for size in range(32):
        own = reached[size] / 2 if size in reached else lowest[-1]
        lowest.append(own if own >= CHANCE else 0.0)
    return lowest[1:]


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents in one of the languages of the table's own labels; a missing label is filled in.

    Texts without letters, null texts and texts unlike every profile go; how
    like one a text has to be depends on its length.  If no document has a label
    there is nothing to judge by, and all stay.
    """
    languages, profiles = learn_profiles(docs)
    if not languages:
        return docs
    columns = [F.coalesce("lang", "_best.lang").alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns]
    letters = F.char_length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    scored = materialize(docs.withColumn("_best", predict("text", languages, profiles)).where(F.col("_best.lang") != UNKNOWN)
                         .withColumn("_size", F.floor(F.log2(F.greatest(letters, F.lit(1)))).cast("int")), "language_id")
    lowest = F.array(*map(F.lit, _lowest_scores(scored)))
    return scored.where(F.col("_best.score") >= F.get(lowest, F.col("_size"))).select(*columns)
