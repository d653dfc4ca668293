"""Benchmark decontamination with a generalised suffix automaton.

The automaton of the benchmark's items knows every run of words in them.  A
document's words are streamed through it once; after each word it holds the
longest run ending there that some item contains.  Where that run is at least
a window long, or is a whole item shorter than a window, the words are hit.

Automata are broadcast, so their size is bounded: at most ``ITEM_WORDS`` item
words each.  A larger benchmark is dealt to several automata, and the documents
pass through one after the other.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import let
from posrecon.session import materialize

WINDOW = 10
ITEM_WORDS = 1_000_000
# Above this share of hit words a document goes; below it only the hit spans go.
MAX_COVERAGE = 0.5

# Words are runs of digits, lower-cased letters and characters beyond ASCII.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class SuffixAutomaton:
    """States are sets of places in the items; ``reports`` tells which windows end in a state."""

    def __init__(self, items: list[tuple], window: int):
        self.arcs, self.link, self.length = [{}], [-1], [0]
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for w in words:
                last = self._add(last, w)
        own: dict[int, dict[int, set]] = {}
        for item, words in texts:
            size, state, matched = min(window, len(words)), 0, 0
            for w in words:
                state, matched = self.arcs[state][w], matched + 1
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    matched = size
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        self.reports: list[tuple] = [()] * len(self.arcs)
        for s in sorted(range(1, len(self.arcs)), key=self.length.__getitem__):
            self.reports[s] = tuple((n, tuple(i)) for n, i in own.get(s, {}).items()) + self.reports[self.link[s]]

    def _new(self, arcs: dict, link: int, length: int) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.arcs) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """The part of state ``to`` whose runs are one longer than ``state``, as a state of its own."""
        part = self._new(dict(self.arcs[to]), self.link[to], self.length[state] + 1)
        self.link[to] = part
        while state >= 0 and self.arcs[state].get(word) == to:
            self.arcs[state][word] = part
            state = self.link[state]
        return part

    def _add(self, last: int, word: bytes) -> int:
        to = self.arcs[last].get(word)
        if to is not None:
            return to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        new, state = self._new({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.arcs[state]:
            self.arcs[state][word] = new
            state = self.link[state]
        if state >= 0:
            to = self.arcs[state][word]
            self.link[new] = to if self.length[to] == self.length[state] + 1 else self._split(state, word, to)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Stretches of hit words (start, end) and the items whose windows occur."""
        arcs, link, length, reports = self.arcs, self.link, self.length, self.reports
        root = arcs[0]
        state = matched = 0
        hits, items = [], set()
        for i, w in enumerate(words):
            to = arcs[state].get(w)
            if to is None:
                if w not in root:
                    state = matched = 0
                    continue
                while to is None:
                    state = link[state]
                    to = arcs[state].get(w)
                matched = length[state]
            state = to
            matched += 1
            for size, found in reports[state]:
                if size <= matched:
                    items.update(found)
                    start = i + 1 - size
                    while hits and hits[-1][1] >= start:
                        start = min(start, hits.pop()[0])
                    hits.append((start, i + 1))
        return hits, items


def _scanning(automaton: Broadcast):
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = pa.struct([("n_words", pa.int64()), ("hits", spans), ("items", pa.list_(pa.string()))])

    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:  # one at a time becomes a Python string, since a batch may hold many long ones
            words = words_of(t.as_py())
            hits, ids = automaton.value.scan(words)
            out.append({"n_words": len(words), "hits": [{"start": a, "end": b} for a, b in hits], "items": sorted(ids - {None})})
        return pa.array(out, kind)

    # Else a filter on the result would have every text scanned a second time.
    return F.arrow_udf(scan, "struct<n_words:long,hits:array<struct<start:long,end:long>>,items:array<string>>").asNondeterministic()


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, item_words: int = ITEM_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with n_words, the hit stretches of words and the ids of the items found.

    ``items`` has item_id and text.  Null and empty texts have no words and hit
    nothing; an item shorter than ``window`` must occur whole.  An item without
    an id is found like any other, but not listed.
    """
    spark = docs.sparkSession
    size = F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    items = items.where("text is not null").select("item_id", "text")
    shards = -(-(items.agg(F.sum(size)).first()[0] or 0) // item_words) or 1
    found = []
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        automaton = spark.sparkContext.broadcast(SuffixAutomaton([(None if i is None else str(i), t) for i, t in own], window))
        found.append(f"_found{shard}")
        docs = docs.withColumn(found[-1], _scanning(automaton)("text"))
        if shard + 1 < shards:  # so that no task holds two automata
            docs = materialize(docs, "overlaps")
    every = lambda field: F.flatten(F.array(*[F.col(f)[field] for f in found]))
    kept = [c for c in docs.columns if c not in found]
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(found[0])["n_words"].alias("n_words"),
                       every("hits").alias("hits"), F.array_sort(F.array_distinct(every("items"))).alias("items"))


def hit_words(hits: Column | str) -> Column:
    """How many words lie in any of the hit stretches."""
    return F.size(F.array_distinct(F.flatten(F.transform(hits, lambda s: F.sequence(s["start"], s["end"] - 1)))))


def without_hits(text: Column | str, hits: Column | str) -> Column:
    """The text without its hit stretches of words and what stands between the words of one.

    The text is a series of pieces: word i is piece 2i + 1, and what stands before it is piece 2i.
    """
    inside = F.flatten(F.transform(hits, lambda s: F.sequence(2 * s["start"] + 1, 2 * s["end"] - 1)))
    meet = F.array_intersect(F.transform(hits, lambda s: s["start"]), F.transform(hits, lambda s: s["end"]))
    gone = F.concat(inside, F.transform(meet, lambda i: 2 * i))

    def rest(x: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0).cast("long"), 2 * F.size(x["words"]).cast("long")), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(F.when(i % 2 == 0, x["between"]).otherwise(x["words"]),
                                                              F.shiftright(i, 1).cast("int"))), "")

    return let(F.struct(F.split(text, _WORD, -1).alias("between"),
                        F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("words")), rest)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them benchmark items contain, and a digest of these items' ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", hit_words("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def remove_overlaps(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without the words that benchmark items contain, and without documents that are mostly such words.

    Only the search runs in Python: a second Python step beside it would double the worker processes of every executor.
    """
    columns = docs.columns
    found = find_overlaps(docs.withColumn("_doc", F.struct(*[F.col(f"`{c}`") for c in columns])).select("_doc", "text"), items)
    rest = F.when(F.size("hits") > 0, without_hits("text", "hits")).otherwise(F.col("text"))
    cut = found.where(hit_words("hits") <= max_coverage * F.col("n_words")).withColumn("_rest", rest)
    new = {"text": F.col("_rest"), "n_chars": F.when(F.size("hits") > 0, F.char_length("_rest").cast("long"))
           .otherwise(F.col("_doc.n_chars")) if "n_chars" in columns else None}
    return cut.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in columns])
