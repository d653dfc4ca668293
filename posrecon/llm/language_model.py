"""Scoring of texts with a smoothed n-gram model that is learned from the corpus.

The model is a backoff automaton.  A state is a history of up to two words that
the corpus knows; an arc for the next word carries its smoothed log probability
and leads to the state of the longest known history that then ends there.  Where
a state has no arc for a word, its failure arc passes on to the next shorter
history at a cost.  A text is read once from left to right, and the
weights on its way are added up.  All texts of a block take their steps together.

The model grows with the corpus and is never held in one place.  Texts are
dealt to blocks.  Each block sends the distinct n-grams it holds, as packed
hashes, to the shards that count them; each shard answers with the counts over
the whole corpus; the block then builds the part of the automaton that its own
texts can reach, and scores them.  Both exchanges are ordinary shuffles: blocks
and shards are as many as ``spark.sql.shuffle.partitions``, which should grow
with the corpus, and hot words are counted within a block before they are sent.

N-grams are told apart by their shard and 40 bits of a hash within it, so about one in
a hundred thousand shares its count with another, however large the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.llm.packing import from_planes, pack, planes, unpack

ORDER = 3
END = b"\n"  # no word holds white space
KEYS = 1 << 40
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)

SENT = "shard int, grams int, block int, size int, keys binary, seen binary"
ANSWER = "block int, grams int, shard int, counts binary, totals array<double>"


class _Hashes(dict):
    """Word to hash; each distinct word is hashed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Block:
    """The words of some texts in a row, and the distinct n-grams at every place."""

    def __init__(self, texts: pa.ChunkedArray, order: int):
        known = _Hashes()
        hashes = [np.fromiter(map(known.__getitem__, [*(t.as_py() or b"").lower().split(), END]), np.uint64) for t in texts]
        self.lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
        self.starts = np.cumsum(self.lengths) - self.lengths
        word = np.concatenate(hashes)
        del hashes, known
        self.place = (np.arange(len(word)) - np.repeat(self.starts, self.lengths)).astype(np.int32)
        self.keys, self.at, gram = [], [], word.copy()
        for n in range(1, order + 1):
            if n > 1:  # before the first word of a text stands the end of another
                gram = np.roll(gram, 1)
                gram *= _FACTOR
                gram ^= word
                gram ^= gram >> _SHIFT
                gram *= _FACTOR
            # Texts come in any order, so n-grams that reach into another text must not tell blocks apart.
            keys, at = _distinct(np.where(self.whole(n), gram, 0))
            self.keys.append(keys)
            self.at.append(at)

    def whole(self, n: int) -> np.ndarray:
        """Where an n-gram ends that does not reach into another text, but for its end."""
        return self.place >= n - 2


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in rising order, and which of them stands at every place.  Needs less memory than ``np.unique``."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    at = np.empty(len(values), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], at


def _counting(order: int, shards: int):
    cuts = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    step = np.uint64((1 << 64) // shards // KEYS + 1)

    def count(table: pa.Table) -> pa.Table:
        """The distinct n-grams of one block and how often its training texts hold them, cut by shard."""
        block = Block(table.column("text"), order)
        learn = np.repeat(table.column("learn").to_numpy(), block.lengths)
        out = {k: [] for k in ("shard", "grams", "block", "size", "keys", "seen")}
        for n, (keys, at) in enumerate(zip(block.keys, block.at), 1):
            seen = np.bincount(at, learn & block.whole(n), len(keys)).astype(np.uint32)
            ends = [*np.searchsorted(keys, cuts), len(keys)]
            for shard, (a, b) in enumerate(zip(ends, ends[1:])):
                packed = pack((keys[a:b] - cuts[shard]) // step, KEYS)
                for k, v in zip(out, (shard, n, table.column("block")[0].as_py(), b - a, packed, planes(seen[a:b]))):
                    out[k].append(v)
        whole = pa.int32()
        return pa.table(out, pa.schema([("shard", whole), ("grams", whole), ("block", whole), ("size", whole),
                                        ("keys", pa.binary()), ("seen", pa.binary())]))

    return count


def _answer(table: pa.Table) -> pa.Table:
    """One shard's counts over the corpus, back to every block in the order it asked.

    The totals (occurrences, kinds, kinds seen once and twice) go to every block.
    """
    sizes = table.column("size").to_pylist()
    asked = np.concatenate([unpack(k, n, KEYS) for k, n in zip(table.column("keys").to_pylist(), sizes)])
    seen = np.concatenate([from_planes(s, np.uint32) for s in table.column("seen").to_pylist()])
    keys, at = np.unique(asked, return_inverse=True)
    counts = np.bincount(at, seen, len(keys)).astype(np.int64)
    totals = [float(x) for x in (counts.sum(), (counts > 0).sum(), (counts == 1).sum(), (counts == 2).sum())]
    back = np.split(counts[at], np.cumsum(sizes)[:-1])
    return pa.table({"block": table.column("block"), "grams": table.column("grams"), "shard": table.column("shard"),
                     "counts": pa.array([planes(b) for b in back], pa.binary()),
                     "totals": pa.array([totals] * len(sizes), pa.list_(pa.float64()))})


class Automaton:
    """States, arcs and failure arcs for the n-grams of one block.

    ``arcs[n]`` has the log10 probability of the last word of every known
    (n+1)-gram; ``failures[n]`` what it costs to leave a state of n+1 words
    for the one without its first word.

    Single words: a share of the words seen once, by absolute discounting, goes
    to unknown words.  Longer n-grams: a history seen c times passes on weight
    as if c**b different words followed it, with b from the growth of the number
    of different n-grams over the whole corpus.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], totals: np.ndarray):
        self.block, self.known = block, [c > 0 for c in counts]
        size, kinds, once, twice = totals[0]
        discount = min(once / (once + 2 * twice), 0.999) if once else 0.5
        self.arcs = [np.log10(np.where(self.known[0], counts[0] - discount, discount * kinds) / size)]
        self.failures = []
        for n in range(1, len(counts)):
            growth = np.log(max(totals[n][1], 2)) / np.log(max(totals[n][0], 3))
            weight = np.maximum(counts[n - 1], 1).astype(float)  # a history never seen is no state
            follow = np.power(weight, growth)
            weight += follow
            self.failures.append(np.log10(follow / weight))
            end = np.empty(len(counts[n]), np.int32)  # any place where the n-gram ends
            end[block.at[n]] = np.arange(len(block.at[n]), dtype=np.int32)
            state = block.at[n - 1][end - 1]
            arc = 10 ** self.arcs[n - 1][block.at[n - 1][end]]
            arc *= follow[state]
            arc += counts[n]
            arc /= weight[state]
            self.arcs.append(np.log10(arc, out=arc))

    def scores(self) -> np.ndarray:
        """log10 probability of every text, reading all of them from left to right."""
        block, deepest = self.block, len(self.known) - 1
        longest = np.argsort(-block.lengths, kind="stable")
        starts, lengths = block.starts[longest], -block.lengths[longest]
        total = np.zeros(len(starts))
        # A state is a number of words before the place.  Every text starts after the end of another.
        state = np.minimum(self.known[0][block.at[0][starts - 1]], deepest).astype(np.int64)
        for step in range(-lengths[0] if len(lengths) else 0):
            reading = np.searchsorted(lengths, -step)
            at, now = starts[:reading] + step, state[:reading].copy()
            after = np.zeros(reading, np.int64)
            for n in range(deepest, 0, -1):
                here = np.flatnonzero(now == n)
                if len(here):
                    gram = block.at[n][at[here]]
                    known = self.known[n][gram]
                    go, fail = here[known], here[~known]
                    total[go] += self.arcs[n][gram[known]]
                    after[go], now[go] = min(n + 1, deepest), -1
                    total[fail] += self.failures[n - 1][block.at[n - 1][at[fail] - 1]]
                    now[fail] = n - 1
            here = np.flatnonzero(now == 0)
            word = block.at[0][at[here]]
            total[here] += self.arcs[0][word]
            after[here] = np.minimum(self.known[0][word], deepest)
            state[:reading] = after
        out = np.empty(len(total))
        out[longest] = total
        return out


def _scoring(order: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs.column("text"), order)
        block.keys.clear()
        counts, totals = [], []
        for n in range(1, order + 1):
            of_n = answers.filter(pa.compute.equal(answers.column("grams"), n)).sort_by("shard")
            counts.append(np.concatenate([from_planes(c.as_py(), np.int64) for c in of_n.column("counts")]))
            totals.append(np.sum(of_n.column("totals").to_pylist(), 0))
        size, kinds = totals[0][:2]
        each = lambda of_word: np.add.reduceat(of_word[block.at[0]], block.starts)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": pa.array(~docs.column("learn").to_numpy()),
            "n_tokens": block.lengths, "n_known": each((counts[0] > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.starts), int(size)),
            "base_score": each(np.log10((counts[0] + 1) / (size + kinds + 1))),
            "score": Automaton(block, counts, totals).scores() if size else np.zeros(len(block.starts))})

    return score


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id", order: int = ORDER) -> DataFrame:
    """Score every text with a model of the texts for which ``learn`` is true.

    Returns doc_id, held_out (not learned from), n_tokens, n_known (tokens that
    the model has seen), train_tokens, base_score (each word by its count alone,
    one added) and score.  A-Z are lower-cased, words are split at white space,
    and each text has an end token, so a null or empty text has one token.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64(doc_id, text), F.lit(parts)).cast("int").alias("block"))
    sent = dealt.groupBy("block").applyInArrow(_counting(order, parts), SENT)
    answers = sent.groupBy("shard", "grams").applyInArrow(_answer, ANSWER)
    result = (f"doc_id {docs.schema[doc_id].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
              "train_tokens long, base_score double, score double")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scoring(order), result)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from those that a checksum of their id does not hold out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 != 2)
