"""Removal of passages that an earlier document has, word by word, behind a count-min prefilter.

A window is a run of ``WORDS`` consecutive words of one text.  Every word that
is covered by a window which also starts in a document with a smaller id goes.

Most windows occur once, so they are never compared exactly.  A count-min
sketch comes first: each block of texts counts its windows in two rows of
counters, the partial sketches are merged by adding, and the smaller of a
window's two counters is never below the number of blocks that hold it.  Only
windows that the sketch puts in several blocks go on to the second pass, which
groups them by 96 bits of their own and finds the first document of each.  The
sketch can take a window for a repeated one, never the other way round.

The sketch grows with the corpus and is never held in one place: its counters
are split into as many shards as there are shuffle partitions, and a partial
sketch travels as compressed positions.  A block learns one bit about each window
that it asks for.  A window that half the corpus contains is sent once a block.
Blocks and shards exchange one message each, so their number should stay in the
thousands: give a shuffle partition some tens of megabytes of text, and corpora
of many terabytes a larger share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.llm.packing import from_planes, pack, planes, unpack

WORDS = 13
# Counters in each of a shard's two rows; more windows than this in a shard only weaken the filter.
COUNTERS = 1 << 24

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_SHIFT = np.uint64(32)

SKETCH = "shard int, block int, size int, first binary, second binary"
ESTIMATES = "block int, shard int, several binary"
ASKED = "shard int, block int, size int, several binary, keys binary, tails binary, docs binary"
EARLIER = "block int, shard int, size int, several binary, earlier binary"


class _Words(dict):
    """Word to its number; each distinct word is hashed once."""

    def __init__(self):
        self.digests = bytearray()

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.digests += xxhash.xxh3_128_digest(word)
        return number


def _bits(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)


def split_words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split()


class Block:
    """The words of some texts, and the distinct windows among them in ascending order of their keys."""

    def __init__(self, docs: pa.Table, shards: int, words: int):
        known = _Words()
        numbers = [np.fromiter(map(known.__getitem__, split_words(t)), np.int32) for t in docs.column("text")]
        self.lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
        number = np.concatenate(numbers)
        del numbers
        digests = np.frombuffer(known.digests, np.uint64).reshape(-1, 2)
        ends = np.cumsum(self.lengths)
        # Nothing comes before or after a document without an id.
        named = np.repeat(~np.array(docs.column("doc_id").is_null()), self.lengths)
        self.starts = np.flatnonzero((np.repeat(ends, self.lengths) - np.arange(len(number)) >= words) & named)
        lanes = []
        for lane in (0, 1):
            word, window = digests[:, lane][number], np.zeros(len(self.starts), np.uint64)
            for i in range(words):
                window = window * _FACTORS[lane] + word[self.starts + i]
            lanes.append((window ^ (window >> _SHIFT)) * _FACTORS[lane])
        docs_of = np.repeat(docs.column("doc_id").fill_null(0).to_numpy().astype(np.int64), self.lengths)[self.starts]
        order = np.argsort(lanes[0])
        # Where two windows share half of their key, the rest decides, so that a block is the same in each pass.
        same = lanes[0][order][1:] == lanes[0][order][:-1]
        if (same & (lanes[1][order][1:] != lanes[1][order][:-1])).any():
            order = np.lexsort(lanes[::-1])
        key, tail, doc = lanes[0][order], (lanes[1][order] >> _SHIFT).astype(np.uint32), docs_of[order]
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (tail[1:] != tail[:-1])])[:len(key)])
        self.keys, self.tails = key[first], tail[first]
        self.docs = np.minimum.reduceat(doc, first) if len(first) else doc
        # For every start of a window: which window it is, and whether a smaller document of this block has it.
        self.window = np.empty(len(key), np.int64)
        self.window[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
        self.repeats = docs_of > self.docs[self.window]
        cuts = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
        ends = [0, *np.searchsorted(self.keys, cuts).tolist(), len(self.keys)]
        self.slices = {s: slice(a, b) for s, (a, b) in enumerate(zip(ends, ends[1:])) if b > a}
        self.shards = shards

    def cells(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """A shard's windows as counters of the first row, in ascending order, and of the second."""
        step = np.uint64((1 << 64) // self.shards // COUNTERS + 1)
        keys = self.keys[self.slices[shard]] - np.uint64((shard << 64) // self.shards)
        return (keys // step).astype(np.uint32), self.tails[self.slices[shard]] // np.uint32((1 << 32) // COUNTERS)


def _message(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table({name: pa.array(values, kinds[kind]) for (name, kind), values in zip(fields, columns)})


def _sketching(shards: int, words: int):
    def sketch(docs: pa.Table) -> pa.Table:
        """One block's partial sketch, cut by shard."""
        block, number, rows = Block(docs, shards, words), docs.column("block")[0].as_py(), []
        for shard in block.slices:
            first, second = block.cells(shard)
            rows.append((shard, number, len(first), pack(first, COUNTERS), pack(np.sort(second), COUNTERS)))
        return _message(SKETCH, rows)

    return sketch


def _estimate(sent: pa.Table) -> pa.Table:
    """Merge the partial sketches of a shard; tell every block which of its counters are above one."""
    rows = list(zip(*(sent.column(c).to_pylist() for c in ("block", "shard", "size"))))
    above = []
    for row in ("first", "second"):
        cells = [unpack(c, n, COUNTERS) for c, (_, _, n) in zip(sent.column(row).to_pylist(), rows)]
        counters = np.zeros(COUNTERS, np.uint8)
        for c in cells:
            at, seen = np.unique(c, return_counts=True)
            counters[at] = np.minimum(counters[at] + np.minimum(seen, 2), 2)
        above.append([np.packbits(counters[c] > 1).tobytes() for c in cells])
    return _message(ESTIMATES, [(block, shard, a + b) for (block, shard, _), a, b in zip(rows, *above)])


def _asking(shards: int, words: int):
    def ask(docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """The windows that other blocks seem to have as well, with the smallest document that has them here."""
        if not docs.num_rows:
            return _message(ASKED, [])
        block, number, rows = Block(docs, shards, words), docs.column("block")[0].as_py(), []
        for shard, bits in zip(estimates.column("shard").to_pylist(), estimates.column("several").to_pylist()):
            part = block.slices[shard]
            size = part.stop - part.start
            several = _bits(bits[:len(bits) // 2], size)
            second = np.empty(size, bool)
            second[np.argsort(block.cells(shard)[1], kind="stable")] = _bits(bits[len(bits) // 2:], size)
            several &= second
            rows.append((shard, number, size, np.packbits(several).tobytes(), block.keys[part][several].tobytes(),
                         block.tails[part][several].tobytes(), planes(block.docs[part][several])))
        return _message(ASKED, rows)

    return ask


def _judge(asked: pa.Table) -> pa.Table:
    """Group a shard's windows exactly; tell every block which of them a smaller document elsewhere has."""
    def joined(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(asked.column(name).to_pylist()), kind)

    keys, tails = joined("keys", np.uint64), joined("tails", np.uint32)
    parts = [from_planes(d, np.int64) for d in asked.column("docs").to_pylist()]
    docs = np.concatenate(parts)
    order = np.lexsort((tails, keys))
    k, t = keys[order], tails[order]
    first = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (t[1:] != t[:-1])])[:len(k)])
    earlier = np.empty(len(k), bool)
    if len(k):
        earlier[order] = docs[order] > np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(k))))
    ends = np.cumsum([len(p) for p in parts])[:-1]
    rows = zip(*(asked.column(c).to_pylist() for c in ("block", "shard", "size", "several")))
    return _message(EARLIER, [(*row, np.packbits(e).tobytes()) for row, e in zip(rows, np.split(earlier, ends))])


def _cutting(shards: int, words: int):
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs, shards, words)
        earlier = np.zeros(len(block.keys), bool)
        for shard, size, several, bits in zip(*(answers.column(c).to_pylist() for c in ("shard", "size", "several", "earlier"))):
            at = block.slices[shard].start + np.flatnonzero(_bits(several, size))
            earlier[at] = _bits(bits, len(at))
        starts = block.starts[block.repeats | earlier[block.window]]
        edges = np.zeros(block.lengths.sum() + 1, np.int64)
        edges[starts] += 1
        edges[starts + words] -= 1  # starts differ, and so do their ends
        covered = np.cumsum(edges[:-1]) > 0
        texts, removed, at = [], [], 0
        for text, n in zip(map(split_words, docs.column("text")), block.lengths.tolist()):
            gone = covered[at:at + n]
            removed.append(int(gone.sum()))
            texts.append(b" ".join([text[i] for i in np.flatnonzero(~gone)] if removed[-1] else text))
            at += n
        nothing = np.array(docs.column("text").is_null())
        return pa.table({"doc_id": docs.column("doc_id"), "text": pa.array(texts, pa.binary(), mask=nothing),
                         "n_words": block.lengths, "n_removed": pa.array(removed, pa.int64())})

    return cut


def remove_repeated_windows(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = WORDS) -> DataFrame:
    """Every document's words without those that a document with a smaller id has in a window of ``words`` words.

    Returns doc_id, text (the words that stay, one space between them), n_words
    and n_removed (long), one row per row of ``docs``; its other columns are left out.
    Words are divided by ASCII white space and compared as they are.  Windows are
    judged on the input, not on what is left of it.

    Ids are whole numbers.  Rows that share an id never remove each other's words.
    A row without an id has no earlier or later documents and stays as it is.
    A null text stays null and has no words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                        F.pmod(F.xxhash64(doc_id, text), F.lit(parts)).cast("int").alias("block"))
    blocks = lambda: dealt.groupBy("block")
    estimates = blocks().applyInArrow(_sketching(parts, words), SKETCH).groupBy("shard").applyInArrow(_estimate, ESTIMATES)
    asked = blocks().cogroup(estimates.groupBy("block")).applyInArrow(_asking(parts, words), ASKED)
    earlier = asked.groupBy("shard").applyInArrow(_judge, EARLIER)
    rest = blocks().cogroup(earlier.groupBy("block")).applyInArrow(
        _cutting(parts, words), "doc_id long, text binary, n_words long, n_removed long")
    return rest.withColumn("text", F.col("text").cast("string"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
