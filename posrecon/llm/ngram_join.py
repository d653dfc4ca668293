"""Near-duplicate documents: a similarity join on word n-grams by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word
n-grams is at least 0.8.

A text is represented by ``COORDINATES`` minimum hashes of its set; two texts
agree in a coordinate as often as they are similar.  A run puts all texts in
one node and splits it on coordinates sampled at random, 1/0.8 of them on
average: texts that agree there go on together.  Nodes with more than ``LEAF``
texts are split again, up to ``DEPTH`` times; in the others all texts are
compared by their coordinates.  ``runs_for`` tells how many runs reach the
target recall.

Texts that came near each other form groups, within which all n-gram sets are
compared exactly.  Groups of any size are cut into blocks and every pair of
blocks is compared somewhere, so none is gathered whole.  Comparisons return
sums per text and at most one tree of links, never all pairs.

Equal texts are one node throughout.  Texts and n-grams are told apart by
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.operators.graph import connected_components
from posrecon.session import materialize

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
COORDINATES = 128
LEAF = 512       # texts compared at once with each other, or with as many others
DEPTH = 3
BLOCK_GRAMS = 2_000_000  # n-grams of one block
# Estimates this much lower still count as near; three standard deviations of an estimate.
SLACK = 3 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(0, 2 ** 63, (2, COORDINATES), np.int64).astype(np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _FACTOR
    return x ^ (x >> _SHIFT)


def runs_for(recall: float = RECALL) -> int:
    """Runs after which two texts of just the least similarity have met with this chance.

    A split follows one coordinate, and with chance ``1 / SIMILARITY - 1`` a
    second one; the texts must meet in one of them at each of ``DEPTH`` + 1 splits.
    """
    second, meet = 1 / SIMILARITY - 1, 1.0
    for _ in range(DEPTH + 1):
        meet = (1 - second) * SIMILARITY * meet + second * (1 - (1 - SIMILARITY * meet) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def grams_of(text: str | None, words: int = WORDS) -> tuple[int | None, np.ndarray]:
    """A hash of the text's words, and the set of its n-grams; a shorter text is one n-gram, no words are none."""
    parts = (text or "").lower().split()
    if not parts:
        return None, np.empty(0, np.uint64)
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(parts)}
    one = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
    n = max(len(one) - words + 1, 1)
    gram = one[:n].copy()
    for j in range(1, min(words, len(one))):
        gram = _mix(gram) + one[j:n + j]
    return xxhash.xxh3_64_intdigest(one.tobytes()) - 2 ** 63, np.unique(_mix(gram))


def coordinates_of(grams: np.ndarray) -> np.ndarray:
    """The minimum hashes of a set of n-grams."""
    low = np.full(COORDINATES, 2 ** 64 - 1, np.uint64)
    for i in range(0, len(grams), 4096):
        part = (grams[i:i + 4096, None] ^ _RANDOM[0]) * (_RANDOM[1] | np.uint64(1))
        low = np.minimum(low, part.min(0))
    return (_mix(low) >> _SHIFT).astype(np.uint32)


def split(nodes: np.ndarray, coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes of texts in ``nodes`` and the row each belongs to.  The node alone decides where it is split."""
    first = _mix(nodes * _FACTOR + np.uint64(1))
    second = _mix(nodes * _FACTOR + np.uint64(2))
    also = (_mix(second) >> _SHIFT).astype(np.float64) / 2 ** 32 < 1 / SIMILARITY - 1
    out, rows = [], []
    for pick, there in ((first, np.ones(len(nodes), bool)), (second, also)):
        at = np.flatnonzero(there)
        place = (pick[at] % np.uint64(COORDINATES)).astype(np.int64)
        value = coordinates[at, place].astype(np.uint64)
        out.append(_mix(_mix(nodes[at] ^ (place.astype(np.uint64) << _SHIFT)) + value))
        rows.append(at)
    return np.concatenate(out), np.concatenate(rows)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, signs = [], []
        for text in batch.column(1):  # one at a time becomes a Python string, since a batch may hold many long ones
            key, grams = grams_of(text.as_py())
            keys.append(key)
            signs.append(None if key is None else coordinates_of(grams).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(signs, pa.binary())],
                                         ["doc_id", "key", "coordinates"])


def _splitting(runs: int):
    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches of (node, key, coordinates); a null node stands for the root of every run."""
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(1).to_numpy()
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, COORDINATES)
            if batch.column(0).null_count:
                parts = [split(np.full(len(keys), r + 1, np.uint64), values) for r in range(runs)]
            else:
                parts = [split(batch.column(0).to_numpy().astype(np.uint64), values)]
            for nodes, rows in parts:
                yield pa.RecordBatch.from_arrays([pa.array(nodes.astype(np.int64)), pa.array(keys[rows])], ["node", "key"])

    return children


def _tree(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links the smallest row that it is connected with."""
    label = np.arange(len(near))
    while True:
        lower = np.where(near, label, len(near)).min(1)
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _in_units(compare: Callable, schema: pa.Schema):
    """Apply ``compare`` to each comparison unit of a group of them."""
    def run(table: pa.Table) -> pa.Table:
        units = table.column("unit").to_numpy()
        order = np.argsort(units, kind="stable")
        cuts = np.flatnonzero(np.diff(units[order])) + 1
        out = [compare(table.take(pa.array(rows))) for rows in np.split(order, cuts) if len(rows) > 1 or schema.names[-1] == "links"]
        return pa.concat_tables([schema.empty_table(), *(pa.table(x, schema) for x in out if x is not None)])

    return run


def _near(table: pa.Table) -> list | None:
    """Links of the texts in one unit to the smallest one they are near to, by their coordinates."""
    keys = table.column("key").to_numpy()
    values = np.frombuffer(b"".join(table.column("coordinates").to_pylist()), np.uint32).reshape(-1, COORDINATES)
    agree = np.zeros((len(keys), len(keys)), np.uint8)
    for column in values.T:
        agree += column[:, None] == column
    label = _tree(agree >= (SIMILARITY - SLACK) * COORDINATES)
    linked = label != np.arange(len(keys))
    return [keys[linked], keys[label[linked]]] if linked.any() else None


def _exact(table: pa.Table) -> list:
    """Per text of one unit: its smallest partner's tree and how many documents it is linked to.

    In a unit of two blocks only links from one block to the other count.
    """
    keys, copies, block = (table.column(c).to_numpy() for c in ("key", "copies", "block"))
    sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
    size = np.array([len(s) for s in sets], np.float32)
    kinds, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size.astype(np.int64))
    shared = times[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    kept, column = np.unique(column, return_inverse=True)
    for start in range(0, len(kept), width):
        a, b = np.searchsorted(column, (start, start + width))
        there = np.zeros((len(sets), min(width, len(kept) - start)), np.float32)
        there[row[a:b], column[a:b] - start] = 1
        common += there @ there.T
    near = common >= np.float32(SIMILARITY - 1e-6) * (size[:, None] + size - common)
    np.fill_diagonal(near, False)
    if table.column("cross")[0].as_py():
        near &= block[:, None] != block
    return [keys, keys[_tree(near)], near @ copies]


def _compared(rows: DataFrame, node: str, blocks, compare: Callable, schema: pa.Schema) -> DataFrame:
    """Compare all rows of each ``node``, cut into ``blocks`` blocks, one unit for each pair of blocks."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    units = (rows.withColumn("blocks", blocks).withColumn("block", own).select("*", other.alias("other"))
             .withColumn("cross", F.col("block") != F.col("other"))
             .withColumn("unit", F.xxhash64(node, F.least("block", "other"), F.greatest("block", "other")))
             .drop(node, "other", "blocks"))
    kinds = ", ".join(f"{f.name} long" for f in schema)
    return units.groupBy(F.pmod("unit", F.lit(parts))).applyInArrow(_in_units(compare, schema), kinds)


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """Classes of near-duplicate documents of ``docs`` (doc_id, text, ...).

    Returns per row doc_id, class_id (the smallest doc_id of all documents it
    is linked to, directly or through others), copies (documents with the same
    words, itself included) and links (other documents of at least the least
    similarity, copies included).  A text without words is linked to nothing.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(_sign, f"doc_id {id_type}, key long, coordinates binary"), "ngram_join")
    nodes = materialize(signed.where("key is not null").groupBy("key").agg(
        F.first("coordinates").alias("coordinates"), F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")), "ngram_join")

    children = _splitting(runs_for(recall))
    level, leaves = nodes.select(F.lit(None).cast("long").alias("node"), "key", "coordinates"), []
    for depth in range(DEPTH + 1):
        reached = materialize(level.mapInArrow(children, "node long, key long"), "ngram_join")
        sizes = reached.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        full = materialize(reached.join(sizes, "node").join(nodes.select("key", "coordinates"), "key"), "ngram_join")
        leaves.append(full if depth == DEPTH else full.where(F.col("n") <= LEAF))
        level = full.where(F.col("n") > LEAF).select("node", "key", "coordinates")
        if level.isEmpty():
            break
    leaf = leaves[0]
    for more in leaves[1:]:
        leaf = leaf.unionByName(more)
    long = pa.int64()
    edges = _compared(leaf, "node", F.ceil(F.col("n") / LEAF), _near, pa.schema([("src", long), ("dst", long)]))
    groups = materialize(connected_components(edges.distinct()), "ngram_join")

    members = groups.withColumnRenamed("node", "key").join(nodes.drop("coordinates"), "key")
    found = (texts.join(members.select("doc_id").distinct(), "doc_id")
             .mapInArrow(_sets, "key long, grams binary").dropDuplicates(["key"]))
    sets = materialize(members.join(found, "key").withColumn("size", F.octet_length("grams") / 8), "ngram_join")
    sizes = sets.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / LEAF), F.ceil(F.sum("size") / BLOCK_GRAMS)).alias("n"))
    rows = sets.join(sizes, "component").select("component", "key", "copies", "grams", "n")
    exact = materialize(_compared(rows, "component", F.col("n"), _exact,
                                  pa.schema([("src", long), ("dst", long), ("links", long)])), "ngram_join")
    classes = connected_components(exact.select("src", "dst")).withColumnRenamed("node", "key")
    links = exact.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    classes = materialize(classes.join(links, "key").join(nodes.select("key", "doc_id"), "key"), "ngram_join")
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    per_text = (nodes.select("key", "copies", F.col("doc_id").alias("first"))
                .join(classes.join(smallest, "component").select("key", "class_id", "links"), "key", "left"))
    return (signed.select("doc_id", "key").join(per_text, "key", "left")
            .select("doc_id", F.coalesce("class_id", "first", "doc_id").alias("class_id"),
                    F.coalesce("copies", F.lit(1)).alias("copies"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links")))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [grams_of(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()),
                                          pa.array([g.tobytes() for _, g in found], pa.binary())], ["key", "grams"])


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest doc_id.

    Different texts that share a doc_id are judged apart, and of near duplicates
    among them one stays.  Rows that are equal in doc_id and text count as one
    document; rows without a doc_id stay.
    """
    rows = docs.where("doc_id is not null").withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    kept = (near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("doc_id = class_id")
            .select(F.col("doc_id").alias("_row")).distinct())
    one = rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
    return one.unionByName(docs.where("doc_id is null")).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
