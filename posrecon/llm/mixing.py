"""Mixing of sources: documents are sampled so that sources, languages and topics get the shares they should have.

Iterative proportional fitting finds a factor for every source, language and
topic such that the tokens of each cell (source x language x topic), times its
three factors, add up to all target shares at once.  A document's chance to be
taken is proportional to its cell's factor.

The number of sources may grow with the corpus, so their factors stay in Spark:
each cycle is one aggregation that fits all sources and returns a language x
topic table, whose size follows the number of labels.  All work on documents
is DataFrame functions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.session import materialize

# Target shares are the observed ones raised to these powers: below 1 evens them out.
EVENING = {"source": 0.5, "lang": 0.7, "topic": 0.7}
# Part of all tokens that the sample should hold.
FRACTION = 0.5
CYCLES = 100
TOLERANCE = 1e-6
# A share that is off its target by more than this part is reported.
REPORTED = 0.001
CELL = ["source", "lang", "topic"]

logger = logging.getLogger(__name__)


def topic_of(text: Column | str) -> Column:
    """A document's kind by its wording: table, legal, contact or prose."""
    t = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    return (F.when(t.contains(" | "), "table")
            .when(t.contains("license") | t.contains("copyright") | t.contains("all rights reserved"), "legal")
            .when(t.contains("@"), "contact").otherwise("prose"))


def _flattened(observed: dict[str, float], power: float) -> dict[str, float]:
    raised = {k: v ** power for k, v in observed.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def _lookup(values: dict[tuple[str, str], float]) -> Column:
    return F.create_map(*[x for (a, b), v in values.items() for x in (F.struct(F.lit(a).alias("lang"), F.lit(b).alias("topic")), F.lit(float(v)))])


def _with_wishes(shares: dict[str, float], wished: Mapping[str, float]) -> dict[str, float]:
    """``shares`` with the wished ones in place; the others divide the rest as before."""
    wished = {k: v for k, v in wished.items() if k in shares}
    rest = sum(v for k, v in shares.items() if k not in wished)
    left = max(1 - sum(wished.values()), 0)
    mixed = {k: wished.get(k, v * left / rest if rest else 0.0) for k, v in shares.items()}
    return {k: v / sum(mixed.values()) for k, v in mixed.items()}


def fit_factors(cells: DataFrame, evening: dict[str, float], targets: Mapping[str, Mapping[str, float]] = {},
                ) -> tuple[DataFrame, dict[tuple[str, str], float], dict[tuple[str, str], float]]:
    """Factors by source (source, factor) and by (language, topic) of ``cells`` (source, lang, topic, tokens).

    The third result tells, for every language and topic of a cell, by which
    part the less well met of its two targets is missed.  Where targets conflict
    (a language that occurs in one source only cannot have a smaller share than
    that source), the cycles stop once they bring nothing more.
    """
    table = {(r["lang"], r["topic"]): float(r["n"]) for r in cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("n")).collect()}
    size = sum(table.values())
    margins = [{}, {}]
    for cell, n in table.items():
        for margin, name in zip(margins, cell):
            margin[name] = margin.get(name, 0) + n
    wanted = [_with_wishes(_flattened(m, evening[k]), targets.get(k, {})) for m, k in zip(margins, ("lang", "topic"))]
    own = F.pow(F.sum("tokens") / F.lit(size), F.lit(evening["source"]))
    sources = materialize(cells.groupBy("source").agg(own.alias("target"), F.collect_list(
        F.struct(F.struct("lang", "topic").alias("cell"), (F.col("tokens") / F.lit(size)).alias("share"))).alias("cells")), "mixing")
    wishes = targets.get("source", {})
    named = F.col("source").isin(list(wishes))
    have = sources.agg(F.sum(F.when(~named, F.col("target"))).alias("rest"), F.collect_set(F.when(named, F.col("source"))).alias("named")).first()
    wishes = {k: v for k, v in wishes.items() if k in (have["named"] or ())}
    left = max(1 - sum(wishes.values()), 0) if have["rest"] else 0.0
    whole = sum(wishes.values()) + left or 1.0
    target = F.col("target") / F.lit(have["rest"] or 1.0) * F.lit(left)
    if wishes:
        wish = F.create_map(*[F.lit(x) for k, v in wishes.items() for x in (k, float(v))])
        target = F.coalesce(F.try_element_at(wish, F.col("source")), target)

    def fitted(factors: dict) -> DataFrame:
        weighted = F.aggregate("cells", F.lit(0.0), lambda s, c: s + c["share"] * _lookup(factors)[c["cell"]])
        return sources.withColumn("factor", target / F.lit(whole) / weighted)

    factor = [dict.fromkeys(m, 1.0) for m in margins]
    both = lambda: {(a, b): factor[0][a] * factor[1][b] for a, b in table}
    missed, moves = [{}, {}], []
    for _ in range(CYCLES if table else 0):
        rows = (fitted(both()).select("factor", F.explode("cells").alias("c")).groupBy("c.cell")
                .agg(F.sum(F.col("factor") * F.col("c.share")).alias("n")).collect())
        shares = {tuple(r["cell"]): r["n"] for r in rows}
        before = both()
        missed = [{}, {}]
        for cell, n in shares.items():
            for side in (0, 1):
                missed[side][cell[side]] = missed[side].get(cell[side], 0) + n * before[cell]
        missed = [{k: abs(n / goal[k] - 1) if goal[k] else float(n > 0) for k, n in m.items()} for m, goal in zip(missed, wanted)]
        moves.append(max(max(m.values()) for m in missed))
        # Small against the tolerance, or no better than ten cycles ago.
        if moves[-1] < TOLERANCE or len(moves) > 10 and moves[-1] > 0.99 * moves[-11]:
            break
        for side in (0, 1):
            sums: dict[str, float] = {}
            for cell, n in shares.items():
                sums[cell[side]] = sums.get(cell[side], 0) + n * factor[0][cell[0]] * factor[1][cell[1]]
            for name, n in sums.items():
                if n:
                    factor[side][name] *= wanted[side][name] / n
    off = {(a, b): max(missed[0][a], missed[1][b]) for a, b in table}
    if off and max(off.values()) > REPORTED:
        worst = {k: round(v, 3) for m in missed for k, v in sorted(m.items(), key=lambda x: -x[1])[:3] if v > REPORTED}
        logger.warning("the target shares conflict; these are missed by a part of: %s", worst)
    return (fitted(both()) if table else sources.withColumn("factor", F.lit(1.0))).select("source", "factor"), both(), off


def _labels(docs: DataFrame, topic: Column | None) -> dict[str, Column]:
    return {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")),
            "topic": F.coalesce(topic_of("text") if topic is None else topic, F.lit("")),
            "row": F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])}


def _taken() -> Column:
    draw = (F.xxhash64("doc_id", "row", F.lit("mixing")).cast("double") / F.lit(2.0 ** 64)) + 0.5
    return draw < F.col("chance")


def fit_cells(cells: DataFrame, evening: dict[str, float], fraction: float, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with factor, chance and off_target."""
    sources, pairs, off = fit_factors(cells, evening, targets)
    if not pairs:
        return cells.select("*", F.lit(1.0).alias("factor"), F.lit(1.0).alias("chance"), F.lit(0.0).alias("off_target"))
    cell = F.struct("lang", "topic")
    cells = materialize(cells.join(sources, "source").withColumn("factor", F.col("factor") * _lookup(pairs)[cell])
                        .withColumn("off_target", _lookup(off)[cell]), "mixing")
    scale, whole = 0.0, -1.0
    while True:
        full = F.col("factor") * F.lit(scale) > 1 - 1e-9
        taken, rest, size = cells.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)),
                                      F.sum(F.when(~full, F.col("tokens") * F.col("factor")).otherwise(0.0)), F.sum("tokens")).first()
        if taken == whole or not rest:
            break
        scale, whole = max(fraction * size - taken, 0) / rest, taken
    return cells.withColumn("chance", F.when(full, 1.0).otherwise(F.col("factor") * F.lit(scale)))


def _token_cells(docs: DataFrame, topic: Column | None) -> tuple[DataFrame, DataFrame]:
    """(doc_id, row, source, lang, topic, tokens) of all documents, and the tokens of every cell."""
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long")
    labels = _labels(docs, topic)
    rows = docs.select("doc_id", *[labels[c].alias(c) for c in ("row", *CELL)], words.alias("tokens"))
    rows = materialize(rows, "mixing")
    return rows, materialize(rows.groupBy(*CELL).agg(F.sum("tokens").alias("tokens")), "mixing")


def mixture(docs: DataFrame, evening: dict[str, float] = EVENING, fraction: float = FRACTION,
            targets: Mapping[str, Mapping[str, float]] = {}, topic: Column | None = None) -> DataFrame:
    """Chances of ``docs`` (doc_id, text, source, lang) and who is taken, without their texts.

    ``targets`` names shares of all tokens that are wanted as they are, such as
    ``{"source": {"web": 0.6}}``; labels it does not name divide the rest, evened out.
    ``topic`` is the documents' topic where something better than :func:`topic_of` is known.

    Returns doc_id, row (a hash of the whole document row), source, lang,
    topic, tokens, factor, chance, taken and off_target, the part by which the share of the
    document's language or topic misses its target, above zero where targets
    conflict.  The chances add up to ``fraction`` of all tokens; cells whose
    chance would exceed 1 are taken whole and the others make up for it.  A
    missing source, language or topic is a label of its own ('').  A text
    without words counts as one token.
    """
    rows, cells = _token_cells(docs, topic)
    cells = fit_cells(cells, evening, fraction, targets)
    return (rows.join(cells.drop("tokens"), CELL).withColumn("taken", _taken())
            .select("doc_id", "row", *CELL, "tokens", "factor", "chance", "taken", "off_target"))


def sample_mixture(docs: DataFrame, topic: Column | None = None, **choices) -> DataFrame:
    """The documents that :func:`mixture` takes with the same arguments, with their own columns.

    A document's fate follows from its cell and its own row, so the texts are not moved.
    """
    _, cells = _token_cells(docs, topic)
    cells = fit_cells(cells, choices.get("evening", EVENING), choices.get("fraction", FRACTION), choices.get("targets", {}))
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    labelled = docs.select(document, "doc_id", *[c.alias(name) for name, c in _labels(docs, topic).items()])
    return labelled.join(cells.select(*CELL, "chance"), CELL).where(_taken()).select("document.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to enter the training mixture and whether it does."""
    return mixture(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row")
