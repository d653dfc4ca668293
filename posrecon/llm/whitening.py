"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Whitened embeddings have components that are uncorrelated and equally spread,
so that distances are not ruled by a few strong directions.  This needs the
eigenvectors of the covariance, which are found without ever forming the
covariance of raw vectors:

* Every partition keeps the mean and the spectrum of the vectors it has seen.
  One more vector, centred, changes the covariance by a matrix of rank one; the new
  eigenvalues solve a secular equation between the old ones.  Directions that
  the vector does not touch, and all but one of those with equal eigenvalues,
  are deflated and stay.
* Spectra of partitions are combined in a tree, by one such update for every
  eigenvector of the other and one for the distance of the means.
* Rounding errors of all these steps go in a last pass: all vectors are
  projected on the basis found, and the small covariance of the projections is
  solved (Rayleigh-Ritz).

What travels is one basis a partition, whose size follows the length of the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.session import materialize

COMPONENTS = 8
# Entries become whole numbers of this fineness, so that sums are exact in any order.
SCALE, OFFSET = 1024, 100_000
LIMIT = 1 << 45
# Summaries of this many partitions are combined by one task.
FAN_IN = 16
_EPS = np.finfo(float).eps

_NUMBERS = pa.list_(pa.float64())
_SUMS = pa.list_(pa.decimal128(38, 0))
SPECTRUM = "n long, sums array<decimal(38,0)>, mean array<double>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros of 1 + sum(weights / (poles - x)) for ascending poles and positive weights.

    Returns the zeros and the matrix ``poles[j] - zeros[i]``, whose entries are
    exact to a few digits since every zero is found as a distance from its nearer pole.
    """
    k = len(poles)
    width = np.append(np.diff(poles), weights.sum())
    gaps = poles[None, :] - poles[:, None]
    value = 1 + (weights / (gaps - width[:, None] / 2)).sum(1)
    upper = (value < 0) & (np.arange(k) < k - 1)  # the zero lies in the upper half, nearer to the next pole
    gaps = np.where(upper[:, None], gaps - width[:, None], gaps)
    low = np.where(upper, -width / 2, np.where(value < 0, width / 2, 0))
    high = np.where(upper, 0, np.where(value < 0, width, width / 2))
    left = np.where(upper, -width, 0.0)
    right = left + width
    below = np.tri(k, dtype=bool)
    x = (low + high) / 2
    for _ in range(60):
        terms = weights / (gaps - x[:, None])
        slopes = terms / (gaps - x[:, None])
        f = 1 + terms.sum(1)
        done = np.abs(f) <= 8 * _EPS * k * (1 + np.abs(terms).sum(1))
        if done.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # Fit a function with the two neighbouring poles and take its zero; halve the interval where that fails.
        a, b = left - x, right - x
        lower, whole = np.where(below, slopes, 0).sum(1), slopes.sum(1)
        c = f - a * lower - b * (whole - lower)
        p, q = (a + b) * f - a * b * whole, a * b * f
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(all="ignore"):
            step = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        x = np.where(done, x, np.where((step > low) & (step < high), step, (low + high) / 2))
    return poles + np.where(upper, width, 0) + x, gaps - x[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) after adding the matrix ``v v'``."""
    z = v @ vectors
    size = z @ z
    small = 8 * _EPS * max(values[-1], size)
    if size <= small * _EPS:
        return values, vectors
    ends = np.flatnonzero(np.diff(values) > small) + 1
    if len(ends) < len(values) - 1:
        vectors = vectors.copy()
        for a, b in zip([0, *ends], [*ends, len(values)]):
            if b - a > 1:  # equal eigenvalues: turn their vectors until all but the last are at right angles to v
                mirror, length = z[a:b].copy(), np.sqrt(z[a:b] @ z[a:b])
                mirror[-1] += np.copysign(length, mirror[-1])
                if length:
                    vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
                    z[a:b - 1], z[b - 1] = 0, -np.copysign(length, z[b - 1])
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    roots, gaps = secular_roots(poles, z[moved] ** 2)
    # The weights for which these roots are exact give eigenvectors at right angles.
    between = poles[None, :] - poles[:, None]
    np.fill_diagonal(between, -1)
    exact = np.sqrt(np.abs(np.prod(gaps / between, 0)))
    turn = np.copysign(exact, z[moved]) / gaps
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    values, changed = values.copy(), vectors[:, moved] @ turn.T
    values[moved] = roots
    vectors = vectors.copy()
    vectors[:, moved] = changed
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums, mean, and eigendecomposition of the summed squares around the mean."""

    def __init__(self, size: int):
        self.n, self.sums, self.mean = 0, [0] * size, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        away = x - self.mean
        if self.n:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        away, n = other.mean - self.mean, self.n + other.n
        updates = [v * np.sqrt(max(e, 0)) for e, v in zip(other.values, other.vectors.T)]
        for v in [*updates, away * np.sqrt(self.n * other.n / n)]:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, v)
        self.mean, self.n = self.mean + away * (other.n / n), n
        self.sums = [a + b for a, b in zip(self.sums, other.sums)]

    def to_arrow(self) -> dict[str, pa.Array]:
        numbers = lambda x: pa.array([x.ravel()], _NUMBERS)
        return {"n": pa.array([self.n], pa.int64()), "sums": pa.array([[Decimal(s) for s in self.sums]], _SUMS),
                "mean": numbers(self.mean), "values": numbers(self.values), "vectors": numbers(self.vectors)}

    @classmethod
    def from_row(cls, row: dict) -> Spectrum:
        s = cls(len(row["mean"]))
        s.n, s.sums = row["n"], [int(x) for x in row["sums"]]
        s.mean, s.values = np.array(row["mean"]), np.array(row["values"])
        s.vectors = np.array(row["vectors"]).reshape(len(s.mean), -1)
        return s


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _learning(size: int):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(size)
        for batch in batches:
            x = _vectors(batch, size)
            spectrum.sums = [a + int(b) for a, b in zip(spectrum.sums, x.sum(0))]
            for row in x.astype(float):
                spectrum.add(row)
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(spectrum.to_arrow())

    return learn


def _combine(rows: pa.Table) -> pa.Table:
    first, *rest = (Spectrum.from_row(r) for r in rows.drop_columns("part").to_pylist())
    for other in rest:
        first.merge(other)
    return pa.table(first.to_arrow())


def _add(rows: pa.Table) -> pa.Table:
    return pa.table({"squares": pa.array([sum(np.array(x) for x in rows.column("squares").to_pylist())], _NUMBERS)})


def _folded(summaries: DataFrame, combine: Callable[[pa.Table], pa.Table]) -> dict | None:
    """One row from the summaries of all partitions, about ``FAN_IN`` of them in a task."""
    numbered = lambda df: materialize(df.withColumn("part", F.monotonically_increasing_id()), "whitening")
    rows = numbered(summaries)
    while (count := rows.count()) > 1:
        group = F.pmod(F.xxhash64("part"), F.lit(-(-count // FAN_IN)))
        rows = numbered(rows.withColumn("part", group).groupBy("part").applyInArrow(combine, summaries.schema))
    found = rows.drop("part").first()
    return found and found.asDict()


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` has learned.

    ``variances`` and ``components`` (rows) are those of the whole numbers that
    :func:`whole_numbers` makes, by falling variance.  A direction in which
    nothing varies has the variance 0.
    """

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray

    def away(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly."""
        top = self.n * max(int(np.abs(x).max(initial=0)), 1) + max(map(abs, self.sums), default=0)
        kind = np.int64 if top < 1 << 62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the entries of ``(n * x - sums)**2``, exactly; None where it needs more than 64 bits."""
        away = self.away(x)
        if away.size and away.shape[1] * int(np.abs(away).max()) ** 2 >= 1 << 63:
            away = away.astype(object)
        return [s if s < 1 << 63 else None for s in map(int, (away * away).sum(1))]

    def project(self, x: np.ndarray, count: int) -> np.ndarray:
        """Whitened components; not a number where nothing varies."""
        spread = np.sqrt(self.variances[:count])
        with np.errstate(all="ignore"):
            return np.where(spread > 0, (self.away(x) / self.n).astype(float) @ self.components[:count].T / spread, np.nan)


def whole_numbers(vector: Column | str) -> Column:
    """Entries as whole numbers, ``floor(1024 * entry) + 100000``; beyond 2**45 they stay at that limit."""
    whole = lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))) + OFFSET
    return F.transform(vector, whole)


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> tuple[DataFrame, int]:
    """(vec_id, x) of all vectors without null or non-finite entries, and their length."""
    entry = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("x")).where(F.col("x").isNotNull() & F.forall("x", entry))
    most = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    return rows.where(F.size("x") == size).withColumn("x", whole_numbers("x")), size


def _squares(size: int, project: Callable[[np.ndarray], np.ndarray]):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, False
        for batch in batches:
            y = project(_vectors(batch, size))
            total, seen = total + y.T @ y, seen or len(y) > 0
        if seen:
            yield pa.RecordBatch.from_pydict({"squares": pa.array([total.ravel()], _NUMBERS)})

    return add_up


def covariance(vectors: DataFrame, size: int, n: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``project`` makes of the vectors; it has to centre them."""
    squares = np.array(_folded(vectors.select("x").mapInArrow(_squares(size, project), "squares array<double>"), _add)["squares"])
    return squares.reshape(int(np.sqrt(len(squares))), -1) / n


def fit_whitening(vectors: DataFrame, size: int) -> Whitening | None:
    """Learn from all rows of ``vectors`` (vec_id, x); None if there are none."""
    found = size and _folded(vectors.select("x").mapInArrow(_learning(size), SPECTRUM), _combine)
    if not found:
        return None
    spectrum = Spectrum.from_row(found)
    basis = np.linalg.qr(spectrum.vectors)[0].T
    start = Whitening(spectrum.n, tuple(spectrum.sums), np.ones(size), basis)
    variances, turn = np.linalg.eigh(covariance(vectors, size, start.n, lambda x: start.project(x, size)))
    variances = np.where(variances > 8 * size * _EPS * variances[-1], variances, 0)
    return Whitening(start.n, start.sums, variances[::-1], (turn.T @ basis)[::-1])


def whiten(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings: one row for every usable vector and component, from 1 by falling variance.

    Returns vec_id, component, n (vectors learned from), deviation (exact squared
    distance from the mean, times ``n**2``, of the whole numbers; null if it needs
    more than 64 bits), whitened, explained (the component's share of all
    variance) and identity_error: the largest entry of the covariance of the
    result that differs from that of uncorrelated components with variance 1.

    Vectors that are null or hold null or non-finite entries are left out, as are
    those of another length than most have (of several such lengths the longest
    counts).  Equal rows count each.  Where nothing varies, whitened is null, and
    the identity error does not regard the component.
    """
    vectors, size = usable_vectors(table, vec_id, vector)
    schema = (f"vec_id {table.schema[vec_id].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    model = fit_whitening(vectors, size)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    count = min(components, size)
    varied = int((model.variances[:count] > 0).sum())
    error = float(np.abs(covariance(vectors, size, model.n, lambda x: model.project(x, varied)) - np.eye(varied)).max()) if varied else None
    explained = model.variances[:count] / (model.variances.sum() or 1)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch, size)
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(rows), model.n)), "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(rows)),
                "whitened": pa.array(model.project(x, count).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(explained, len(x))), "identity_error": pa.array([error] * len(rows), pa.float64())})

    return vectors.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of a folder of tables, reduced to their strongest components and whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
