"""Incremental spectra, and whitened rows against a direct eigendecomposition."""

from math import floor, inf, nan

import numpy as np
import pytest

from posrecon.llm.whitening import Spectrum, rank_one_update, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n long"


@pytest.mark.parametrize("seed", range(6))
def test_updates_follow_the_matrix(seed):
    rng = np.random.default_rng(seed)
    size = [1, 2, 5, 20, 64, 30][seed]
    values, vectors, matrix = np.zeros(size), np.eye(size), np.zeros((size, size))
    for i in range(150):
        v = rng.normal(size=size) * 10.0 ** rng.integers(-3, 3)
        if i % 5 == 0:
            v[rng.integers(size):] = 0  # touches some directions only
        if i % 7 == 0:
            v = vectors[:, rng.integers(size)] * 3.0
        matrix += np.outer(v, v)
        values, vectors = rank_one_update(values, vectors, v)
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-11
        assert np.abs(vectors * values @ vectors.T - matrix).max() < 1e-11 * (1 + np.abs(matrix).max())
        assert (np.diff(values) >= 0).all()


def test_merged_spectra_equal_one():
    rows = np.random.default_rng(3).normal(size=(90, 7)) * range(1, 8) + 1000
    parts = [Spectrum(7) for _ in range(3)]
    for part, xs in zip(parts, np.split(rows, [1, 40])):
        for x in xs:
            part.add(x)
    parts[0].merge(parts[1])
    parts[0].merge(parts[2])
    wanted = np.linalg.eigvalsh(np.cov(rows.T, bias=True) * 90)
    assert parts[0].n == 90 and np.allclose(parts[0].mean, rows.mean(0)) and np.allclose(parts[0].values, wanted)


def check(got, vectors, components=8):
    """Compare rows (vec_id, component, ...) with figures worked out from whole numbers and a direct decomposition."""
    good = [(i, v) for i, v in vectors if v is not None and all(c is not None and abs(c) < inf for c in v)]
    x = [[floor(1024 * float(np.float32(c))) + 100000 for c in v] for _, v in good]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    away = [[n * a - s for a, s in zip(row, sums)] for row in x]
    centred = np.array([[a / n for a in row] for row in away])
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis.T[::-1]
    rows = {}
    for r in got:
        rows.setdefault(r["component"], []).append(r)
    assert sorted(rows) == list(range(1, min(components, len(sums)) + 1))
    for k, part in rows.items():
        assert sorted((r["vec_id"], r["deviation"]) for r in part) == sorted((i, sum(a * a for a in row)) for (i, _), row in zip(good, away))
        assert all(r["n"] == n and r["identity_error"] < 1e-9 and abs(r["explained"] - values[k - 1] / values.sum()) < 1e-10 for r in part)
        want = dict(zip([i for i, _ in good], centred @ basis[k - 1] / np.sqrt(values[k - 1])))
        sign = np.sign(sum(r["whitened"] * want[r["vec_id"]] for r in part))
        assert all(abs(r["whitened"] * sign - want[r["vec_id"]]) < 1e-8 for r in part)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(c) for c in rng.normal(size=12) * range(1, 13) / 10 + 3]) for i in range(80)]
    vectors += [(100, None), (101, [None] * 12), (102, [1.0] * 11 + [nan]), (103, [inf] + [0.0] * 11), vectors[5]]
    table = spark.createDataFrame([(*v, 1) for v in vectors], SCHEMA).repartition(5)
    check(whiten(table).collect(), vectors)
    mixed = table.unionByName(spark.createDataFrame([(200, [1.0], 1), (201, [], 1)], SCHEMA))
    check(whiten(mixed, components=3).collect(), vectors, 3)


def test_too_little_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA)).collect() == []
    alone = whiten(spark.createDataFrame([(None, [1.0, 2.0], 1)], SCHEMA)).collect()
    assert [(r["component"], r["deviation"], r["whitened"], r["identity_error"]) for r in alone] == [(1, 0, None, None), (2, 0, None, None)]
    line = whiten(spark.createDataFrame([(i, [float(i), 0.0], 1) for i in range(4)], SCHEMA)).collect()
    assert all((r["whitened"] is None) == (r["component"] == 2) and r["identity_error"] < 1e-12 for r in line)
    far = whiten(spark.createDataFrame([(i, [i * 3e38, float(i)], 1) for i in (-1, 0, 1)], SCHEMA)).collect()
    assert len(far) == 6 and {r["deviation"] for r in far if r["vec_id"]} == {None}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_query_on_whole_table(spark, folder, request):
    folder = request.getfixturevalue(folder)
    vectors = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(whitened_embeddings(spark, folder).collect(), vectors)
