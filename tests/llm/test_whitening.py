import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lavka.llm import whitening


def test_factor_and_rotation_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 2), (7, 7), (8, 5), (33, 33)):
        half = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank).clip(max=6)
        v = half @ half.T
        factor = whitening.triangular_factor(v)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, v, rtol=1e-12, atol=1e-14 * v.max())
        turned = whitening.orthogonal_columns(factor)
        norms = np.sort((turned ** 2).sum(0))[::-1]
        assert np.allclose(norms, np.linalg.eigvalsh(v)[::-1][:rank], rtol=1e-6)
        unit = turned / np.sqrt((turned ** 2).sum(0))
        assert np.abs(unit.T @ unit - np.eye(rank)).max() < 1e-13


def _plain(vectors, most=16):
    """The same by numpy's own eigenvectors, in one process."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    fitted = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fitted), fitted.sum(0)
    off = fitted - sums / n
    values, axes = np.linalg.eigh(off.T @ off / n)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    return n, deviation, (np.array(x) - sums / n) @ axes / np.sqrt(values), values


def test_matches_numpy_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    vectors += vectors[:40]
    odd = [None, [], [None] * 20, [math.nan] + [0.0] * 19, [math.inf] * 20, [1.0] * 3]
    rows = [(i if i else None, v, "x") for i, v in enumerate(vectors + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string").repartition(5))
    got = {((r["vec_id"] or 0), r["component"]): r for r in found.collect()}
    n, deviation, whitened, values = _plain(vectors)
    assert len(got) == len(vectors) * 16
    signs = [np.sign(got[1, c + 1]["whitened"] * whitened[1, c]) for c in range(16)]
    for (i, c), r in got.items():
        assert r["n"] == n == 300 and r["deviation"] == deviation[i]
        assert r["whitened"] == pytest.approx(signs[c - 1] * whitened[i, c - 1], abs=1e-7)
    one = got[1, 1]
    assert one["identity_error"] < 1e-9 and one["explained"] == pytest.approx(values[0] / _plain(vectors, 20)[3].sum(), rel=1e-9)


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e13, 0.0]), (2, [-1e13, 1.0]), (3, [5.0, 2.0]), (4, [1e300, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("component = 1").collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == dict(enumerate(_plain([r[1] for r in rows[:3]])[1], 1))


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    few = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 6.0])], schema))
    assert few.agg(F.max("component")).first()[0] == 1
