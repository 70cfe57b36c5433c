"""Whitening of embeddings: decorrelated components of unit variance, strongest first.

The covariance is summed in exact integers over the distinct vectors, so it does not depend on how
rows are spread over tasks. A pivoted Cholesky factorisation of the scatter gives a triangular
factor; one-sided Jacobi rotations make its columns orthogonal. Their squared norms are then the
eigenvalues and the normalised columns the components, to full precision also for weak ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import stored

# Entries are taken to a grid of 1/64, shifted to positive integers.
GRID = 64
SHIFT = 1_000_000
COMPONENTS = 16
# Larger entries have no place on the grid.
LARGEST = float(1 << 52)
_EXACT_FLOAT = 1 << 53
_EXACT_LONG = 1 << 63


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with per-dimension ``sums``; unit ``components`` (rows), ``eigenvalues``, their ``trace``."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as an integer vector near it and ``n`` times the rest."""
        near = [round(s / self.n) if s < _EXACT_FLOAT else s // self.n for s in self.sums]
        return np.array(near, np.int64), np.array([s - self.n * m for s, m in zip(self.sums, near, strict=True)], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        near, rest = self.centre()
        return (x - near) - rest / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact ``sum((n * x - sums) ** 2)`` per vector, as decimal(38,0)."""
        near, rest = self.centre()
        off = x - near
        widest = self.n * int(np.abs(off).max(initial=0)) + int(np.abs(rest).max(initial=0))
        if widest * widest * x.shape[1] >= _EXACT_LONG:
            off, rest = off.astype(object), rest.astype(object)
        found = ((off * self.n - rest) ** 2).sum(axis=1)
        return pa.array(found.tolist(), pa.decimal128(38, 0)) if found.dtype == object else pa.array(found).cast(pa.decimal128(38, 0))


def triangular_factor(v: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T == v`` by Cholesky with the largest remaining diagonal entry as pivot.

    It has as many columns as ``v`` has rank; its rows keep the order of ``v``.
    """
    rest, columns = v.copy(), []
    least = len(v) * np.finfo(float).eps * max(v.diagonal().max(initial=0.0), 0.0)
    while len(columns) < len(v) and rest.diagonal().max() > least:
        p = int(rest.diagonal().argmax())
        column = rest[:, p] / np.sqrt(rest[p, p])
        rest -= np.outer(column, column)
        rest[p, :] = rest[:, p] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(v), -1)


def orthogonal_columns(f: np.ndarray) -> np.ndarray:
    """``f`` times a rotation, with columns at right angles: one-sided Jacobi over disjoint pairs at once."""
    f, n = f.copy(), f.shape[1]
    seats = list(range(n + n % 2))  # with an odd number, one column rests in each turn
    worst = 1.0 if n > 1 else 0.0
    # Each pass squares the remaining error, so the pass that starts below 1e-8 ends at rounding error.
    while worst > 1e-8:
        worst = 0.0
        for _ in seats[1:]:
            pairs = [(a, b) for a, b in zip(seats[:len(seats) // 2], reversed(seats), strict=False) if a < n and b < n]
            p, q = map(list, zip(*pairs, strict=True))
            x, y = f[:, p], f[:, q]
            a, b, across = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            worst = max(worst, float((np.abs(across) / np.sqrt(a * b)).max()))
            turn = (b - a) / np.where(across == 0, 1.0, 2 * across)
            tangent = np.where(across == 0, 0.0, np.where(turn < 0, -1.0, 1.0) / (np.abs(turn) + np.hypot(1.0, turn)))
            cos = 1 / np.hypot(1.0, tangent)
            f[:, p], f[:, q] = cos * (x - tangent * y), cos * (tangent * x + y)
            seats.insert(1, seats.pop())
    return f


def _on_grid(vector: str) -> Column:
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * GRID).cast("long") + SHIFT)


def usable(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``(key, x)``: the vectors on the integer grid, without those that are NULL, empty or hold a NULL or non-finite entry."""
    good = F.forall(F.col(vector).cast("array<double>"), lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    return embeddings.where((F.size(vector) > 0) & good).select(F.col(key).alias(key), _on_grid(vector).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _summed(vectors: DataFrame, dims: int, products, kind: str) -> np.ndarray:
    """The sum over all tasks of the square matrices that ``products`` returns for their vectors."""
    upper = np.triu_indices(dims)

    def run(batches):
        total = None
        for batch in batches:
            own = products(_matrix(batch["x"]))[upper]
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()),
                 pa.array(total.tolist(), pa.decimal128(38, 0) if kind != "double" else pa.float64())], names=["i", "j", "v"])

    found = vectors.mapInArrow(run, f"i int, j int, v {kind}").groupBy("i", "j").agg(F.sum("v").cast(kind).alias("v")).toArrow()
    out = np.zeros((dims, dims), object if kind != "double" else float)
    i, j, v = (found[c].to_pylist() for c in ("i", "j", "v"))
    out[i, j] = out[j, i] = [int(x) for x in v] if kind != "double" else v
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors ``x`` (arrays of long, all of one length); None if there are none."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    sums = [int(r["s"]) for r in distinct.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).orderBy("pos").collect()]
    blank = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    near, rest = blank.centre()

    def scatter(x):
        off = x - near
        if int(np.abs(off).max(initial=0)) ** 2 * len(x) < _EXACT_FLOAT:  # then floats lose nothing
            off = off.astype(float)
            return (off.T @ off).astype(np.int64).astype(object)
        return off.astype(object).T @ off.astype(object)

    about = _summed(distinct, len(sums), scatter, "decimal(38,0)")
    left = rest.astype(object)
    exact = about * n - np.outer(left, left)  # n * n times the covariance
    covariance = np.array([[v / (n * n) for v in row] for row in exact], float)
    turned = orthogonal_columns(triangular_factor(covariance))
    eigenvalues = (turned * turned).sum(0)
    first = np.argsort(-eigenvalues, kind="stable")[:components]
    axes = (turned[:, first] / np.sqrt(eigenvalues[first])).T
    if len(axes):  # the sign is free: the largest entry is positive
        axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    model = Whitening(n, sums, axes, eigenvalues[first], float(covariance.trace()))
    if not len(axes):
        return model

    def whitened_scatter(x):
        z = model.whiten(x)
        return z.T @ z

    found = _summed(distinct, len(axes), whitened_scatter, "double") / n
    return Whitening(n, sums, axes, model.eigenvalues, model.trace, float(np.abs(found - np.eye(len(axes))).max()))


def whiten(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: key, ``component`` (from 1), ``whitened`` and the fit's figures.

    ``n`` is the number of distinct vectors, ``deviation`` the exact squared distance from their
    mean times ``n`` squared, ``explained`` the component's share of the variance and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity.
    Vectors that are NULL, empty, or hold a NULL or non-finite entry are left out, and so are
    vectors of another length than the most common one (the longer of two equally common).
    Vectors that are all equal have no components and give no rows. Repeated keys and NULL keys are kept.
    """
    found = usable(embeddings, vector, key)
    schema = (f"`{key}` {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    lengths = found.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is not None:
        found = found.where(F.size("x") == lengths["dims"])
    model = fit(found, components)

    def run(batches):
        for batch in batches:
            if model is None or not len(model.components) or not batch.num_rows:
                continue
            x, k = _matrix(batch["x"]), len(model.components)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            rows = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(rows, model.n)),
                 model.deviation(x).take(each), pa.array(model.whiten(x).ravel()),
                 pa.array(np.tile(model.eigenvalues / model.trace, len(x))), pa.array(np.full(rows, model.identity_error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return found.mapInArrow(run, schema)
