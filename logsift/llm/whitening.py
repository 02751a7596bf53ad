"""Whitening of embeddings by their leading principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.tables import stored


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = mirror @ mirror
        if length:
            rest = a[k + 1 :, k + 1 :]
            turned = 2 / length * (rest @ mirror)
            turned -= (turned @ mirror) / length * mirror
            rest -= np.outer(turned, mirror) + np.outer(mirror, turned)
            a[k + 1, k] -= 2 / length * (mirror @ a[k + 1 :, k]) * mirror[0]
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDLᵀ for the shifted matrix."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = 0, 1.0
    for d, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = d - square / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def _converge(matrix: np.ndarray, low: float, high: float, count: int, exact: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors near the middle of an interval that holds ``count`` of them.

    Inverse iteration finds their space. A single one is then sharpened by Rayleigh
    quotient iteration; several that no interval can part are told apart in their space.
    """
    identity = np.eye(len(matrix))

    def solved(shift: float, vectors: np.ndarray) -> np.ndarray:
        try:
            return np.linalg.qr(np.linalg.solve(matrix - shift * identity, vectors))[0]
        except np.linalg.LinAlgError:
            return np.linalg.qr(np.linalg.solve(matrix - (shift + exact) * identity, vectors))[0]

    basis = np.random.default_rng(0).normal(size=(len(matrix), count))
    for _ in range(4):
        basis = solved((low + high) / 2, basis)
    if count > 1:
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        return values, basis @ turn
    last = np.inf
    while True:
        value = basis[:, 0] @ matrix @ basis[:, 0]
        error = np.linalg.norm(matrix @ basis[:, 0] - value * basis[:, 0])
        if error >= last / 2:
            return np.array([value]), basis
        last, basis = error, solved(value, basis)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest positive eigenvalues of a covariance matrix, falling, and their unit vectors in columns.

    Slices the spectrum: intervals are halved until counts of the eigenvalues above each
    end leave one in each. The one found must lie inside, which certifies its number;
    otherwise the interval is halved again.
    """
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    exact = 8 * np.finfo(float).eps * reach * max(1, len(matrix)) ** 0.5
    if not reach:
        return np.zeros(0), np.zeros((len(matrix), 0))
    tridiagonal = _tridiagonal(matrix)
    values, vectors = [], []
    floor = len(matrix) * exact
    # Intervals with the numbers of eigenvalues above their low and high ends.
    slices = [(floor, 2 * reach, count_above(*tridiagonal, floor), 0)]
    while slices:
        low, high, above_low, above_high = slices.pop()
        count = above_low - above_high
        if not count or above_high >= most:
            continue
        tight = high - low <= 1e3 * exact
        if tight or count == 1:
            value, vector = _converge(matrix, low, high, count, exact)
            if tight or low < value[0] <= high:
                values.append(value)
                vectors.append(vector)
                continue
        middle = (low + high) / 2
        above = count_above(*tridiagonal, middle)
        slices += [(low, middle, above_low, above), (middle, high, above, above_high)]
    if not values:
        return np.zeros(0), np.zeros((len(matrix), 0))
    found, basis = np.concatenate(values), np.concatenate(vectors, axis=1)
    order = np.argsort(-found, kind="stable")[:most]
    return found[order], basis[:, order]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").values.to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 0), np.int64)


def _total(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of`` over blocks of vectors: each task adds up its own, and Spark adds up the tasks' sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_vectors(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = rows.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("place").collect()])


def _squares(centred: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers."""
    most = int(np.abs(centred).max(initial=0))
    if most * most * centred.shape[1] < 2**63:
        return pa.array((centred * centred).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(v * v for v in row)) for row in centred.tolist()], pa.decimal128(38, 0))


def whiten(
    vectors: DataFrame, *, most: int = 32, scale: int = 64, shift: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Express vectors by their ``most`` leading principal components, each with variance one.

    Components c become whole numbers x = floor(scale * c) + shift first. Returns one row
    per vector and component (from 1, by falling eigenvalue): id, component, n (vectors),
    deviation (sum over the dimensions of (n*x - sum of x)², exact), whitened, explained
    (the component's share of all variance) and identity_error (how far the covariance of
    the returned values is from the identity, the same everywhere).

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so
    are those that don't have the most frequent length (of several, the longest).
    Components without variance are left out: few or equal vectors give fewer rows, or
    none. Rows with a null or repeated id count like others. The driver holds a few
    matrices of dimensions squared, whatever the number of vectors.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector_col, lambda c: F.floor(scale * c.cast("double")).cast("long") + shift)
    rows = stored(vectors.where(finite & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("x")), "whitening")
    kind = dict(rows.dtypes)["id"]
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = lengths or (0, 0)
    rows = rows.where(F.size("x") == length)

    sums = _total(rows, lambda x: x.sum(axis=0), "long")

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _total(rows, products, "double").reshape(length, length) / max(n, 1)
    values, basis = leading_eigenpairs((covariance + covariance.T) / 2, most)
    turn = basis / np.sqrt(values)

    def turned_products(x: np.ndarray) -> np.ndarray:
        whitened = (n * x - sums) / n @ turn
        return whitened.T @ whitened

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = n * _vectors(batch) - sums
                whitened = centred / n @ turn
                ends = np.arange(0, whitened.size + 1, len(values), dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, whitened.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id"), _squares(centred), lists], ["id", "deviation", "whitened"])

    error, explained = 0.0, []
    if len(values):
        error = float(np.abs(_total(rows, turned_products, "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
        explained = (values / np.trace(covariance)).tolist()
    else:
        rows = rows.where("false")
    turned = rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    each = turned.select(F.col("id").alias(id_col), "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.element_at(F.array(*map(F.lit, explained or [0.0])), F.col("place") + 1)
    return each.select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error")
    )
