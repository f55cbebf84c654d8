"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened vectors have mean zero, variance one in every component and no correlation. The components
are the right singular vectors of the centred rows X, found without forming a covariance matrix:

1. Each step asks Spark for the products u = Xv and Xᵀu of one vector in a single pass; blocks of rows
   add up what they hold, and only as many numbers as there are dimensions come back.
2. Every left vector is X times a small vector, which is kept in its place. So left and right vectors
   are fully reorthogonalised without storing anything of the length of the table.
3. The singular value decomposition of the small bidiagonal matrix gives components and deviations.
   Steps end when the wanted components have settled to double precision, or with the dimensions.

Rows whose vector is null, has null or non-finite entries or another length than most (the greater
length if two are as frequent) are left out. Vectors of whole numbers are summed and centred without
rounding. Directions without deviation can't be scaled to variance one and give no component, so equal
rows give an empty result, and so does an empty table. Repeated rows count and are returned each; a null
id stays null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.frames import stored

BLOCK_BYTES = 1 << 22
SETTLED = 1e-14  # of the greatest singular value
FLAT = 1e-7  # singular values below this part of the greatest can't be told from zero
LONG_MAX = float(2**63 - 2**10)


@dataclass
class Whitening:
    """``components`` are columns; ``deviations`` are standard deviations along them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has no null and no infinite or undefined entry."""
    def odd(x):
        x = x.cast("double")
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    column = F.col(f"`{vector}`")
    return df.filter(column.isNotNull() & ~F.exists(column, odd))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean, whose whole part is taken off first so that no digit is lost."""
    whole = sums // n
    return (rows - whole) - (sums - whole * n) / n


def _summed(df: DataFrame, size: int, compute: Callable[[pa.RecordBatch], np.ndarray],
            kind: str = "double") -> np.ndarray:
    """The sum of ``compute`` over all batches of ``df``: ``size`` numbers."""
    def run(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + compute(batch)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)],
                                             names=["at", "value"])

    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for r in df.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(
            F.sum("value").alias("value")).collect():
        out[r["at"]] = r["value"]
    return out


def singular_vectors(product: Callable[[np.ndarray], np.ndarray], dims: int,
                     count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest singular values of X and their right vectors (as columns), where
    ``product(v)`` is Xᵀ(Xv)."""
    draw = np.random.default_rng(0)
    right, left, back = (np.zeros((dims, 0)) for _ in range(3))  # v, u as X times these, Xᵀu
    diagonal, above, largest = [], [], 0.0

    def fresh() -> np.ndarray:
        v = draw.standard_normal(dims)
        for _ in range(3):
            v -= right @ (right.T @ v)
        return v / np.linalg.norm(v)

    v, beta = fresh(), 0.0
    while True:
        u = v - beta * left[:, -1] if beta else v.copy()
        s = product(u)
        for _ in range(2):
            along = left.T @ s
            u, s = u - left @ along, s - back @ along
        square = max(float(u @ s), 0.0)
        largest = max(largest, square + beta**2)
        alpha = square**0.5 if square > FLAT**2 * largest else 0.0
        right = np.column_stack([right, v])
        left, back = (np.column_stack([m, x / alpha if alpha else 0 * x])
                      for m, x in ((left, u), (back, s)))
        diagonal.append(alpha)
        rest = back[:, -1] - alpha * v
        for _ in range(2):
            rest -= right @ (right.T @ rest)
        beta = float(np.linalg.norm(rest))
        small = np.diag(diagonal) + np.diag(above, 1)
        p, sigma, q = np.linalg.svd(small)
        steps = len(diagonal)
        settled = steps >= count and np.all(
            beta * np.abs(p[-1, :count]) <= SETTLED * sigma[0]) and beta > FLAT * largest**0.5
        if steps == dims or settled:
            return sigma[:count], right @ q[:count].T
        if beta > FLAT * largest**0.5:
            v = rest / beta
        else:  # nothing new along this path: go on in a direction not seen yet
            v, beta = fresh(), 0.0
        above.append(beta)


def fit(vectors: DataFrame, count: int = 32, vector: str = "embedding") -> Whitening | None:
    """The whitening of ``vectors`` (as from ``usable_vectors``) along at most ``count``
    components; None if there is no deviation."""
    rows = vectors.select(F.col(f"`{vector}`").alias("x"))
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(
        F.desc("count"), F.desc("dims")).first()
    if lengths is None or not lengths["dims"]:
        return None
    dims, n = lengths["dims"], lengths["count"]
    whole = rows.schema["x"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"
    rows = rows.filter(F.size("x") == dims).select(F.col("x").cast(f"array<{kind}>").alias("x"))
    sums = _summed(rows, dims, lambda b: _matrix(b.column(0), dims).sum(axis=0), kind)

    def pack(batches):
        step = max(1, BLOCK_BYTES // (8 * dims))
        for batch in batches:
            x = _centred(_matrix(batch.column(0), dims), n, sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i:i + step].tobytes() for i in range(0, len(x), step)], pa.binary())],
                names=["x"])

    blocks = stored(rows.mapInArrow(pack, "x binary"), "centred-vectors")

    def over_blocks(size: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _summed(blocks, size, lambda batch: sum(
            compute(np.frombuffer(x.as_buffer(), np.float64).reshape(-1, dims))
            for x in batch.column(0)))

    sigma, components = singular_vectors(
        lambda v: over_blocks(dims, lambda x: (x @ v) @ x), dims, min(count, dims))
    kept = sigma > FLAT * sigma[0] if sigma[0] > 0 else sigma > 0
    if not kept.any():
        return None
    sigma, components = sigma[kept], components[:, kept]
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(sigma))])
    deviations, k = sigma / n**0.5, len(sigma)
    scaled = components / deviations
    found = over_blocks(k * k + 1, lambda x: np.append(
        ((x @ scaled).T @ (x @ scaled)).ravel(), (x * x).sum()))
    return Whitening(n, sums, components, deviations, sigma**2 / found[-1],
                     float(np.abs(found[:-1].reshape(k, k) / n - np.eye(k)).max()))


def whiten(df: DataFrame, count: int = 32, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """One row per usable row and component, those with the greatest deviation first.

    vec_id, component (from 1), whitened, explained (the component's share of all variance); n (rows
    fitted) and identity_error (greatest error in the covariance of the result), equal in all rows; and
    deviation: for vectors of whole numbers, n² times the squared distance of the row from the mean,
    exact, and null where it has more than 64 bits."""
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    usable = usable_vectors(df, vector).select(
        F.col(f"`{vec_id}`").cast("bigint").alias("vec_id"), F.col(f"`{vector}`").alias("x"))
    w = fit(usable, count, "x")
    if w is None:
        return df.sparkSession.createDataFrame([], schema)
    dims, k = w.components.shape
    whole = w.sums.dtype == np.int64
    scaled = w.components / w.deviations

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1), dims)
            centred = _centred(x, w.n, w.sums)
            far = (centred**2).sum(axis=1) * float(w.n)**2 >= LONG_MAX
            deviation = ((x * w.n - w.sums)**2).sum(axis=1) if whole else np.zeros(len(x), np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, w.n, np.int64)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(far | (not whole), k)),
                pa.array((centred @ scaled).ravel()), pa.array(np.tile(w.explained, len(x))),
                pa.array(np.full(len(x) * k, w.identity_error))],
                names=[f.split()[0] for f in schema.split(", ")])

    kind = "array<long>" if whole else "array<double>"
    return (usable.filter(F.size("x") == dims).select("vec_id", F.col("x").cast(kind).alias("x"))
            .mapInArrow(run, schema))
