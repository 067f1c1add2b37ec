"""Whiten embedding vectors: project them on their main components, each with unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.session import checkpoint_root

BLOCK_BYTES = 8_000_000
#: A variance below this share of the largest one is rounding.
NOTHING = 1e-13


def fixed_point(vector: str, scale: int = 1024, offset: int = 100_000) -> Column:
    """Entries as whole numbers, ``floor(scale * entry) + offset``, whose sums are exact in any order.

    Null if the vector is null or holds an entry that is null, not finite or beyond 64 bits.
    """
    fits = F.forall(vector, lambda c: F.abs(c.cast("double")) < float(2**62 // scale))
    return F.when(fits, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset)))


def matrices(column: pa.Array, d: int) -> Iterator[np.ndarray]:
    """Vectors of ``d`` whole numbers as matrices of a few megabytes."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
    step = max(1, BLOCK_BYTES // (8 * d))
    yield from (x[k:k + step] for k in range(0, len(x), step))


def packed(vectors: DataFrame, d: int) -> DataFrame:
    """The vectors as binary matrices, one a row, which every pass reads much faster than lists."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for x in matrices(b["x"], d):
                yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.int64).tobytes()], pa.binary())], ["x"])

    return vectors.select("x").mapInArrow(each, "x binary").checkpoint()


def summed(blocks: DataFrame, d: int, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sums of the ``width`` numbers that ``part`` makes of each matrix; a task sends each number once."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(np.frombuffer(m, np.int64).reshape(-1, d)) for b in batches for m in b["x"].to_pylist()), np.zeros(width))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["v"])

    parts = blocks.mapInArrow(each, f"v array<{kind}>").select(F.posexplode("v").alias("place", "x"))
    sums = {r["place"]: r["x"] for r in parts.groupBy("place").agg(F.sum("x").alias("x")).collect()}
    return np.array([sums[k] for k in range(width)])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], d: int, most: int, least: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors of X, by Golub-Kahan-Lanczos bidiagonalisation.

    Every left vector is X times a short vector ``w``, so it is never stored:
    ``product(w)`` multiplies the rows of X by ``w`` and adds them up by the result,
    which gives Xv and Xᵀu in one pass.  Both bases are orthogonalised in full.
    Where the Krylov space ends early, as with equal singular values, it goes on
    from a fresh direction.  Stops after ``d`` steps, or after ``least`` once the
    first ``most`` vectors are exact to rounding.
    """
    rng = np.random.default_rng(seed)
    right, short, back = (np.zeros((d, 0)) for _ in range(3))
    alphas, betas, scale, beta = [], [], 0.0, 0.0
    v = rng.standard_normal(d)
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack([right, v])
        w = v - beta * short[:, -1] if betas else v
        g = product(w)
        for _ in range(2):
            shared = short.T @ g
            w, g = w - short @ shared, g - back @ shared
        scale = max(scale, w @ g)
        alpha = np.sqrt(w @ g) if w @ g > NOTHING * scale else 0.0
        w, z = (w / alpha, g / alpha) if alpha else (0 * w, 0 * g)
        short, back = np.column_stack([short, w]), np.column_stack([back, z])
        alphas.append(alpha)
        v = z - alpha * v
        for _ in range(2):
            v -= right @ (right.T @ v)
        beta = np.linalg.norm(v)
        if len(alphas) >= min(d, least):
            left, sizes, rows = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
            if len(alphas) == d or (beta * np.abs(left[-1, :most]) <= NOTHING * sizes[0]).all():
                return sizes, right @ rows.T
        if beta <= NOTHING * np.sqrt(scale):
            beta, v = 0.0, rng.standard_normal(d)
            for _ in range(3):
                v -= right @ (right.T @ v)
            v /= np.linalg.norm(v)
        else:
            v /= beta
        betas.append(beta)


def squares(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact ``sum((n * x - sums) ** 2)`` of each row, by Python's integers where 64 bits may not do; null beyond 38 digits."""
    kind = pa.decimal128(38, 0)
    widest = max(map(abs, sums), default=0) + n * int(np.abs(x).max(initial=0))
    nearest = float(np.abs(n * x.astype(float) - np.array(sums, float)).max(initial=0)) + 1
    if widest < 2**62 and nearest ** 2 * x.shape[1] < 2**62:
        return pa.array(((n * x - np.array(sums, np.int64)) ** 2).sum(1)).cast(kind)
    exact = (sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x.tolist())
    return pa.array([Decimal(v) if v < 10**38 else None for v in exact], kind)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", most: int = 8,
           least: int = 128, seed: int = 11) -> DataFrame:
    """Project vectors of whole numbers (see ``fixed_point``) on their ``most`` widest components.

    Returns, for every row with a vector, ``id_col``; ``n``, how many there are;
    ``deviation``, the exact sum over dimensions of ``(n * x - sum of all x) ** 2``;
    ``whitened``, one coordinate a component, from the widest on, each with
    variance 1; ``explained``, each component's share of the whole variance; and
    ``identity_error``, the largest entry by which the covariance of ``whitened``
    misses the identity.  All rows share one choice of signs.

    A pass over all rows is made for each dimension, up to ``least``; beyond that,
    until the components are exact to rounding.  Null vectors and those shorter
    than the longest are left out, rows that repeat count each time, directions
    without variance give no component, and an empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<long>").alias("x")).where("x is not null")
    d = source.agg(F.max(F.size("x"))).first()[0] or 0
    source = source.where(F.size("x") == d)
    n, sums, mean, components, deviations, explained, error = 0, [0] * d, np.zeros(d), np.zeros((d, 0)), np.zeros(0), [], 0.0
    if d:
        blocks = packed(source, d)
        *sums, n = map(int, summed(blocks, d, d + 1, lambda x: np.append(x.sum(0), len(x)).astype(np.int64), "long"))
        mean = np.array([s / n for s in sums])
        whole = summed(blocks, d, 1, lambda x: np.square(x - mean).sum(keepdims=True).ravel())[0]
        sizes, axes = bidiagonalise(lambda w: summed(blocks, d, d, lambda x: (x - mean).T @ ((x - mean) @ w)), d, most, least, seed)
        real = int((sizes[:most] ** 2 > NOTHING * sizes[0] ** 2).sum()) if whole else 0
        components, deviations = axes[:, :real], sizes[:real] / np.sqrt(n)
        explained = [float(x) for x in sizes[:real] ** 2 / whole] if whole else []
    if len(deviations):
        white = lambda x: (x - mean) @ components / deviations
        moments = summed(blocks, d, real * real + real, lambda x: np.concatenate([(white(x).T @ white(x)).ravel(), white(x).sum(0)])) / n
        middle = moments[real * real:]
        error = float(np.abs(moments[:real * real].reshape(real, real) - np.outer(middle, middle) - np.eye(real)).max())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for x in matrices(b["x"], d) if d else ():
                white = (x - mean) @ components / deviations
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([b["id"].slice(at, len(x)), squares(x, n, sums), lists], ["id", "deviation", "whitened"])
                at += len(x)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(each, f"id {kind}, deviation decimal(38,0), whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
