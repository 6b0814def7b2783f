"""Whitening of embeddings: rotate them to their principal components and give each unit variance.

The components are eigenvectors of the covariance, found by block Jacobi-Davidson. The covariance
itself is never built: each step multiplies it with a few vectors in one pass over the table, in
which tasks centre their rows, multiply, and send sums of the size of the result. What the Spark
driver holds is a subspace of a few vectors, whatever the number of rows.

Rounds of the search: Rayleigh-Ritz gives the best eigenpairs within the subspace; pairs whose
residual has reached double precision are locked; for the others, MINRES solves the correction
equation, projected off the found vectors, and its solutions extend the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import staging

INNER_STEPS = 4
EXACT = 2**62  # sums of integers up to here are exact in 64 bits


def quantized(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(vec_id, x) with each entry c as the integer floor(scale * c) + shift. Vectors that are
    null or empty or hold null or non-finite entries are left out."""
    entries = vectors["embedding"].cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(entries, lambda c: (F.floor(c * scale) + shift).cast("long"))
    return vectors.where((F.size(entries) > 0) & finite).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``part`` over all rows of ``fit``; tasks add up their rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                now = part(_matrix(batch.column(0), width)).ravel()
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = fit.select("x").mapInArrow(run, f"place long, value {'long' if kind == 'decimal(38,0)' else kind}")
    return parts.groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("place").toArrow()["value"].to_pylist()


def _minres(times: Callable[[np.ndarray], np.ndarray], aim: np.ndarray, steps: int) -> np.ndarray:
    """Solve a symmetric system for each column of ``aim`` at once, by ``steps`` products."""
    dot = lambda a, b: np.sum(a * b, axis=0)
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    found, rest = np.zeros_like(aim), aim.copy()
    way, image = [aim], [times(aim)]
    for step in range(steps):
        length = dot(image[0], image[0])
        far = over(dot(rest, image[0]), length)
        found, rest = found + far * way[0], rest - far * image[0]
        if step == steps - 1:
            break
        new_way, new_image = image[0], times(image[0])
        for old_way, old_image in zip(way, image, strict=True):
            share = over(dot(new_image, old_image), dot(old_image, old_image))
            new_way, new_image = new_way - share * old_way, new_image - share * old_image
        way, image = [new_way, way[0]], [new_image, image[0]]
    return found


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric
    positive matrix of ``width`` rows that is only known by its products ``times(block)``."""
    wanted = min(wanted, width)
    room = max(4 * wanted, wanted + 16)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, wanted + 4))))[0]
    image, worst = times(basis), []
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn[:, :wanted]
        rest = image @ turn[:, :wanted] - vectors * values[:wanted]
        length = np.linalg.norm(rest, axis=0)
        unlocked = length > 4 * width * np.finfo(float).eps * max(values[0], 0)
        worst.append(length.max())
        stuck = worst[-1] < 1e-10 * values[0] and len(worst) > 1 and worst[-1] > min(worst[:-1]) / 2  # rounding allows no more
        if not unlocked.any() or basis.shape[1] == width or stuck:
            return values[:wanted], vectors / np.linalg.norm(vectors, axis=0)
        if basis.shape[1] + unlocked.sum() > room:
            basis, image = basis @ turn[:, : 2 * wanted], image @ turn[:, : 2 * wanted]
        off = lambda block, vectors=vectors: block - vectors @ (vectors.T @ block)
        shift = values[:wanted][unlocked]
        more = _minres(lambda block, off=off, shift=shift: off(times(off(block)) - shift * off(block)), -rest[:, unlocked], INNER_STEPS)
        more /= np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny)
        for _ in range(2):
            more -= basis @ (basis.T @ more)
        side, size, _ = np.linalg.svd(more, full_matrices=False)
        more = side[:, size > 1e-8][:, : width - basis.shape[1]]
        more = np.linalg.qr(more - basis @ (basis.T @ more))[0]
        basis, image = np.hstack([basis, more]), np.hstack([image, times(more)])


def whitened(vectors: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Principal components of ``vectors`` (vec_id, embedding), scaled to unit variance.

    Entries are first made integers (see ``quantized``), so that sums and deviations are exact.
    Returns a row per vector and component: vec_id, component (from 1, by falling variance), n
    (vectors fitted), deviation (sum of (n * x - sum of x)**2 over the dimensions, exact),
    whitened, explained (share of the whole variance), identity_error (how far the covariance of
    the result is from the identity, at most, in any entry).

    Vectors that are null or hold null or non-finite entries are left out, as are those of
    another length than most (of equally common lengths, the greatest counts). Directions without
    variance are no components, so equal vectors or an empty table give no rows. Repeated rows
    count each time; other columns are ignored.
    """
    fit = staging.staged(quantized(vectors, scale, shift), "quantized-vectors")
    lengths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = fit.select("vec_id").schema[0].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = lengths
    fit = fit.where(F.size("x") == width)
    sums = [int(s) for s in _summed(fit, width, lambda x: x.sum(axis=0), "decimal(38,0)")]
    whole, part = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    def times(block: np.ndarray) -> np.ndarray:
        product = lambda x: centred(x).T @ (centred(x) @ block)
        return np.array(_summed(fit, width, product, "double")).reshape(block.shape) / n

    total = sum(_summed(fit, width, lambda x: (centred(x) ** 2).sum(axis=0), "double")) / n
    values, axes = leading_eigenpairs(times, width, components)
    varied = values > width * np.finfo(float).eps * total
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))]) / np.sqrt(values)
    square = np.array(_summed(fit, width, lambda x: (centred(x) @ axes).T @ (centred(x) @ axes), "double")).reshape(len(values), -1)
    mean = np.array(_summed(fit, width, lambda x: (centred(x) @ axes).sum(axis=0), "double")) / n
    error = float(np.abs(square / n - np.outer(mean, mean) - np.eye(len(values))).max())

    def deviations(x: np.ndarray) -> list[Decimal]:
        safe = n * max(int(np.abs(x).max()), shift) < EXACT
        apart = x * n - np.array(sums) if safe else x.astype(object) * n - np.array(sums, object)
        if not safe or width * int(np.abs(apart).max()) ** 2 >= EXACT:
            apart = apart.astype(object)
        return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1), width)
            row = pa.array(np.repeat(np.arange(batch.num_rows), k))
            every = np.tile(np.arange(k), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(row), pa.array(every + 1, pa.int32()), pa.repeat(n, len(row)),
                    pa.array(deviations(x), pa.decimal128(38, 0)).take(row), pa.array((centred(x) @ axes).ravel()),
                    pa.array(values[every] / total), pa.repeat(error, len(row)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return fit.mapInArrow(run, schema)
