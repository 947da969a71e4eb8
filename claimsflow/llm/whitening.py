"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, each round multiplies by X and by its transpose and
adds a column to two orthonormal bases with X V = U B, where B is bidiagonal. The singular
values and vectors of the small B give the components. A column u of U is as long as the
dataset, but it always is X w for a short vector w, so only such short vectors are kept: one
pass over the rows serves both products, and full reorthogonalisation of both bases needs
no further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.scratch import Scratch

BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class Whitening:
    """Components of whole-number vectors: ``axes`` are unit rows, by falling ``variances``."""
    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrices(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors ``x`` as rows, zeros behind shorter ones."""
    step = max(1, BATCH_BYTES // (8 * width))
    for begin in range(0, batch.num_rows, step):
        part = batch.slice(begin, step)
        sizes = part["x"].value_lengths().to_numpy(zero_copy_only=False)
        x = np.zeros((len(sizes), width), np.int64)
        x[np.arange(width) < sizes[:, None]] = part["x"].flatten().to_numpy(zero_copy_only=False)
        yield part, x


def _from_mean(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count * x - sums``, exactly: in 64 bits where all results fit, else as Python's integers."""
    largest = max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))))
    if count * largest + max(map(abs, sums)) < 1 << 63:
        return count * x - np.array(sums, np.int64)
    return count * x.astype(object) - np.array(sums, object)


def _summed(fit: DataFrame, width: int, values: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of ``of_rows``, which adds up a matrix of rows to ``values`` numbers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(values)
        for batch in batches:
            for _, x in _matrices(batch, width):
                total += of_rows(x)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(values)), pa.array(total)], ["at", "value"])

    rows = fit.mapInArrow(partial, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in rows.orderBy("at").collect()])


def _away_from(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along an orthonormal basis; twice, as once leaves rounding errors."""
    for _ in range(2 if basis else 0):
        v = v - np.array(basis).T @ (np.array(basis) @ v)
    return v


def _fresh_direction(basis: list[np.ndarray], width: int, draw: np.random.Generator) -> np.ndarray:
    v = _away_from(draw.normal(size=width), basis)
    return v / np.linalg.norm(v)


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], width: int, total: float,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, squared, and their right singular vectors as rows.

    ``multiply(w)`` returns ``X' X w``, followed by the squared length of ``X w``. ``total`` is the sum
    of all squared singular values. Rounds end once the wanted vectors no longer move and what is
    left of ``total`` is too small to hide a larger value, at the latest after ``width`` rounds.
    """
    draw = np.random.default_rng(0)
    right, lefts, images = [_fresh_direction([], width, draw)], [], []  # v, w of u = X w, and X' u
    alphas, betas = [], []
    while True:
        w = right[-1] - (betas[-1] * lefts[-1] if betas else 0)
        found = multiply(w)
        image, square = found[:-1], found[-1]
        # u'(X w) = (X w_i)'(X w) = w_i'(X' X w): the left basis is kept apart without its long vectors.
        if lefts:
            along = np.array(lefts) @ image
            w, image = w - along @ np.array(lefts), image - along @ np.array(images)
            square -= along @ along
        alpha = np.sqrt(max(square, 0.0))
        if alpha <= 1e-12 * np.sqrt(total):  # X v lies in the span of the left basis
            alpha, w, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, image = w / alpha, image / alpha
        lefts.append(w)
        images.append(image)
        alphas.append(alpha)
        small = np.diag(alphas) + np.diag(betas, 1)
        left, values, axes = np.linalg.svd(small)
        rest = _away_from(image - alpha * right[-1], right)
        beta = np.linalg.norm(rest)
        top = values[:wanted]
        settled = (beta * np.abs(left[-1, :wanted]) <= 1e-14 * values[0]).all()
        hidden = total - values @ values
        if len(right) == width or (len(top) == wanted and settled and hidden < top[-1] ** 2):
            return top ** 2, axes[:wanted] @ np.array(right)
        if beta <= 1e-13 * np.sqrt(total):  # a closed subspace: go on in a new direction
            beta, rest = 0.0, _fresh_direction(right, width, draw)
        betas.append(beta)
        right.append(rest / np.linalg.norm(rest))


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Usable rows of ``vectors`` with ``x``, the entries times ``scale``, rounded down to whole numbers."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.col("embedding").isNotNull() & F.forall(
        entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(usable).withColumn("x", F.transform(entries, lambda c: F.floor(c * scale)))


def fit_whitening(fit: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on the distinct vectors in ``x`` of ``fit``, which is read once a round; None if they don't vary."""
    width = fit.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    entries = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("at")
    count, sums = fit.count(), [int(r["value"]) for r in entries.collect()]
    total = float(_summed(fit, width, 1, lambda x: np.square(
        _from_mean(x, count, sums).astype(float) / count).sum(keepdims=True).ravel())[0])
    if not total:
        return None

    def multiply(w: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            centred = _from_mean(x, count, sums).astype(float) / count
            along = centred @ w
            return np.append(along @ centred, along @ along)
        return _summed(fit, width, width + 1, products)

    squares, axes = bidiagonalise(multiply, width, total, min(components, width))
    real = squares > 1e-12 * total
    return Whitening(count, sums, axes[real], squares[real] / count, total / count)


def whiten(rows: DataFrame, found: Whitening | None) -> DataFrame:
    """Adds ``whitened``, one number per component, and ``deviation``, and drops ``x``.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of
    fitted vectors; null where it has over 38 digits.
    """
    kept = rows.drop("x").schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["whitened array<double>", "deviation string"])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = found.axes.T / np.sqrt(found.variances)
        for batch in batches:
            for part, x in _matrices(batch, len(found.sums)):
                away = _from_mean(x, found.count, found.sums)
                white = away.astype(float) / found.count @ weights
                largest = max(abs(int(away.min(initial=0))), abs(int(away.max(initial=0))))
                exact = away if largest ** 2 * away.shape[1] < 1 << 63 else away.astype(object)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part[name] for name in kept.names]
                    + [lists, pa.array([str(d) for d in (exact * exact).sum(axis=1)])],
                    [*kept.names, "whitened", "deviation"])

    if found is None:
        return rows.drop("x").withColumns({"whitened": F.array().cast("array<double>"),
                                           "deviation": F.lit(0).cast("decimal(38,0)")})
    return rows.mapInArrow(project, schema).withColumn("deviation", F.expr("try_cast(deviation AS decimal(38,0))"))


def identity_error(fit: DataFrame, found: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    size = len(found.axes)
    weights = found.axes.T / np.sqrt(found.variances)

    def products(x: np.ndarray) -> np.ndarray:
        white = _from_mean(x, found.count, found.sums).astype(float) / found.count @ weights
        return (white.T @ white).ravel()
    covariance = _summed(fit, len(found.sums), size * size, products).reshape(size, size) / found.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten_embeddings(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and component: its whitened value, and how good the fit is.

    ``vectors`` has ``vec_id`` and ``embedding``. Entries become whole 256ths; the fit takes each
    distinct vector once. Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (fitted
    vectors), ``deviation``, ``whitened``, ``explained`` (share of the whole variance) and ``identity_error``.

    Null vectors and those with a null, NaN or infinite entry are dropped. Shorter vectors have
    zeros behind their last entry. Entries beyond 64 bits count as the largest whole number.
    Repeated rows give repeated results. Of equal variances any turn of the axes is right.
    Directions in which nothing varies are left out, so a table of equal vectors gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    usable = whole_vectors(vectors.select("vec_id", "embedding")).drop("embedding")
    fit = scratch.write(usable.select("x").distinct())
    found = fit_whitening(fit, components)
    shares = found.variances / found.total_variance if found else np.zeros(0)
    error = identity_error(fit, found) if found else 0.0
    return whiten(usable, found).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count if found else 0).cast("bigint").alias("n"),
            "deviation", "whitened",
            F.array(*[F.lit(float(s)) for s in shares] or [F.lit(0.0)])[F.col("at")].alias("explained"),
            F.lit(error).alias("identity_error"))
