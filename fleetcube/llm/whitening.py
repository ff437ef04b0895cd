"""Whitening of embedding vectors.

Whitened coordinates are uncorrelated and have variance one, so that no
direction dominates distances.  The covariance is summed over the cluster and
only its matrix reaches the driver.  Its eigenvectors are found in single
precision first and then refined by matrix products in double precision,
which doubles the number of right digits in every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table


def refined_eigenvectors(matrix: np.ndarray, most_steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix in double precision.

    Starts from single-precision eigenvectors X and corrects them by
    ``X + X E`` (Ogita and Aishima), where E follows from how far ``X'X`` is
    from the identity and ``X'AX`` from a diagonal.  Eigenvalues too close
    together for that are a cluster: the matrix, shifted by their mean and
    restricted to their vectors, is solved on its own.
    """
    d = len(matrix)
    scale = np.abs(matrix).max() if d else 0
    if not scale:
        return np.zeros(d), np.eye(d)
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)[:, ::-1]
    norm, best, kept, stalled = np.linalg.norm(a, 2), np.inf, x, 0
    for _ in range(most_steps):
        overlap, image = np.eye(d) - x.T @ x, x.T @ a @ x
        # Rounding must not break the symmetry: divided by a small gap, it would turn the vectors off square.
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(overlap))
        off = image - np.diag(values)
        error = np.linalg.norm(off, 2) + norm * np.linalg.norm(overlap, 2)
        stalled = stalled + 1 if error > best / 2 else 0
        if error < best:
            best, kept = error, x
        if stalled == 2:
            break
        gap = values[None, :] - values[:, None]
        # A correction E leaves an error of E squared, so gaps must be wide enough for it to be smaller than now.
        width = np.sqrt(error * norm)
        near = np.abs(gap) <= width
        correction = np.where(near, overlap / 2, (image * (1 - np.eye(d)) + values[None, :] * overlap) / np.where(near, 1, gap))
        x = x + x @ correction
        for cluster in _clusters(values, width):
            part = x[:, cluster]
            middle = values[cluster].mean()
            small = part.T @ (a @ part - middle * part)
            x[:, cluster] = part @ np.linalg.eigh((small + small.T) / 2)[1][:, ::-1]
    kept = kept / np.linalg.norm(kept, axis=0)
    values = np.einsum("ij,ij->j", kept, a @ kept)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, kept[:, order]


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Groups of two or more values, each within ``width`` of its neighbour."""
    order = np.argsort(-values, kind="stable")
    groups = np.split(order, np.flatnonzero(-np.diff(values[order]) > width) + 1)
    return [g for g in groups if len(g) > 1]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the matrices ``rows_of(x)`` over all vectors ``x``, with elements of type ``kind``.

    Every task adds up its own vectors, and the tasks' matrices are added
    element by element on the cluster: the driver gets one matrix, whatever
    the number of vectors or tasks.
    """
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = rows_of(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "part"])

    parts = vectors.select("x").mapInArrow(partial, f"i long, part array<{kind}>")
    sums = parts.select("i", F.posexplode("part").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).orderBy("i", "j").collect()
    return np.array([r["v"] for r in sums]).reshape(sums[-1]["i"] + 1, -1)


def _grid_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors on a grid of 1/64 as positive whole numbers ``x``; unusable vectors are left out."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * 64) < 2.0 ** 62, F.lit(False)))
    return (embeddings.where(F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x")))


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project each vector on the first ``components`` directions of variance, scaled to variance one.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are
    ignored.  Mean and covariance are those of the distinct vectors, after
    rounding down to a grid of 1/64, so repeated rows don't weigh more.
    Returns per row ``vec_id``, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared; null beyond 64 bits),
    ``whitened``, ``explained`` (shares of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).  Vectors that are null or hold null, NaN, infinite or
    astronomical (2**56 and more) entries are left out, as are vectors of
    another length than most have.  Directions without variance can't be scaled
    and are left out, so equal vectors give empty lists.
    """
    rows = _grid_vectors(embeddings)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    schema = schema.replace("long", embeddings.schema["vec_id"].dataType.simpleString(), 1)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or lengths["length"] == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows, fit = (df.where(F.size("x") == lengths["length"]) for df in (rows, fit))

    n = lengths["count"]
    sums = _totals(fit, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    # The mean is floor + rest / n in whole numbers; taking off floor first keeps every digit.
    floor, rest = sums // n, sums % n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - floor).astype(np.float64) - rest / n

    covariance = _totals(fit, lambda x: centred(x).T @ centred(x), "double") / n
    values, vectors = refined_eigenvectors((covariance + covariance.T) / 2)
    keep = np.flatnonzero(values > len(values) * 2.0 ** -50 * values[0])[:components]
    weights = vectors[:, keep] / np.sqrt(values[keep])
    explained, error = values[keep] / np.trace(covariance), 0.0
    if len(keep):
        whitened = _totals(fit, lambda x: (centred(x) @ weights).T @ (centred(x) @ weights), "double") / n
        error = float(np.abs(whitened - np.eye(len(keep))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, size = _matrix(batch.column("x")), batch.num_rows
            away = n * (x - floor) - rest
            fits = np.square(n * centred(x)).sum(axis=1) < 2.0 ** 63
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(size, n)), pa.array((away * away).sum(axis=1), mask=~fits),
                 pa.array(list(centred(x) @ weights), pa.list_(pa.float64())), pa.array([explained] * size, pa.list_(pa.float64())),
                 pa.array(np.full(size, error))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, one row each."""
    return (whiten(read_table(spark, folder, "embeddings"))
            .select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained", "identity_error")
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
                    F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error"))
