"""Whiten embeddings: leading principal components, each scaled to unit variance.

Entries are rounded down to a grid and held as integers, so sums and distances
from the mean are exact however many vectors there are.  The covariance is summed
up where the vectors lie, from values already centred.  Its eigenvectors are found
on the driver, as its size depends on the length of a vector alone, and sent to
all tasks for the projection.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

#: Steps of the grid per unit, and what is added to make entries positive.
STEPS = 64
OFFSET = 1_000_000
#: Entries whose place on the grid is larger don't leave room for exact sums.
LARGEST = 1 << 31
#: Directions with a smaller share of the greatest variance count as constant.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """``projection`` has a column for each component; ``sums`` are those of ``n`` distinct grid vectors."""

    n: int
    sums: list[int]
    projection: object
    explained: list[float]
    identity_error: float


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: the vectors on the grid.

    NULL vectors and those with NULL, not finite or larger entries than
    ``LARGEST / STEPS`` are left out, and so are vectors of another length than
    most, as they can't be compared.  NULL ids and repeated rows stay.
    """
    finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    scaled = vectors.select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda c: c.cast("double") * STEPS).alias("x")).filter(f"forall(x, x -> {finite} AND abs(x) < {LARGEST})")
    grid = scaled.select("vec_id", F.transform("x", lambda c: F.floor(c) + OFFSET).alias("x"))
    size = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return grid.filter(F.size("x") == (size.size if size else 0))


def _rows(column):
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(fit: DataFrame, of: Callable, kind: str, sum_of: Callable[[Column], Column] = F.sum) -> list:
    """Sum of ``of(x)``, a list of fixed length, over all batches of grid vectors, without OFFSET.

    Tasks hand on one list each, and Spark adds those up place by place.
    """
    def partial(batches):
        import pyarrow as pa

        total = None
        for batch in batches:
            if batch.num_rows:
                own = of(_rows(batch.column(0)) - OFFSET)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

    parts = fit.select("x").mapInArrow(partial, f"total array<{kind}>").select(F.posexplode("total").alias("place", "value"))
    return [r.value for r in parts.groupBy("place").agg(sum_of("value").alias("value")).orderBy("place").collect()]


def learn_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Up to ``components`` leading components of the distinct grid vectors.

    There are fewer if vectors are shorter or vary in fewer directions, and none
    without vectors.
    """
    import numpy as np

    from tidemark.llm.tridiagonal import leading_eigenvectors

    # Copies count once, so a vector that occurs very often pulls nothing towards it.
    fit = stored(grid_vectors(vectors).select("x").distinct(), "grid-vectors")
    *moved, n = _total(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long",
                       lambda value: F.sum(F.col(value).cast("decimal(38,0)"))) or [0]
    moved, n, size = [int(s) for s in moved], int(n), len(moved)
    if not n or not size:
        return Whitening(n, [], np.zeros((size, 0)), [], 0.0)
    mean = np.array([s / n for s in moved])
    upper = np.triu_indices(size)
    covariance = np.zeros((size, size))
    covariance[upper] = np.array(_total(fit, lambda x: ((x - mean).T @ (x - mean))[upper], "double")) / n
    covariance = covariance + np.triu(covariance, 1).T
    values, directions = leading_eigenvectors(covariance, components)
    varied = values > LEAST_VARIANCE * max(values[0], 0)
    values, projection = values[varied], directions[:, varied] / np.sqrt(values[varied])
    k = len(values)
    if not k:
        return Whitening(n, [s + n * OFFSET for s in moved], projection, [], 0.0)

    def products(x):
        white = (x - mean) @ projection
        return np.append(white.T @ white, white.sum(axis=0))

    found = np.array(_total(fit, products, "double")) / n
    identity = found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:])
    return Whitening(n, [s + n * OFFSET for s in moved], projection, (values / np.trace(covariance)).tolist(),
                     float(np.abs(identity - np.eye(k)).max()))


def _deviations(x, n: int, sums: list[int]) -> list[int | None]:
    """Sum over all dimensions of (n x - sums) squared, exact; None beyond 64 bits."""
    import numpy as np

    centre = [s - n * OFFSET for s in sums]
    rough = n * (x - np.array([c / n for c in centre]))
    if (rough ** 2).sum(axis=1).max() < 2.0 ** 62 and n * (int(np.abs(x).max()) + 1) < 2 ** 62:
        return ((n * x - np.array(centre)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * own - c) ** 2 for own, c in zip(row, centre)) for row in x.tolist()]
    return [d if d < 2 ** 63 else None for d in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, whitened, deviation`` of every vector that ``grid_vectors`` keeps.

    ``whitened`` has a number for each component.  ``deviation`` is n² times the
    squared distance from the mean, an exact integer; NULL if it needs over 64 bits.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches):
        import numpy as np
        import pyarrow as pa

        n, sums, projection, *_ = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1)) - OFFSET
            mean = np.array([(s - n * OFFSET) / n for s in sums])
            white = (x - mean) @ projection
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, white.ravel()), pa.array(_deviations(x, n, sums), pa.int64())],
                names=["vec_id", "whitened", "deviation"])

    grid = grid_vectors(vectors)
    return (grid if model.sums else grid.limit(0)).mapInArrow(project, "vec_id long, whitened array<double>, deviation long")
