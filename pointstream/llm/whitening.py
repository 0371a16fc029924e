"""Whitening of embeddings: rotate them onto their main directions and scale
each direction to variance 1.

Vectors are turned into whole numbers first, so that equal vectors stay equal
and sums are exact.  Spark sums the centred products of the different vectors
into one matrix of dimensions by dimensions.  Only that matrix is factored in
one place: a Cholesky factor with pivots, whose columns are then rotated until
they are orthogonal.  Working on the factor keeps small variances accurate,
which are lost when the matrix itself is decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.session import materialize

COMPONENTS = 4
#: Whole steps of a coordinate in one unit.
STEPS = 256


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``a[order][:, order] = factor @ factor.T``.  The
    factor has as many columns as ``a`` has rank."""
    a, size = np.array(a, dtype=float), len(a)
    order, factor = np.arange(size), np.zeros((size, size))
    left = a.diagonal().copy()
    least = size * np.finfo(float).eps * left.max(initial=0.0)
    for k in range(size):
        at = k + int(left[k:].argmax())
        if left[at] <= least:
            return factor[:, :k], order
        for swapped in (order, left, factor, a, a.T):
            swapped[[k, at]] = swapped[[at, k]]
        factor[k, k] = np.sqrt(left[k])
        factor[k + 1:, k] = (a[k + 1:, k] - factor[k + 1:, :k] @ factor[k, :k]) / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
    return factor, order


def orthogonal_columns(factor: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision.
    A step turns pairs that have no column in common."""
    work = factor.copy()
    if work.shape[1] % 2:
        work = np.column_stack([work, np.zeros(len(work))])
    count = work.shape[1]
    seats = np.arange(count)
    for _ in range(rounds):
        worst = 0.0
        for _ in range(count - 1):
            i, j = seats[:count // 2], seats[count // 2:][::-1]
            x, y = work[:, i], work[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(float).eps * size
            worst = max(worst, (np.abs(xy[turn]) / size[turn]).max(initial=0.0))
            slope = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tan = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cos = 1 / np.hypot(1.0, tan)
            work[:, i], work[:, j] = cos * (x - tan * y), cos * (tan * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15 * max(1, len(work)):
            break
    return work


@dataclass
class Whitening:
    """What was learned from ``n`` different vectors.  ``variances`` fall;
    ``components`` holds a unit vector for each of them in its columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the vector in whole steps of 1/256, rounded down.

    Rows whose vector is null, empty, or holds null, NaN or infinite entries
    go.  Where lengths differ, the most frequent length counts (the longest of
    equally frequent ones) and rows of other lengths go too.
    """
    good = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    lengths = good.groupBy(F.size(column).alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return good.filter(F.size(column) == F.lit(usual)).withColumn(
        "x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Learn from the different vectors ``x``; None if there are none.

    The driver receives the sum of each dimension and the matrix of centred
    products, whatever the number of vectors.
    """
    n = distinct.count()
    if not n:
        return None
    sums = np.array([r[0] for r in distinct.select(F.posexplode("x").alias("at", "value"))
                     .groupBy("at").agg(F.sum("value").alias("total")).orderBy("at")
                     .select("total").collect()], dtype=object)
    mean = (sums / n).astype(float)
    upper = np.triu_indices(len(mean))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch["x"]) - mean
                scatter += centred.T @ centred
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "value": scatter[upper]})

    scatter = np.zeros((len(mean), len(mean)))
    for i, j, value in (distinct.select("x").mapInPandas(products, "i int, j int, value double")
                        .groupBy("i", "j").agg(F.sum("value")).collect()):
        scatter[i, j] = scatter[j, i] = value
    factor, order = pivoted_cholesky(scatter)
    columns = orthogonal_columns(factor)
    norms = np.sqrt((columns ** 2).sum(0))
    falling = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    components = np.empty((len(mean), len(falling)))
    components[order] = columns[:, falling] / norms[falling]
    return Whitening(n, sums, norms[falling] ** 2 / n, components, float(scatter.trace()) / n)


def add_whitened(df: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """Add ``whitened``, the first coordinates of ``x`` on the components, each
    of variance 1, and ``deviation``, the squared distance of ``x`` from the
    mean times n squared, exact."""
    mean = (fitted.sums / fitted.n).astype(float)
    scaled = fitted.components[:, :components] / np.sqrt(fitted.variances[:components])
    sums, n = fitted.sums, fitted.n
    columns = df.columns

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            largest = n * int(np.abs(x).max()) + max(abs(int(s)) for s in sums)
            # Beyond 64 bits Python's own numbers go on exactly.
            kind = np.int64 if len(sums) * largest ** 2 < 1 << 63 else object
            off = x.astype(kind) * n - sums.astype(kind)
            batch["whitened"] = list((x - mean) @ scaled)
            batch["deviation"] = (off * off).sum(1)
            yield batch

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInPandas(whiten, f"{schema}, whitened array<double>, deviation long").select(
        *columns, "whitened", "deviation")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from
    the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
                           for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``
    for each vector and component, from the ``embedding`` column.

    Each different vector counts once in the fit, however many rows have it;
    all usable rows are returned, also those without an id.  Vectors that vary
    in fewer directions than asked for have fewer components, and equal vectors
    none.  ``explained`` is the component's share of the variance.
    """
    rows = whole_vectors(vectors).select("vec_id", "x")
    distinct = materialize(rows.select("x").distinct(), "vectors")
    fitted = fit_whitening(distinct)
    count = min(components, len(fitted.variances)) if fitted else 0
    if not count:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, "
                "explained double, identity_error double")
    error = identity_error(add_whitened(distinct, fitted, count), count)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:count]])
    return (add_whitened(rows, fitted, count)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on their first four components."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
