"""Exact distance outliers: the radius self-join and ball sizes.

A distance predicate alone plans as a nested loop.  Here points are put in
cubic buckets slightly wider than D on their leading coordinates (up to
four), so two points within D are in the same or adjacent buckets, and the
join is an equi-join on bucket keys.  Each point is sent to its own bucket
and half of its neighbours (a half space: 4 of 8 in the plane), so every
unordered bucket pair is joined once.  The distance uses every coordinate.

Ball sizes are counted over distinct positions with a weight (the number of
points there), so copies at one spot cost one row.  For 2-D outliers only
points whose grid cell has n3 <= M can be outliers (the 3x3 block lies in
the ball); only those are probed, against the 7x7 block of cells around
them, which bounds the join by (points in sparse cells) x (their n7).

Joins of points that are repeated for neighbouring buckets are merge joins: Spark
judges such a table by its size before the repeats and would broadcast it.  So are
those with tables that grow with the points, since each broadcast is held whole by
the driver and by every executor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.geometry import euclidean, whole_index
from pointstream.operators.grid import assign_cells, cell_neighborhoods

# Bucket side is D times this, so rounding cannot lose a pair at exactly D.
BUCKET_MARGIN = 1.0 + 1e-6

# Points are bucketed on at most this many of their leading coordinates.
MAX_BUCKET_DIMS = 4


def half_space(dims: int) -> list[tuple[int, ...]]:
    """The zero offset and every offset in {-1, 0, 1}^dims whose first
    non-zero entry is positive: every other neighbour offset is the negation
    of one of these, so each unordered pair of buckets meets once."""
    out = [(0,) * dims]
    for code in range(3 ** dims):
        off = tuple((code // 3 ** k) % 3 - 1 for k in range(dims))
        nonzero = [v for v in off if v != 0]
        if nonzero and nonzero[0] > 0:
            out.append(off)
    return out


HALF_PLANE = tuple(half_space(2))


def _offsets(dims: int):
    return F.array(*[F.struct(*[F.lit(v).alias(f"_d{k}") for k, v in enumerate(off)])
                     for off in half_space(dims)])


def _bucketed(df: DataFrame, coords: Sequence[str], radius: float, dims: int) -> DataFrame:
    side = F.lit(float(radius) * BUCKET_MARGIN)
    for k in range(dims):
        df = df.withColumn(f"_b{k}", whole_index(F.col(coords[k]) / side, F.col(coords[k])))
    return df


def _half_plane_join(df: DataFrame, key_cols: Sequence[str], payload: Sequence[str],
                     coords: Sequence[str], radius: float, group: Sequence[str]) -> DataFrame:
    """Unordered pairs of rows of ``df`` within ``radius``.

    Returns group..., a_<col> and b_<col> for key, payload and coordinate
    columns, and dist.  Rows in one bucket pair when a's key < b's key.
    """
    cols = list(dict.fromkeys([*key_cols, *payload, *coords]))
    dims = min(len(coords), MAX_BUCKET_DIMS)
    b = _bucketed(df.select(*group, *cols), coords, radius, dims)
    bks = [f"_b{k}" for k in range(dims)]
    targets = [f"_t{k}" for k in range(dims)]
    same = None
    for k in range(dims):
        z = F.col(f"_d{k}") == 0
        same = z if same is None else same & z
    probe = (b.select(*group, *[F.col(c).alias(f"a_{c}") for c in cols], *bks,
                      F.inline(_offsets(dims)))
             .select(*group, *[f"a_{c}" for c in cols],
                     *[(F.col(f"_b{k}") + F.col(f"_d{k}")).alias(f"_t{k}") for k in range(dims)],
                     same.alias("_same")))
    build = b.select(*group, *[F.col(c).alias(f"b_{c}") for c in cols],
                     *[F.col(f"_b{k}").alias(f"_t{k}") for k in range(dims)])
    joined = probe.hint("merge").join(build, [*group, *targets])
    a_key = F.struct(*[F.col(f"a_{c}") for c in key_cols])
    b_key = F.struct(*[F.col(f"b_{c}") for c in key_cols])
    dist = euclidean([F.col(f"a_{c}") for c in coords], [F.col(f"b_{c}") for c in coords])
    return (joined.where(~F.col("_same") | (a_key < b_key))
            .withColumn("dist", dist)
            .where(F.col("dist") <= F.lit(float(radius)))
            .drop(*targets, "_same"))


def radius_pairs(points: DataFrame, radius: float, coords: Sequence[str] = ("x", "y"),
                 id_col: str = "id", group: Sequence[str] = ()) -> DataFrame:
    """id_a < id_b, dist for every unordered pair of distinct points within
    ``radius``.  Points at one position pair at distance 0."""
    pairs = _half_plane_join(points, [id_col], [], coords, radius, group)
    a, b = F.col(f"a_{id_col}"), F.col(f"b_{id_col}")
    return pairs.select(*group, F.least(a, b).alias("id_a"), F.greatest(a, b).alias("id_b"),
                        "dist")


def _positions(points: DataFrame, coords: Sequence[str], group: Sequence[str]) -> DataFrame:
    return points.groupBy(*group, *coords).agg(F.count(F.lit(1)).alias("_w"))


def position_ball_sizes(points: DataFrame, radius: float, coords: Sequence[str] = ("x", "y"),
                        group: Sequence[str] = ()) -> DataFrame:
    """group..., coords..., ball_size for every distinct position."""
    pos = _positions(points, coords, group)
    pairs = _half_plane_join(pos, list(coords), ["_w"], coords, radius, group)
    to_a = pairs.select(*group, *[F.col(f"a_{c}").alias(c) for c in coords],
                        F.col("b__w").alias("_add"))
    to_b = pairs.select(*group, *[F.col(f"b_{c}").alias(c) for c in coords],
                        F.col("a__w").alias("_add"))
    own = pos.select(*group, *coords, F.col("_w").alias("_add"))
    return (own.unionByName(to_a).unionByName(to_b)
            .groupBy(*group, *coords).agg(F.sum("_add").cast("long").alias("ball_size")))


def ball_sizes(points: DataFrame, radius: float, coords: Sequence[str] = ("x", "y"),
               id_col: str = "id", group: Sequence[str] = ()) -> DataFrame:
    """Every point with ball_size: the points within ``radius`` of it,
    itself and every copy at its position included."""
    balls = position_ball_sizes(points, radius, coords, group)
    return points.join(balls, [*group, *coords])


def _candidate_balls(points: DataFrame, radius: float, max_neighbors: int,
                     coords: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Ball sizes of the positions in cells with n3 <= M (2-D only).

    Cells, probes and the build side all come from one aggregate of the
    points by position, so the points are read once here.
    """
    located = assign_cells(points.select(*group, *coords), radius, coords)
    pos = located.groupBy(*group, *coords, "i", "j").agg(F.count(F.lit(1)).alias("_w"))
    cells = pos.groupBy(*group, "i", "j").agg(F.sum("_w").cast("long").alias("size"))
    sparse = (cell_neighborhoods(cells, group)
              .where(F.col("n3") <= max_neighbors).select(*group, "i", "j"))
    probes = pos.join(sparse, [*group, "i", "j"], "left_semi").drop("_w")
    block = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                      for a in range(-3, 4) for b in range(-3, 4)])
    spread = probes.select(*group, *[F.col(c).alias(f"p_{c}") for c in coords],
                           F.col("i").alias("_i"), F.col("j").alias("_j"), F.inline(block))
    spread = spread.select(*group, *[f"p_{c}" for c in coords],
                           (F.col("_i") + F.col("di")).alias("i"),
                           (F.col("_j") + F.col("dj")).alias("j"))
    near = spread.hint("merge").join(pos, [*group, "i", "j"])
    dist = euclidean([F.col(f"p_{c}") for c in coords], [F.col(c) for c in coords])
    return (near.where(dist <= F.lit(float(radius)))
            .groupBy(*group, *[f"p_{c}" for c in coords])
            .agg(F.sum("_w").cast("long").alias("ball_size"))
            .select(*group, *[F.col(f"p_{c}").alias(c) for c in coords], "ball_size"))


# Cells of side D / sqrt(d), shrunk by this factor, have a diameter below D.
CELL_SHRINK = 1.0 - 1e-7


# Each bucket has up to this many witnesses.
WITNESSES = 64


def _without_inliers(probes: DataFrame, pos: DataFrame, radius: float, max_neighbors: int,
                     coords: Sequence[str], group: Sequence[str], dims: int) -> DataFrame:
    """``probes`` without those that have more than M points within the radius
    among the witnesses of their own bucket.

    A bucket's witnesses are one position for each of ``WITNESSES`` hash values,
    so a crowded bucket costs each of its points a fixed number of distances
    instead of one for each other point.  They only prove that a point is an
    inlier; whoever lacks the proof is still counted in full.
    """
    buckets = [*group, *[f"_b{k}" for k in range(dims)]]
    spots = _bucketed(pos.select(*group, *coords, "_w"), coords, radius, dims)
    slot = F.pmod(F.xxhash64(*coords), F.lit(WITNESSES)).alias("_slot")
    witnesses = (spots.groupBy(*buckets, slot)
                 .agg(F.min(F.struct(*[F.col(c).alias(f"w_{c}") for c in coords], "_w")).alias("_s"))
                 .select(*buckets, "_s.*"))
    dist = euclidean([F.col(c) for c in coords], [F.col(f"w_{c}") for c in coords])
    inliers = (_bucketed(probes, coords, radius, dims).join(witnesses.hint("merge"), buckets)
               .where(dist <= F.lit(float(radius)))
               .groupBy(*group, *coords).agg(F.sum("_w").alias("_n"))
               .where(F.col("_n") > max_neighbors))
    return probes.join(inliers.hint("merge"), [*group, *coords], "left_anti")


def sparse_cell_balls(points: DataFrame, radius: float, max_neighbors: int,
                      coords: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Ball sizes of the positions that can have at most M points within the radius.

    With cells of side D / sqrt(d) any two points of a cell are within D,
    so a point of a cell holding more than M points is an inlier.  The
    remaining positions first look for M neighbours among a few witnesses, and
    those that don't find them are probed against every neighbouring bucket
    of side D on the leading coordinates.
    """
    d = len(coords)
    side = F.lit(float(radius) / math.sqrt(d) * CELL_SHRINK)
    cell = [whole_index(F.col(c) / side, F.col(c)).alias(f"_k{k}") for k, c in enumerate(coords)]
    pos = _positions(points, coords, group).select("*", *cell)
    cell_keys = [*group, *[f"_k{k}" for k in range(d)]]
    sparse = (pos.groupBy(*cell_keys).agg(F.sum("_w").alias("_n"))
              .where(F.col("_n") <= max_neighbors).drop("_n"))
    probes = pos.join(sparse.hint("merge"), cell_keys, "left_semi").select(*group, *coords)
    dims = min(d, MAX_BUCKET_DIMS)
    probes = _without_inliers(probes, pos, radius, max_neighbors, coords, group, dims)
    full = F.array(*[F.struct(*[F.lit((code // 3 ** k) % 3 - 1).alias(f"_d{k}")
                                for k in range(dims)])
                     for code in range(3 ** dims)])
    build = _bucketed(pos.select(*group, *coords, "_w"), coords, radius, dims)
    probe = (_bucketed(probes.select(*group, *[F.col(c).alias(f"p_{c}") for c in coords],
                                     *[F.col(c) for c in coords[:dims]]),
                       coords, radius, dims)
             .select(*group, *[f"p_{c}" for c in coords], *[f"_b{k}" for k in range(dims)],
                     F.inline(full))
             .select(*group, *[f"p_{c}" for c in coords],
                     *[(F.col(f"_b{k}") + F.col(f"_d{k}")).alias(f"_b{k}") for k in range(dims)]))
    near = probe.hint("merge").join(build, [*group, *[f"_b{k}" for k in range(dims)]])
    dist = euclidean([F.col(f"p_{c}") for c in coords], [F.col(c) for c in coords])
    return (near.where(dist <= F.lit(float(radius)))
            .groupBy(*group, *[f"p_{c}" for c in coords])
            .agg(F.sum("_w").cast("long").alias("ball_size"))
            .select(*group, *[F.col(f"p_{c}").alias(c) for c in coords], "ball_size"))


def exact_outliers(points: DataFrame, radius: float, max_neighbors: int,
                   coords: Sequence[str] = ("x", "y"), id_col: str = "id",
                   group: Sequence[str] = ()) -> DataFrame:
    """Points with ball_size <= M, with their ball_size.

    Only points that can be outliers are measured: in 2-D those of grid
    cells with n3 <= M, in more dimensions those whose own cell of side
    D / sqrt(d) holds at most M points.
    """
    if len(coords) == 2:
        balls = _candidate_balls(points, radius, max_neighbors, coords, group)
    else:
        balls = sparse_cell_balls(points, radius, max_neighbors, coords, group)
    balls = balls.where(F.col("ball_size") <= max_neighbors)
    return points.join(balls.hint("merge"), [*group, *coords])


def exact_outlier_count(points: DataFrame, radius: float, max_neighbors: int,
                        coords: Sequence[str] = ("x", "y"), group: Sequence[str] = ()) -> DataFrame:
    """group..., n_outliers (0 when there are none)."""
    out = exact_outliers(points, radius, max_neighbors, coords, group=group)
    agg = out.groupBy(*group) if group else out
    return agg.agg(F.count(F.lit(1)).alias("n_outliers"))


def top_outliers(points: DataFrame, radius: float, max_neighbors: int, k: int,
                 coords: Sequence[str] = ("x", "y"), id_col: str = "id",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """rank, id, the point's columns and ball_size of the k outliers with the
    smallest (ball_size, id).  A top-k: each partition keeps k rows."""
    out = exact_outliers(points, radius, max_neighbors, coords, id_col)
    cols = list(columns) if columns is not None else [id_col, *coords]
    top = out.orderBy("ball_size", id_col).limit(k)
    # At most k rows remain, so one window over them is bounded.
    w = Window.orderBy("ball_size", id_col)
    return top.select(F.row_number().over(w).alias("rank"), *cols, "ball_size")
