"""Grid-bounded distance outliers.

The plane is cut into square cells of side D / 2^1.5.  For a cell, n3 counts
the points in the 3x3 block of cells around it and n7 those in the 7x7 block.
The 3x3 block lies inside the ball of radius D of every point of the cell
and the 7x7 block covers each such ball, so n3 <= ball_size <= n7 for each
of its points.  A cell is 'sure' (every point an outlier) when n7 <= M,
'uncertain' when n3 <= M < n7, and 'inlier' otherwise.

Only cells are exploded to their 49 neighbours, never points, and the counts
are summed with map-side partial aggregation, so a crowded cell costs one
row.  ``group`` columns keep independent point sets apart (files, days).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.geometry import cell_side, floor_index

SURE, UNCERTAIN, INLIER = "sure", "uncertain", "inlier"


def assign_cells(points: DataFrame, radius: float, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Add i, j: the cell of each point for outlier radius ``radius``."""
    s = cell_side(radius)
    return (points.withColumn("i", floor_index(F.col(coords[0]), s))
            .withColumn("j", floor_index(F.col(coords[1]), s)))


def cell_counts(points: DataFrame, radius: float, coords: Sequence[str] = ("x", "y"),
                group: Sequence[str] = ()) -> DataFrame:
    """group..., i, j, size: points per non-empty cell."""
    cells = assign_cells(points.select(*group, *coords), radius, coords)
    return cells.groupBy(*group, "i", "j").agg(F.count(F.lit(1)).alias("size"))


def _offsets():
    rows = []
    for di in range(-3, 4):
        for dj in range(-3, 4):
            inner = 1 if max(abs(di), abs(dj)) <= 1 else 0
            rows.append(F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"),
                                 F.lit(inner).alias("inner")))
    return F.array(*rows)


def cell_neighborhoods(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add n3 and n7 to each non-empty cell (group..., i, j, size)."""
    spread = (cells.select(*group, "i", "j", "size", F.inline(_offsets()))
              .select(*group,
                      (F.col("i") + F.col("di")).alias("i"),
                      (F.col("j") + F.col("dj")).alias("j"),
                      (F.col("size") * F.col("inner")).alias("s3"),
                      F.col("size").alias("s7")))
    sums = (spread.groupBy(*group, "i", "j")
            .agg(F.sum("s3").cast("long").alias("n3"), F.sum("s7").cast("long").alias("n7")))
    # There can be 49 times as many sums as cells.  Spark judges them by the size of
    # the cells and would broadcast them.
    return cells.join(sums.hint("merge"), [*group, "i", "j"])


def classify_cells(neighborhoods: DataFrame, max_neighbors: int) -> DataFrame:
    """Add status: 'sure' if n7 <= M, 'uncertain' if n3 <= M < n7, else 'inlier'."""
    m = max_neighbors
    status = (F.when(F.col("n7") <= m, F.lit(SURE))
              .when(F.col("n3") <= m, F.lit(UNCERTAIN))
              .otherwise(F.lit(INLIER)))
    return neighborhoods.withColumn("status", status)


def classified_cells(points: DataFrame, radius: float, max_neighbors: int,
                     coords: Sequence[str] = ("x", "y"), group: Sequence[str] = ()) -> DataFrame:
    cells = cell_counts(points, radius, coords, group)
    return classify_cells(cell_neighborhoods(cells, group), max_neighbors)


def approx_outliers(points: DataFrame, radius: float, max_neighbors: int,
                    coords: Sequence[str] = ("x", "y"), group: Sequence[str] = ()) -> DataFrame:
    """group..., n_sure, n_uncertain: points (not cells) in sure and in
    uncertain cells, 0 when there are none."""
    cells = classified_cells(points, radius, max_neighbors, coords, group)
    sure = F.coalesce(F.sum(F.when(F.col("status") == SURE, F.col("size"))), F.lit(0))
    unsure = F.coalesce(F.sum(F.when(F.col("status") == UNCERTAIN, F.col("size"))), F.lit(0))
    agg = cells.groupBy(*group) if group else cells
    return agg.agg(sure.cast("long").alias("n_sure"), unsure.cast("long").alias("n_uncertain"))


def _in_cells(points: DataFrame, cells: DataFrame, radius: float, coords: Sequence[str],
              group: Sequence[str]) -> DataFrame:
    """Points with their row of ``cells``.  One cell can hold most points, so points
    are looked up one by one and never gathered for sorting."""
    return assign_cells(points, radius, coords).join(cells.hint("shuffle_hash"), [*group, "i", "j"])


def approx_outlier_points(points: DataFrame, radius: float, max_neighbors: int,
                          coords: Sequence[str] = ("x", "y"), group: Sequence[str] = ()) -> DataFrame:
    """Points of sure and uncertain cells with their cell and status."""
    cells = (classified_cells(points, radius, max_neighbors, coords, group)
             .where(F.col("status") != INLIER).select(*group, "i", "j", "status"))
    return _in_cells(points, cells, radius, coords, group)


def point_status(points: DataFrame, radius: float, max_neighbors: int,
                 coords: Sequence[str] = ("x", "y"), group: Sequence[str] = ()) -> DataFrame:
    """Every point with its cell's i, j, n3, n7 and status."""
    cells = (classified_cells(points, radius, max_neighbors, coords, group)
             .select(*group, "i", "j", "n3", "n7", "status"))
    return _in_cells(points, cells, radius, coords, group)


def smallest_cells(points: DataFrame, radius: float, k: int,
                   coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """rank, i, j, size, n3, n7 of the k least populated non-empty cells,
    ties by i then j.  A top-k: each partition keeps k rows, and only the cells
    around the k chosen ones are looked up."""
    cells = cell_counts(points, radius, coords)
    chosen = cells.orderBy("size", "i", "j").limit(k)
    blocks = chosen.select(F.struct("i", "j", "size").alias("_c"), F.inline(_offsets())).select(
        "_c", (F.col("_c.i") + F.col("di")).alias("i"), (F.col("_c.j") + F.col("dj")).alias("j"), "inner")
    # 49 rows for each of the k cells.
    counted = (cells.join(F.broadcast(blocks), ["i", "j"]).groupBy("_c")
               .agg(F.sum(F.col("size") * F.col("inner")).cast("long").alias("n3"),
                    F.sum("size").cast("long").alias("n7")).select("_c.*", "n3", "n7"))
    # At most k rows remain, so one window over them is bounded.
    w = Window.orderBy("size", "i", "j")
    return counted.select(F.row_number().over(w).alias("rank"), "i", "j", "size", "n3", "n7")


def point_count(points: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """group..., n_points."""
    agg = points.groupBy(*group) if group else points
    return agg.agg(F.count(F.lit(1)).alias("n_points"))
