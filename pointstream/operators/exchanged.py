"""Points whose two coordinates were probably exchanged.

Such a point lies alone, or among few others, while the place with its
coordinates the other way round is busy.  The cell of (y, x) is the cell (i, j) of
(x, y) mirrored to (j, i), so whole cells are ruled out by counts first, and only
the few points of suspicious cells are measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.functions.geometry import euclidean
from pointstream.operators.arrivals import cells_around
from pointstream.operators.grid import assign_cells


def _near(asked: DataFrame, spots: DataFrame, sizes: DataFrame, radius: float,
          coords: Sequence[str]) -> DataFrame:
    """``_px, _py, _n``: points within ``radius`` of each asked place, which has its
    cell as i, j.  The 3x3 cells around it lie within the radius, so they count as a
    whole; only points of the cells around those are measured."""
    blocks = cells_around(asked, 3, ["_px", "_py"])
    inner = blocks.where("_inner").join(sizes, ["i", "j"]).select("_px", "_py", "_w")
    near = euclidean([F.col("_px"), F.col("_py")], [F.col(c) for c in coords]) <= float(radius)
    outer = blocks.where("NOT _inner").join(spots, ["i", "j"]).where(near).select("_px", "_py", "_w")
    return inner.unionByName(outer).groupBy("_px", "_py").agg(F.sum("_w").cast("long").alias("_n"))


def exchanged_points(points: DataFrame, radius: float, factor: int = 10,
                     coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """The points around whose mirrored place (y, x) lie more than ``factor``
    times as many points as around themselves, with both numbers as n_swapped and
    ball_size (the point itself included)."""
    x, y = coords
    spots = (assign_cells(points.select(x, y), radius, coords)
             .groupBy("i", "j", x, y).agg(F.count(F.lit(1)).alias("_w")))
    sizes = spots.groupBy("i", "j").agg(F.sum("_w").alias("_w"))

    def block_sizes(cells: DataFrame, reach: int, name: str) -> DataFrame:
        return (cells_around(cells, reach, ["_ci", "_cj"]).join(sizes, ["i", "j"])
                .groupBy("_ci", "_cj").agg(F.sum("_w").alias(name)))

    # n_swapped is at most the 7x7 count there, ball_size at least the 3x3 count here.
    own = sizes.select("i", "j", F.col("i").alias("_ci"), F.col("j").alias("_cj"))
    mirrored = own.select(F.col("j").alias("i"), F.col("i").alias("j"), "_ci", "_cj")
    suspicious = (block_sizes(mirrored, 3, "_most").join(block_sizes(own, 1, "_least"), ["_ci", "_cj"])
                  .where(F.col("_most") > factor * F.col("_least"))
                  .select(F.col("_ci").alias("i"), F.col("_cj").alias("j")))
    probes = spots.join(suspicious, ["i", "j"], "left_semi")

    here = _near(probes.select("i", "j", F.col(x).alias("_px"), F.col(y).alias("_py")),
                 spots, sizes, radius, coords)
    there = _near(probes.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col(y).alias("_px"),
                                F.col(x).alias("_py")), spots, sizes, radius, coords)
    counts = (here.select(F.col("_px").alias(x), F.col("_py").alias(y), F.col("_n").alias("ball_size"))
              .join(there.select(F.col("_py").alias(x), F.col("_px").alias(y), F.col("_n").alias("n_swapped")),
                    [x, y])
              .where(F.col("n_swapped") > factor * F.col("ball_size")))
    return points.join(counts, [x, y])
