"""Distance outliers among points that keep arriving, and among new points that
are held against known ones.

Both count neighbours cell by cell first (see ``grid``): only points of cells
that the counts leave open are compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.geometry import euclidean
from pointstream.operators.grid import assign_cells


def cells_around(df: DataFrame, reach: int, columns: Sequence[str]) -> DataFrame:
    """``columns`` once for each cell within ``reach`` cells of (i, j), with that
    cell as (i, j); ``_inner`` tells whether it touches or is the own one.  Spark
    judges it by the size of ``df``, so it is kept from being broadcast in joins."""
    steps = F.array(*[F.struct(F.lit(a).alias("_di"), F.lit(b).alias("_dj"),
                               F.lit(max(abs(a), abs(b)) <= 1).alias("_inner"))
                      for a in range(-reach, reach + 1) for b in range(-reach, reach + 1)])
    return df.select(*columns, F.col("i").alias("_i"), F.col("j").alias("_j"), F.inline(steps)).select(
        *columns, (F.col("_i") + F.col("_di")).alias("i"), (F.col("_j") + F.col("_dj")).alias("j"), "_inner").hint("merge")


def far_from_known(points: DataFrame, known: DataFrame, radius: float, max_neighbors: int,
                   coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """The rows of ``points`` with at most M points of ``known`` within
    ``radius``, and that number as n_near, which is 0 where none is near.

    Rows of ``points`` never count for each other.
    """
    coords = list(coords)
    spots = (assign_cells(known.select(*coords), radius, coords)
             .groupBy("i", "j", *coords).agg(F.count(F.lit(1)).alias("_w")))
    sizes = spots.groupBy("i", "j").agg(F.sum("_w").alias("_w"))
    asked = assign_cells(points.select(*coords).distinct(), radius, coords)
    cells = asked.select("i", "j").distinct().withColumns({"_ci": F.col("i"), "_cj": F.col("j")})
    # The 3x3 cells around a point lie within the radius.
    crowded = (cells_around(cells, 1, ["_ci", "_cj"]).join(sizes, ["i", "j"])
               .groupBy("_ci", "_cj").agg(F.sum("_w").alias("_n")).where(F.col("_n") > max_neighbors)
               .select(F.col("_ci").alias("i"), F.col("_cj").alias("j")))
    open_ = asked.join(crowded, ["i", "j"], "left_anti")
    own = [F.col(c).alias(f"_p{k}") for k, c in enumerate(coords)]
    ours = [f"_p{k}" for k in range(len(coords))]
    near = (cells_around(open_.select("i", "j", *own), 3, ours).join(spots, ["i", "j"])
            .where(euclidean([F.col(c) for c in ours], [F.col(c) for c in coords]) <= float(radius))
            .groupBy(*ours).agg(F.sum("_w").alias("n_near"))
            .select(*[F.col(p).alias(c) for p, c in zip(ours, coords, strict=True)], "n_near"))
    counted = (open_.select(*coords).join(near, coords, "left")
               .withColumn("n_near", F.coalesce("n_near", F.lit(0)).cast("long")))
    return points.join(counted.where(F.col("n_near") <= max_neighbors), coords)


def outliers_on_arrival(points: DataFrame, radius: float, max_neighbors: int,
                        day: str = "load_day", coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """The points that were outliers on the day they were loaded, with the
    ball_size of that day and cleared_on, the first later day on which more than
    M points lie within ``radius`` (null if there is none).

    A day's ball holds all points loaded until the end of that day.  Once the
    3x3 cells around a point hold more than M points, its ball surely does.  So
    later days need no look at single points, however dense the cells become.
    """
    coords = list(coords)
    spots = (assign_cells(points.select(*coords, F.col(day).alias("_day")), radius, coords)
             .groupBy("i", "j", *coords, "_day").agg(F.count(F.lit(1)).alias("_w")))

    def first_full(counts: DataFrame) -> DataFrame:
        """Add _before, the running count until the day before, by cell."""
        w = Window.partitionBy("i", "j").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("_before", F.coalesce(F.sum("_w").over(w), F.lit(0)))

    daily = spots.groupBy("i", "j", "_day").agg(F.sum("_w").alias("_w"))
    # Days after a cell has filled up by itself can't matter to its neighbours.
    daily = first_full(daily).where(F.col("_before") <= max_neighbors).drop("_before")
    block = (cells_around(daily, 1, ["_day", "_w"]).groupBy("i", "j", "_day").agg(F.sum("_w").alias("_w")))
    full = (first_full(block).where((F.col("_before") <= max_neighbors)
                                    & (F.col("_before") + F.col("_w") > max_neighbors))
            .select("i", "j", F.col("_day").alias("_full")))

    own = [F.col(c).alias(f"_p{k}") for k, c in enumerate(coords)]
    ours = [f"_p{k}" for k in range(len(coords))]
    probes = (spots.join(full, ["i", "j"], "left")
              .where(F.col("_full").isNull() | (F.col("_day") < F.col("_full")))
              .select("i", "j", *own, "_full").distinct())
    by_day = (cells_around(probes, 3, [*ours, "_full"]).join(spots, ["i", "j"])
              .where((F.col("_full").isNull() | (F.col("_day") <= F.col("_full")))
                     & (euclidean([F.col(c) for c in ours], [F.col(c) for c in coords]) <= float(radius)))
              .groupBy(*ours, "_day").agg(F.sum("_w").alias("_w")))
    until = Window.partitionBy(*ours).orderBy("_day")
    balls = by_day.withColumn("ball_size", F.sum("_w").over(until).cast("long"))
    cleared = F.min(F.when(F.col("ball_size") > max_neighbors, F.col("_day"))).over(Window.partitionBy(*ours))
    # A point counts for itself, so its own day is among those of its ball.
    balls = (balls.withColumn("cleared_on", cleared).where(F.col("ball_size") <= max_neighbors)
             .select(*[F.col(p).alias(c) for p, c in zip(ours, coords, strict=True)],
                     F.col("_day").alias(day), "ball_size", "cleared_on"))
    return points.join(balls, [*coords, day])
