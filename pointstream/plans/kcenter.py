"""k-center reports and the end-to-end k-center job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.operators.grid import approx_outlier_points, approx_outliers
from pointstream.operators.kcenter import (
    collect_centers,
    farthest_first,
    kcenter_centers,
    kcenter_cluster_sizes,
    kcenter_radius,
)
from pointstream.operators.pairs import exact_outliers
from pointstream.sources.coord_files import coord_file_load, coord_file_rejects
from pointstream.session import materialize
from pointstream.sources.sinks import published, write_table


def kcenter_outlier_report(points: DataFrame, max_neighbors: int, k: int, parts: int,
                           coords: Sequence[str] = ("x", "y"),
                           centers_out: str | None = None) -> DataFrame:
    """n_points, radius, n_sure, n_uncertain: grid outliers at the two-round
    k-center radius.  Radius 0 gives null totals; no points give a null
    radius and totals of 0.  The K centers are written to ``centers_out``."""
    spark = points.sparkSession
    points = points.select("id", *coords)
    centers = kcenter_centers(points, k, parts, coords)
    if centers_out is not None:
        write_table(centers, centers_out)
    listed = collect_centers(centers, coords)
    radius = kcenter_radius(points, listed, coords).first()["radius"]
    n_points = points.count()
    schema = "n_points BIGINT, radius DOUBLE, n_sure BIGINT, n_uncertain BIGINT"
    if radius is None:
        return spark.createDataFrame([(n_points, None, 0, 0)], schema)
    if radius == 0:
        return spark.createDataFrame([(n_points, 0.0, None, None)], schema)
    grid = approx_outliers(points, radius, max_neighbors, coords)
    return grid.select(F.lit(n_points).cast("long").alias("n_points"),
                       F.lit(float(radius)).alias("radius"), "n_sure", "n_uncertain")


def kcenter_outlier_points(points: DataFrame, max_neighbors: int, k: int, parts: int) -> DataFrame:
    """id, x, y, i, j, status of the points that the grid marks sure or
    uncertain at the two-round k-center radius; none if that radius is 0."""
    radius = kcenter_radius(points, collect_centers(kcenter_centers(points, k, parts))).first()["radius"]
    # With radius 0 there is no grid; any side does for a table without rows.
    marked = approx_outlier_points(points if radius else points.limit(0), radius or 1.0, max_neighbors)
    return marked.select("id", "x", "y", "i", "j", "status")


def kcenter_without_outliers(points: DataFrame, radius: float, max_neighbors: int, k: int, parts: int,
                             out_dir: str) -> DataFrame:
    """rank, id, x, y, n_points, max_dist: two-round centers of the points that
    are no outliers, and the points that belong to each.

    Outliers are judged once among all points and written under ``out_dir``.
    """
    outliers = published(exact_outliers(points, radius, max_neighbors)
                         .select("id", "x", "y", "ball_size"), f"{out_dir}/outliers")
    kept = materialize(points.select("id", "x", "y").join(outliers, "id", "left_anti"), "kept")
    centers = collect_centers(kcenter_centers(kept, k, parts))
    sizes = kcenter_cluster_sizes(kept, centers)
    # At most k centers.
    places = kept.sparkSession.createDataFrame(
        [(c["rank"], c["id"], c["x"], c["y"]) for c in centers], "rank INT, id BIGINT, x DOUBLE, y DOUBLE")
    return (F.broadcast(places).join(sizes, F.col("rank") == F.col("center_rank"))
            .select("rank", "id", "x", "y", "n_points", "max_dist"))


def kcenter_radius_per_file(lines: DataFrame, k: int) -> DataFrame:
    """file_name, n_points, n_centers, radius: farthest-first per accepted
    file, from its lowest line_no."""
    points = materialize(coord_file_load(lines).select("file_name", "line_no", "x", "y"))
    t = farthest_first(points, k, order=["line_no"], group=["file_name"])
    n_centers = t.centers.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("n_centers"))
    n_points = points.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_points"))
    return (n_points.join(n_centers, "file_name").join(t.radius, "file_name")
            .select("file_name", "n_points", "n_centers",
                    F.coalesce("radius", F.lit(0.0)).alias("radius")))


def kcenter_outlier_job(lines: DataFrame, max_neighbors: int, k: int, parts: int,
                        out_dir: str) -> DataFrame:
    """The k-center program end to end over uploaded coordinate files read
    with the strict two-field parser: rejected files, points, the K centers
    and the totals are written under ``out_dir``."""
    write_table(coord_file_rejects(lines, strict=True), f"{out_dir}/rejected_files")
    points = published(coord_file_load(lines, strict=True), f"{out_dir}/points")
    totals = kcenter_outlier_report(points, max_neighbors, k, parts,
                                    centers_out=f"{out_dir}/centers")
    return published(totals, f"{out_dir}/totals")
