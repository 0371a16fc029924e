"""k-center centers kept in one pass while points arrive.

The job carries at most K centers, a spacing and a reach.  The centers lie
farther apart than the spacing, and every point so far lies within the reach of
a center, which is at most twice the spacing.

A point beyond twice the spacing becomes a center.  Once there are K + 1, two of
them share a ball however K balls are placed, so the best radius is at least half
their smallest distance.  The spacing then doubles, or grows to that distance if it
is larger, and centers that are now too close are merged.  This keeps the reach
within eight times the best radius for all points so far.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.geometry import euclidean
from pointstream.session import path_exists
from pointstream.sources.pickups import PICKUP_SCHEMA, pickup_points, pickup_rejects
from pointstream.streaming.ingest import consume, epoch_dir, last_epoch, publish_once

CENTERS = "id BIGINT, x DOUBLE, y DOUBLE, reach DOUBLE, spacing DOUBLE"
# Sums of distances are rounded; this keeps the reach an upper bound.
ROUNDING = 1.0 + 1e-12


class Center(NamedTuple):
    id: int
    x: float
    y: float


class Cover(NamedTuple):
    """Up to K centers that cover all points within ``reach``."""
    centers: list[Center]
    reach: float = 0.0
    spacing: float = 0.0


def _distance(a: Center, b: Center) -> float:
    dx, dy = a.x - b.x, a.y - b.y
    return math.sqrt(dx * dx + dy * dy)


def merge_close(cover: Cover) -> Cover:
    """``cover``, which has a center too many, with a wider spacing."""
    closest = min(_distance(a, b) for a, b in combinations(cover.centers, 2))
    spacing = max(2 * cover.spacing, closest)
    kept: list[Center] = []
    moved = 0.0
    for center in cover.centers:
        nearest = min((_distance(center, other) for other in kept), default=math.inf)
        if nearest > spacing or not kept:
            kept.append(center)
        else:
            moved = max(moved, nearest)
    return Cover(kept, (cover.reach + moved) * ROUNDING, spacing)


def _farthest(points: DataFrame, centers: Sequence[Center]) -> tuple[float, Center] | None:
    """The point farthest from its nearest center, in one pass over ``points``."""
    distances = [euclidean([F.col("x"), F.col("y")], [F.lit(c.x), F.lit(c.y)]) for c in centers]
    nearest = (F.least(*distances) if len(distances) > 1 else distances[0]) if distances else F.lit(math.inf)
    row = points.agg(F.max(F.struct(nearest.alias("distance"), "id", "x", "y")).alias("far")).first().far
    return row and (row.distance, Center(row.id, row.x, row.y))


def add_points(cover: Cover, points: DataFrame, k: int) -> Cover:
    """``cover`` extended to ``points`` (id, x, y).

    Each pass over the points brings one center, the farthest point, so a
    micro-batch that lies within reach takes a single pass.
    """
    while far := _farthest(points, cover.centers):
        distance, point = far
        if cover.centers and distance <= 2 * cover.spacing:
            return cover._replace(reach=max(cover.reach, distance))
        cover = cover._replace(centers=[*cover.centers, point])
        if len(cover.centers) > k:
            cover = merge_close(cover)
    return cover


def run_centers(spark: SparkSession, source: str, out_root: str, k: int,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """id, x, y, reach: the centers after all pickups at ``source`` so far.

    The centers after each micro-batch are published in a folder named by its
    number, pickups without finite coordinates below ``rejects``.  Called again
    with the same ``out_root``, the job goes on with the pickups that have come since.
    """
    reader = spark.readStream.schema(PICKUP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found, rejects = f"{out_root}/centers", f"{out_root}/rejects"

    def carried(path: str | None) -> DataFrame:
        return spark.read.schema(CENTERS).parquet(path) if path else spark.createDataFrame([], CENTERS)

    def handle(batch: DataFrame, epoch: int) -> None:
        if path_exists(spark, epoch_dir(found, epoch)):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            publish_once(pickup_rejects(batch), epoch_dir(rejects, epoch))
            before = carried(epoch_dir(found, epoch - 1) if epoch else None).collect()   # at most k rows
            cover = Cover([Center(r.id, r.x, r.y) for r in before],
                          *((before[0].reach, before[0].spacing) if before else ()))
            cover = add_points(cover, pickup_points(batch).select("id", "x", "y"), k)
        finally:
            batch.unpersist()
        rows = [(*center, cover.reach, cover.spacing) for center in cover.centers]
        publish_once(spark.createDataFrame(rows, CENTERS).coalesce(1), epoch_dir(found, epoch))

    consume(reader.parquet(source), handle, f"{out_root}/_checkpoint")
    return carried(last_epoch(spark, found)).drop("spacing")
