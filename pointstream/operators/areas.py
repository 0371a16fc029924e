"""Busy areas of any shape: points with many others around them, joined in chains.

A point is dense if more than M points, itself included, lie within the radius.
Dense points within the radius of each other belong to the same area.  Points are
put in cells so small that all dense points of one are linked anyway.  So chains
are followed from cell to cell, and no cell has more than a few neighbours.

The pairs of points within the radius grow with the square of the points, so they are
not listed.  Only points with few others in their cell are measured at all.  Cells are
linked by two points of each first, which joins nearly all that belong together; all
points are compared only where two neighbouring cells are still apart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.functions.geometry import euclidean, whole_index
from pointstream.operators.pairs import CELL_SHRINK, radius_pairs, sparse_cell_balls
from pointstream.session import materialize


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, label``: the same label for all nodes that links (a, b) join in chains.

    In each round a label gives way to the first one linked to it, and links inside
    a label are dropped.  Labels are ordered by hash: so few of them come before all
    around them and stay, and the ways to these are short, whatever the nodes' order.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    links = materialize(links.select("a", "b").union(links.select("b", "a")), "links")
    while not links.isEmpty():
        own, other = (F.struct(F.xxhash64(end).alias("at"), F.col(end).alias("label")) for end in "ab")
        # Written before each join, so that Spark can split a label with many nodes.
        moves = materialize(links.groupBy("a").agg(F.min(other).alias("first"))
                            .select(F.col("a").alias("label"), F.least(own, "first")["label"].alias("to")), "moves")
        moving = True
        while moving:
            further = moves.select(F.col("label").alias("to"), F.col("to").alias("end"))
            moves = materialize(moves.join(further, "to").select(
                "label", F.col("end").alias("to"), (F.col("to") != F.col("end")).alias("moved")), "moves")
            moving = not moves.where("moved").isEmpty()
        moves = moves.select("label", "to")
        labels = materialize(labels.join(moves, "label", "left")
                             .select("node", F.coalesce("to", "label").alias("label")), "labels")
        for end in "ab":
            links = links.join(moves.withColumnRenamed("label", end), end).drop(end).withColumnRenamed("to", end)
        links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    return labels


def _still_apart(labels: DataFrame, dims: int) -> DataFrame:
    """a, b, label_a, label_b: cells that can hold points within the radius of each
    other and have different labels."""
    reach = int(math.sqrt(dims) / CELL_SHRINK) + 1
    ahead = [off for off in product(range(-reach, reach + 1), repeat=dims) if off > (0,) * dims]
    around = F.array(*[F.struct(*[(F.col(f"node.k{n}") + step).alias(f"k{n}") for n, step in enumerate(off)])
                       for off in ahead])
    spread = labels.select(F.col("node").alias("a"), F.col("label").alias("label_a"), F.explode(around).alias("b"))
    # Spark judges the repeated cells by their size before, and would broadcast them.
    return (spread.hint("merge").join(labels.select(F.col("node").alias("b"), F.col("label").alias("label_b")), "b")
            .where("label_a <> label_b"))


def area_members(points: DataFrame, radius: float, max_neighbors: int,
                 coords: Sequence[str] = ("x", "y"), id_col: str = "id") -> DataFrame:
    """The dense points with area_id, the smallest id in their area."""
    side = F.lit(float(radius) / math.sqrt(len(coords)) * CELL_SHRINK)
    cell = F.struct(*[whole_index(F.col(c) / side, F.col(c)).alias(f"k{n}") for n, c in enumerate(coords)])
    lonely = (sparse_cell_balls(points, radius, max_neighbors, coords)
              .where(F.col("ball_size") <= max_neighbors).select(*coords))
    dense = materialize(points.select(id_col, *coords).join(lonely.hint("merge"), [*coords], "left_anti")
                        .select(id_col, *coords, cell.alias("node")), "dense_points")

    spot = F.struct(*coords)
    cells = materialize(dense.groupBy("node").agg(F.array(F.min(spot), F.max(spot)).alias("ends")), "cells")
    links = (radius_pairs(cells.select("node", F.inline("ends")).distinct(), radius, coords, "node")
             .where("id_a <> id_b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    labels = connected(cells.select("node"), links)

    apart = materialize(_still_apart(labels, len(coords)), "cells_apart")
    spots = dense.select("node", spot.alias("spot")).distinct()
    for end in "ab":
        apart = apart.join(spots.select(F.col("node").alias(end), F.col("spot").alias(f"spot_{end}")), end)
    dist = euclidean([F.col(f"spot_a.{c}") for c in coords], [F.col(f"spot_b.{c}") for c in coords])
    touching = (apart.where(dist <= F.lit(float(radius)))
                .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
    areas = connected(labels.select(F.col("label").alias("node")).distinct(), touching)
    labels = labels.withColumnRenamed("label", "part").join(
        areas.withColumnRenamed("node", "part"), "part").select("node", "label")

    labelled = materialize(dense.join(labels, "node").drop("node"), "labelled_points")
    names = materialize(labelled.groupBy("label").agg(F.min(id_col).alias("area_id")), "areas")
    return labelled.join(names, "label").select(id_col, *coords, "area_id")


def area_summary(members: DataFrame) -> DataFrame:
    """One row per area: its dense points and the smallest and largest coordinates."""
    return members.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))
