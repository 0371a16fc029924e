"""Distances and grid cells as Column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_side(radius: float) -> float:
    """Side of the grid cell for outlier radius D: D / 2^1.5.

    With this side the 3x3 block around a cell lies inside the ball of radius
    D of each of its points, and the 7x7 block covers every such ball.
    """
    return radius / math.pow(2.0, 1.5)


def whole_index(quotient: Column, v: Column) -> Column:
    """The floor of ``quotient``, which is ``v`` over a cell's side, as a long.

    From 2^62 sides on, neighbouring doubles lie a thousand cells apart, so
    only points with equal coordinates can be close.  Such a coordinate gets an
    index from its hash, at least eight away from any other index.
    """
    far = F.lit((1 << 62) + 8) + F.pmod(F.xxhash64(v), F.lit((1 << 59) - 4)) * 8
    return (F.when(F.abs(quotient) < float(1 << 62), F.floor(quotient))
            .when(v < 0, -far).otherwise(far))


def floor_index(v: Column, side: float) -> Column:
    """Floor division of a double by ``side`` exactly as IEEE doubles give it.

    This is the floor of the exact quotient of the two doubles, which is not
    ``floor(v / side)``: for v = 1.0 and side = 0.1 the index is 9.  With r
    the exact remainder (sign of v), the index is round((v - r) / side), less
    one when r < 0.
    """
    s = F.lit(float(side))
    r = v % s
    q = F.round((v - r) / s)
    return whole_index(q - F.when(r < 0, F.lit(1.0)).otherwise(F.lit(0.0)), v)


def euclidean(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """sqrt of the sum of squared differences, summed in coordinate order."""
    total = None
    for ca, cb in zip(a, b, strict=True):
        d = ca - cb
        sq = d * d
        total = sq if total is None else total + sq
    return F.sqrt(total)


def point_distance(df, a: Sequence[str], b: Sequence[str], name: str = "dist"):
    """Add the Euclidean distance between two lists of coordinate columns."""
    return df.withColumn(name, euclidean([F.col(c) for c in a], [F.col(c) for c in b]))
