"""Busy areas against chains followed point by point."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pointstream.operators import areas as areas_module
from pointstream.operators.areas import area_members, area_summary, connected


def areas_by_search(points, limit):
    dense = {i for i, p in enumerate(points) if sum(math.dist(p, q) <= 1 for q in points) > limit}
    areas = []
    while dense:
        area, ahead = set(), [min(dense)]
        while ahead:
            at = ahead.pop()
            if at in dense:
                dense.remove(at)
                area.add(at)
                ahead += [i for i in dense if math.dist(points[at], points[i]) <= 1]
        xs, ys = zip(*(points[i] for i in area))
        areas.append((min(area), len(area), min(xs), max(xs), min(ys), max(ys)))
    return sorted(areas)


@pytest.mark.parametrize("seed, limit", [(1, 2), (2, 4)])
def test_areas(spark, seed, limit):
    """Crowds, a long chain with steps of exactly the radius, copies and strays."""
    rng = random.Random(seed)
    points = [(round(rng.gauss(c, 1.5), 1), round(rng.gauss(-c, 1.5), 1)) for c in (0, 6, 12) for _ in range(50)]
    points += [(100.0 + n, 7.0) for n in range(20) for _ in range(2)] + [(50.0, 50.0)] * 6 + [(1e300, 0.0)]
    rng.shuffle(points)
    want = areas_by_search(points, limit)
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, x double, y double")
    assert sorted(map(tuple, area_summary(area_members(frame, 1.0, limit)).collect())) == want
    assert len(want) > 2


def test_no_dense_points(spark):
    frame = spark.createDataFrame([(1, 0.0, 0.0)], "id long, x double, y double")
    assert area_summary(area_members(frame, 1.0, 1)).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """The smallest node stands at one end, and all others fall towards the other end."""
    writes, write = [], areas_module.materialize
    monkeypatch.setattr(areas_module, "materialize", lambda df, name: writes.append(name) or write(df, name))
    chain = [0, *range(40, 0, -1)]
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    found = connected(spark.range(42).select(F.col("id").alias("node")), links).collect()
    assert len(found) == 42
    assert len({r["label"] for r in found if r["node"] <= 40}) == 1
    assert len({r["label"] for r in found}) == 2
    assert len(writes) < 50


def test_crowds_are_not_paired(spark, monkeypatch):
    """Of a cell with many points, only two look for pairs."""
    paired, pairs = [], areas_module.radius_pairs
    monkeypatch.setattr(areas_module, "radius_pairs",
                        lambda points, *rest: paired.append(points.count()) or pairs(points, *rest))
    crowd = spark.range(300).select("id", (F.col("id") / 1000).alias("x"), (F.col("id") % 7 / 10).alias("y"))
    assert [tuple(r) for r in area_summary(area_members(crowd, 1.0, 10)).collect()] == [(0, 300, 0.0, 0.299, 0.0, 0.6)]
    assert paired == [2]
