"""Exchanged coordinates against a count of every ball."""

import math
import random

import pytest

from pointstream.operators.exchanged import exchanged_points


@pytest.mark.parametrize("seed, factor", [(1, 10), (2, 3), (3, 1)])
def test_exchanged_points(spark, seed, factor):
    rng = random.Random(seed)
    busy = [(round(rng.gauss(8, 1), 1), round(rng.gauss(-3, 1), 1)) for _ in range(200)]
    points = (busy + [(y, x) for x, y in rng.sample(busy, 12)] + [(-3.0, 8.0)] * 3
              + [(5.0, 5.0)] * 2 + [(1e300, -3.0), (0.0, -0.0), (-40.0, 2.0)])

    def near(place):
        return sum(math.dist(place, p) <= 1 for p in points)

    want = [(i, x, y, near((x, y)), near((y, x))) for i, (x, y) in enumerate(points)
            if near((y, x)) > factor * near((x, y))]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, x double, y double")
    found = exchanged_points(frame, 1.0, factor).select("id", "x", "y", "ball_size", "n_swapped")
    assert sorted(map(tuple, found.collect())) == want
    assert want
    assert exchanged_points(frame.limit(0), 1.0).count() == 0
