"""Outliers on arrival and far uploads against a count of every ball."""

import datetime as dt
import math
import random

import pytest

from pointstream.operators.arrivals import far_from_known, outliers_on_arrival

DAY = dt.date(2026, 1, 1)


def crowd(rng, n, spread):
    return [(round(rng.gauss(0, spread), 2), round(rng.gauss(0, spread), 2)) for _ in range(n)]


@pytest.mark.parametrize("seed, spread, limit", [(1, 0.4, 3), (2, 1.5, 5), (3, 6, 1)])
def test_arrivals(spark, seed, spread, limit):
    rng = random.Random(seed)
    points = [(i, DAY + dt.timedelta(days=rng.choice([0, 1, 2, 9, 9, 9])), x, y)
              for i, (x, y) in enumerate(crowd(rng, 150, spread) + [(50.0, 50.0)] * 4 + [(1e300, 0.0)])]
    want = []
    for i, day, x, y in points:
        days = sorted(d for _, d, a, b in points if math.dist((x, y), (a, b)) <= 1)
        ball = sum(d <= day for d in days)
        if ball <= limit:
            want.append((i, day, x, y, ball, days[limit] if len(days) > limit else None))
    frame = spark.createDataFrame(points, "id long, load_day date, x double, y double")
    found = outliers_on_arrival(frame, 1.0, limit).select("id", "load_day", "x", "y", "ball_size", "cleared_on")
    assert sorted(map(tuple, found.collect())) == want
    assert seed == 3 or any(row[5] for row in want)


@pytest.mark.parametrize("known_rows", [0, 1, 200])
def test_far_uploads(spark, known_rows):
    rng = random.Random(known_rows)
    known = crowd(rng, known_rows, 1)
    asked = crowd(rng, 80, 3) + [(40.0, 40.0)] * 3
    want = [(i, x, y, near) for i, (x, y) in enumerate(asked)
            if (near := sum(math.dist((x, y), k) <= 1 for k in known)) <= 4]
    found = far_from_known(
        spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(asked)], "id long, x double, y double"),
        spark.createDataFrame(known, "x double, y double"), 1.0, 4)
    assert sorted(map(tuple, found.select("id", "x", "y", "n_near").collect())) == want
    assert any(row[3] == 0 for row in want)
