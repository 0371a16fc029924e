"""Centers kept over a stream of pickups, held against all pickups so far."""

import datetime as dt
import math
import os
import random

import pytest

from pointstream.operators.kcenter import farthest_first
from pointstream.sources.pickups import PICKUP_SCHEMA
from pointstream.streaming.centers import run_centers

NOON = dt.datetime(2026, 1, 1, 12)


def write_pickups(spark, folder, first_id, places):
    rows = [(first_id + n, NOON, NOON, None, x, y) for n, (x, y) in enumerate(places)]
    spark.createDataFrame(rows, PICKUP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_every_stop_covers_all_pickups_so_far(spark, scratch, seed):
    """Places spread out more and more, so that centers have to be merged."""
    rng = random.Random(seed)
    k, seen = 4, []
    for part in range(5):
        spread = 10.0 ** (part - 1)
        places = [(rng.gauss(0, spread), rng.gauss(0, spread)) for _ in range(20)] + seen[:3]
        write_pickups(spark, f"{scratch}/in", 1000 * part, [*places, (None, 1.0), (math.nan, 2.0)])
        seen += places
        held = run_centers(spark, f"{scratch}/in", f"{scratch}/out", k, 1).collect()
        assert 1 <= len(held) <= k and {(c.x, c.y) for c in held} <= set(seen)
        reach = held[0].reach
        assert max(min(math.dist(p, (c.x, c.y)) for c in held) for p in seen) <= reach
        points = spark.createDataFrame([(i, *p) for i, p in enumerate(seen)], "id long, x double, y double")
        assert reach <= 8 * farthest_first(points, k).radius.first().radius
    again = run_centers(spark, f"{scratch}/in", f"{scratch}/out", k).collect()
    assert sorted(again) == sorted(held)
    assert spark.read.parquet(f"{scratch}/out/rejects/epoch-*[0-9]").count() == 10
    assert len([name for name in os.listdir(f"{scratch}/out/centers") if name.startswith("epoch")]) == 5


def test_few_places_and_none(spark, scratch):
    write_pickups(spark, f"{scratch}/none", 0, [(None, None)])
    assert run_centers(spark, f"{scratch}/none", f"{scratch}/out", 3).count() == 0
    write_pickups(spark, f"{scratch}/few", 0, [(1.0, 1.0), (2.0, 1.0), (1.0, 1.0), (5.0, 5.0)] * 3)
    held = run_centers(spark, f"{scratch}/few", f"{scratch}/out-few", 3).collect()
    assert sorted((c.x, c.y, c.reach) for c in held) == [(1.0, 1.0, 0.0), (2.0, 1.0, 0.0), (5.0, 5.0, 0.0)]
