import math
import random

import pytest

from pointstream.operators import kcenter
from tests.fixtures import small_points


def brute_fft(points, k):
    chosen = [min(points)]
    gaps = [None]
    while len(chosen) < k:
        best = None
        for p in points:
            d = min(math.sqrt((p[1] - c[1]) * (p[1] - c[1]) + (p[2] - c[2]) * (p[2] - c[2]))
                    for c in chosen)
            if d > 0 and (best is None or d > best[0] or (d == best[0] and p[0] < best[1][0])):
                best = (d, p)
        if best is None:
            break
        chosen.append(best[1])
        gaps.append(best[0])
    return [c[0] for c in chosen], gaps


def test_small_traversal(spark):
    t = kcenter.farthest_first(small_points(spark), 4)
    rows = t.centers.orderBy("rank").collect()
    assert [r["id"] for r in rows] == [0, 14, 5, 10]
    curve = kcenter.radius_curve(small_points(spark), 4).orderBy("k").collect()
    assert [round(r["radius"], 6) for r in curve] == [5.189065, 3.308187, 1.941649, 1.171367]


@pytest.mark.parametrize("literal_limit", [64, 0])
def test_grouped_traversal_both_paths(spark, literal_limit):
    rng = random.Random(11)
    pts = [(i, round(rng.uniform(0, 10), 2), round(rng.uniform(0, 10), 2)) for i in range(200)]
    pts += [(1000 + i, 5.0, 5.0) for i in range(3)]       # copies
    df = spark.createDataFrame(pts, "id long, x double, y double")
    grouped = kcenter.partition_points(df, 3)
    t = kcenter.farthest_first(grouped, 5, order=["id"], group=["grp"],
                               max_literal_groups=literal_limit)
    got = {}
    for r in t.centers.collect():
        got.setdefault(r["grp"], []).append((r["rank"], r["id"]))
    for g in range(3):
        members = [p for p in pts if p[0] % 3 == g]
        ids, _ = brute_fft(members, 5)
        assert [i for _, i in sorted(got[g])] == ids


def test_two_round_with_one_group_is_one_round(spark):
    pts = small_points(spark)
    one = [r["id"] for r in kcenter.kcenter_centers(pts, 4, 1).orderBy("rank").collect()]
    assert one == [0, 14, 5, 10]


def test_stops_at_distinct_points(spark):
    pts = spark.createDataFrame([(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 2.0, 2.0)],
                                "id long, x double, y double")
    t = kcenter.farthest_first(pts, 5)
    assert [r["id"] for r in t.centers.orderBy("rank").collect()] == [0, 2]
    assert t.radius.first()["radius"] == 0.0
    centers = kcenter.collect_centers(kcenter.kcenter_centers(pts, 5, 2))
    assert kcenter.kcenter_radius(pts, centers).first()["radius"] == 0.0


def test_groups_never_empty(spark):
    pts = spark.createDataFrame([(0, 1.0, 1.0), (5, 2.0, 2.0)], "id long, x double, y double")
    core = kcenter.kcenter_coreset(pts, 3, 10).collect()
    assert sorted(r["grp"] for r in core) == [0, 5]


def test_radius_bound(spark):
    rng = random.Random(2)
    pts = [(i, rng.uniform(0, 1), rng.uniform(0, 1)) for i in range(300)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    centers = kcenter.collect_centers(kcenter.kcenter_centers(df, 6, 4))
    nearest = kcenter.nearest_center(df, centers).collect()
    radius = max(r["dist"] for r in nearest)
    _, gaps = brute_fft(pts, 7)
    # gap of the 7th farthest-first center is within 2x of optimal for k=6.
    assert radius <= 4 * gaps[6] + 1e-12
    sizes = kcenter.kcenter_cluster_sizes(df, centers).collect()
    assert sum(r["n_points"] for r in sizes) == 300


def test_distances_are_written_between_centers(spark, monkeypatch):
    monkeypatch.setattr(kcenter, "TERMS_A_WRITE", 2)
    rng = random.Random(12)
    pts = [(i, round(rng.uniform(0, 10), 2), round(rng.uniform(0, 10), 2)) for i in range(150)]
    t = kcenter.farthest_first(spark.createDataFrame(pts, "id long, x double, y double"), 9)
    ids, gaps = brute_fft(pts, 10)
    assert [(r["id"], r["gap"]) for r in t.centers.orderBy("rank").collect()] == list(zip(ids[:9], gaps))
    assert t.radius.first()["radius"] == gaps[9]
