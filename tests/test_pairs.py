import math
import random

from pointstream.operators import grid, pairs
from tests.fixtures import SMALL_EXPECTED, small_points


def brute_balls(points, radius):
    out = {}
    for pid, x, y in points:
        out[pid] = sum(1 for _, a, b in points if math.sqrt((x - a) * (x - a) + (y - b) * (y - b))
                       <= radius)
    return out


def test_small_set(spark):
    pts = small_points(spark)
    balls = {r["id"]: r["ball_size"] for r in pairs.ball_sizes(pts, 1.0).collect()}
    assert balls == {k: v[0] for k, v in SMALL_EXPECTED.items()}
    assert pairs.radius_pairs(pts, 1.0).count() == 20
    out = pairs.exact_outliers(pts, 1.0, 3)
    assert out.count() == 9
    top = pairs.top_outliers(pts, 1.0, 3, 5).collect()
    assert [r["id"] for r in top] == [1, 12, 4, 5, 10]


def test_copies_count(spark):
    m = 4
    many = [(i, 1.0, 1.0) for i in range(m + 1)] + [(100 + i, 9.0, 9.0) for i in range(m)]
    pts = spark.createDataFrame(many, "id long, x double, y double")
    got = {r["id"] for r in pairs.exact_outliers(pts, 0.5, m).collect()}
    assert got == {100 + i for i in range(m)}
    assert pairs.exact_outliers(pts, 0.5, 0).count() == 0


def test_boundary_distance_is_inclusive(spark):
    pts = spark.createDataFrame([(0, 0.0, 0.0), (1, 3.0, 4.0)], "id long, x double, y double")
    assert {r["ball_size"] for r in pairs.ball_sizes(pts, 5.0).collect()} == {2}
    assert [(r["id_a"], r["id_b"], r["dist"]) for r in pairs.radius_pairs(pts, 5.0).collect()] \
        == [(0, 1, 5.0)]


def test_far_points_among_ordinary_ones(spark):
    far = [(1e20, 0.5), (1e20, 0.6), (-1e300, 0.5), (1.7e308, -1.7e308), (0.5, 1e20), (0.5, -1e20),
           (9e18, 0.5), (9e18, 0.5)]
    near = [(k / 10, k % 3 / 10) for k in range(20)]
    pts = [(i, x, y) for i, (x, y) in enumerate(far + near)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    want = brute_balls(pts, 0.25)
    assert {r["id"]: r["ball_size"] for r in pairs.ball_sizes(df, 0.25).collect()} == want
    assert {(r["id_a"], r["id_b"]) for r in pairs.radius_pairs(df, 0.25).collect()} == {
        (a, b) for a, ax, ay in pts for b, bx, by in pts
        if a < b and math.hypot(ax - bx, ay - by) <= 0.25}
    for coords in (["x", "y"], ["x", "y", "z"]):
        found = pairs.exact_outliers(df.selectExpr("*", "0D AS z"), 0.25, 2, coords)
        assert {r["id"] for r in found.collect()} == {k for k, v in want.items() if v <= 2}
    status = {r["id"]: r["status"] for r in grid.point_status(df, 0.25, 2).collect()}
    assert all(status[k] == "sure" for k in range(len(far)))


def test_random_against_all_pairs(spark):
    rng = random.Random(3)
    pts = []
    for i in range(600):
        if i % 5 == 0 and pts:
            _, x, y = pts[rng.randrange(len(pts))]          # an exact copy
        elif i % 3 == 0:
            x, y = rng.gauss(0.5, 0.02), rng.gauss(-0.3, 0.02)   # a dense spot
        else:
            x, y = rng.uniform(-1, 1), rng.uniform(-1, 1)
        pts.append((i, round(x, 3), round(y, 3)))
    df = spark.createDataFrame(pts, "id long, x double, y double").repartition(5)
    for radius, m in ((0.05, 3), (0.2, 10)):
        want = brute_balls(pts, radius)
        got = {r["id"]: r["ball_size"] for r in pairs.ball_sizes(df, radius).collect()}
        assert got == want
        outs = {r["id"]: r["ball_size"] for r in pairs.exact_outliers(df, radius, m).collect()}
        assert outs == {k: v for k, v in want.items() if v <= m}
        n_pairs = pairs.radius_pairs(df, radius).count()
        assert n_pairs * 2 == sum(want.values()) - len(pts)
        st = {r["id"]: (r["n3"], r["n7"]) for r in grid.point_status(df, radius, m).collect()}
        for pid, b in want.items():
            assert st[pid][0] <= b <= st[pid][1]
