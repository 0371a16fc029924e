import pytest
from pyspark.sql import functions as F

from pointstream.functions.geometry import floor_index
from pointstream.operators import grid
from tests.fixtures import SMALL_EXPECTED, small_points


def test_floor_division_quirk(spark):
    df = spark.createDataFrame([(1.0,), (-0.05,), (0.3,), (-0.1,), (0.0,)], "v double")
    got = [r[0] for r in df.select(floor_index(F.col("v"), 0.1)).collect()]
    assert got == [1.0 // 0.1, -0.05 // 0.1, 0.3 // 0.1, -0.1 // 0.1, 0.0 // 0.1]
    assert got[:2] == [9, -1]


def test_small_cells(spark):
    pts = small_points(spark)
    status = {r["id"]: (r["i"], r["j"], r["n3"], r["n7"], r["status"])
              for r in grid.point_status(pts, 1.0, 3).collect()}
    for pid, (_, i, j, _, n3, n7, st) in SMALL_EXPECTED.items():
        assert status[pid] == (i, j, n3, n7, st)
    cells = grid.cell_counts(pts, 1.0).collect()
    assert len(cells) == 11
    assert sum(r["size"] for r in cells) == 15


def test_small_totals_and_listing(spark):
    pts = small_points(spark)
    row = grid.approx_outliers(pts, 1.0, 3).first()
    assert (row["n_sure"], row["n_uncertain"]) == (7, 4)
    cells = grid.smallest_cells(pts, 1.0, 5).collect()
    assert [(r["i"], r["j"]) for r in cells] == [(1, 2), (1, 11), (2, 2), (2, 3), (4, 9)]
    assert [r["rank"] for r in cells] == [1, 2, 3, 4, 5]


def test_empty_points_give_zero_totals(spark):
    pts = spark.createDataFrame([], "id long, x double, y double")
    row = grid.approx_outliers(pts, 1.0, 3).first()
    assert (row["n_sure"], row["n_uncertain"]) == (0, 0)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_grid_ignores_layout(spark, parts):
    pts = small_points(spark).repartition(parts)
    row = grid.approx_outliers(pts, 1.0, 3).first()
    assert (row["n_sure"], row["n_uncertain"]) == (7, 4)


@pytest.mark.parametrize("search", [grid.approx_outlier_points, grid.point_status])
def test_points_of_a_crowded_cell_are_not_sorted(spark, scratch, search):
    small_points(spark).write.parquet(f"{scratch}/points")
    plan = search(spark.read.parquet(f"{scratch}/points"), 1.0, 3)._jdf.queryExecution().executedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in last_join
