import random

from pyspark.sql import functions as F

from pointstream.functions import positions
from pointstream.functions.positions import exclusive_prefix_sum, number_rows


def test_number_rows_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for key in range(6):
        n = 400 if key == 2 else rng.randint(0, 30)   # one heavy key
        for p in rng.sample(range(5000), n):
            rows.append((f"k{key}", p))
    df = spark.createDataFrame(rows, "k string, p long")
    got = {(r["k"], r["p"]): r["rn"]
           for r in number_rows(df, ["k", "p"], "rn", start=1, block_size=16).collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == want


def test_prefix_sum(spark):
    rows = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["s"] for r in exclusive_prefix_sum(df, ["k"], "v", "s", parts=5).collect()}
    acc = 0
    for k, v in rows:
        assert got[k] == acc
        acc += v


def test_tasks_that_number_rows_stay_small(spark, monkeypatch):
    monkeypatch.setattr(positions, "ROWS_A_TASK", 100)
    numbered = number_rows(spark.range(4000), ["id"], "rn", block_size=10)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 400
