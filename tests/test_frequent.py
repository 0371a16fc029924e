import datetime as dt
import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pointstream.operators import frequent as fq
from pointstream.sources import items as item_src
from pointstream.sources.items import ITEM_BATCH_SCHEMA, items_by_day
from tests.fixtures import small_items


def u(t, seed=42):
    return int(hashlib.md5(f"{seed}:{t}".encode()).hexdigest()[:13], 16) / 2 ** 52


def brute_sticky_table(stream, phi, eps, drop="lt"):
    w = int(1 / eps)
    table = {}
    for t, item in enumerate(stream, start=1):
        table[item] = table.get(item, 0) + 1
        if t % w == 0:
            thr = (phi - eps) * t
            for key in list(table):
                if (table[key] < thr) if drop == "lt" else (table[key] <= thr):
                    del table[key]
    return table


def as_dict(df, k="item", v="cnt"):
    return {r[k]: r[v] for r in df.collect()}


def test_small_stream(spark):
    items = small_items(spark)
    counts = fq.item_counts(items)
    assert as_dict(counts) == {1: 7, 2: 3, 3: 3, 4: 1}
    assert sorted(as_dict(fq.frequent_items(counts, 0.5))) == [1, 2, 3]
    assert sorted(as_dict(fq.frequent_items(counts, 0.5, basis="length"))) == [1]
    first8 = small_items(spark, 8)
    assert as_dict(fq.sticky_table(first8, 0.5, 0.25, "lt")) == {1: 4, 2: 2}
    assert as_dict(fq.sticky_table(first8, 0.5, 0.25, "le")) == {1: 4}
    for drop in ("lt", "le"):
        assert as_dict(fq.sticky_table(items, 0.5, 0.25, drop)) == {1: 7, 2: 1}
    table = fq.sticky_table(items, 0.5, 0.25)
    est = fq.sticky_frequent_items(table, items, 0.25)
    flagged = fq.flag_by_support(est, 14, 0.5, 0.25).collect()
    assert [(r["item"], r["sign"]) for r in flagged] == [(1, "+")]


@pytest.mark.parametrize("drop", ["lt", "le"])
def test_sticky_table_against_sequential_scan(spark, drop):
    rng = random.Random(17 if drop == "lt" else 23)
    for trial in range(12):
        n = rng.choice([49, 50, 200, 251, 600])
        heavy = rng.randrange(5)
        stream = [heavy if rng.random() < 0.2 else rng.randrange(1, 30) for _ in range(n)]
        if trial % 3 == 0:   # a heavy item first seen late
            stream = stream[: n // 2] + [99] * (n - n // 2)
        df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(stream)], "seq long, item long")
        want = brute_sticky_table(stream, 0.07, 0.02, drop)
        assert as_dict(fq.sticky_table(df, 0.07, 0.02, drop)) == want
        # Tiny chunks put chunk borders everywhere.
        assert as_dict(fq.sticky_table(df, 0.07, 0.02, drop, chunk=2)) == want


def test_reservoir_and_sticky_sample(spark):
    rng = random.Random(4)
    stream = [rng.randrange(20) for _ in range(3000)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(stream)], "seq long, item long")
    sample = fq.reservoir_sample(df, 15, 42).collect()
    want = sorted(range(1, 3001), key=lambda t: (u(t), t))[:15]
    assert [r["seq"] for r in sample] == want
    assert all(abs(r["priority"] - u(r["seq"])) == 0 for r in sample)
    r_rate = fq.sticky_rate(0.07, 0.02, 0.1)
    first = {}
    for t, item in enumerate(stream, start=1):
        if item not in first and u(t) < r_rate / t:
            first[item] = t
    want = {item: sum(1 for t, v in enumerate(stream, start=1) if v == item and t >= f)
            for item, f in first.items()}
    got = fq.sticky_sample(df, 0.07, 0.02, 0.1, 42).collect()
    assert {r["item"]: r["cnt"] for r in got} == want
    assert {r["item"]: r["first_seq"] for r in got} == first


def test_short_stream_sampled_whole(spark):
    df = small_items(spark, 5)
    assert fq.reservoir_sample(df, 15, 42).count() == 5


def test_reservoir_rate_is_uniform(spark):
    n, m, seeds = 200, 10, 60
    df = spark.createDataFrame([(i + 1, 0) for i in range(n)], "seq long, item long")
    hits = [0] * (n + 1)
    for seed in range(seeds):
        for r in fq.reservoir_sample(df, m, seed).collect():
            hits[r["seq"]] += 1
    rate = sum(hits) / (n * seeds)
    assert math.isclose(rate, m / n)
    first_half = sum(hits[1: n // 2 + 1])
    assert abs(first_half - sum(hits) / 2) < 0.15 * sum(hits)


def test_reservoir_by_batch(spark):
    n, m = 300, 10
    # Batches of 25 positions; the stream length after each batch.
    items = spark.createDataFrame([(i + 1, (i * 7) % 13, i // 25) for i in range(n)],
                                  "seq long, item long, batch_id long")
    lengths = spark.createDataFrame([(b, 25 * (b + 1)) for b in range(n // 25)],
                                    "batch_id long, stream_length long")
    got = fq.reservoir_by_batch(items, lengths, m, 42).collect()
    assert sorted(r["slot"] for r in got) == list(range(m))
    by_seq = {r["seq"]: r["item"] for r in items.collect()}
    assert all(by_seq[r["seq"]] == r["item"] for r in got)
    short = fq.reservoir_by_batch(items.where("seq <= 4"), lengths, m, 42).collect()
    assert sorted(r["seq"] for r in short) == [1, 2, 3, 4]


def test_items_are_not_sorted_to_find_their_batch(spark):
    """Also when there are too many batches to broadcast."""
    items = spark.range(1, 100).select(F.col("id").alias("seq"), F.col("id").alias("item"), F.col("id").alias("batch_id"))
    lengths = spark.range(1, 100).select(F.col("id").alias("batch_id"), F.col("id").alias("stream_length"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fq.reservoir_by_batch(items, lengths, 10, 42)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_reservoir_by_batch_rate(spark):
    # With one position per batch the scheme is classic reservoir sampling:
    # every position is kept with probability m / n.
    n, m, seeds = 120, 6, 80
    items = spark.createDataFrame([(i + 1, 0, i) for i in range(n)],
                                  "seq long, item long, batch_id long")
    lengths = spark.createDataFrame([(i, i + 1) for i in range(n)],
                                    "batch_id long, stream_length long")
    hits = [0] * (n + 1)
    for seed in range(seeds):
        for r in fq.reservoir_by_batch(items, lengths, m, 1000 + 7 * seed).collect():
            hits[r["seq"]] += 1
    first, last = sum(hits[1: n // 2 + 1]), sum(hits[n // 2 + 1:])
    assert abs(first - last) < 0.25 * (first + last)


def test_sticky_table_of_each_day(spark):
    """Days against a scan of their items in order; batches arrive out of order."""
    rng = random.Random(6)
    start = dt.datetime(2026, 12, 2, 20, tzinfo=dt.timezone.utc)
    rows, streams = [], defaultdict(list)
    order = rng.sample(range(30), 30)
    for arrival, batch in enumerate(order):
        time = start + dt.timedelta(minutes=20 * batch)
        for pos in range(25):
            item = rng.choice([1, 1, 2, rng.randrange(40)])
            rows.append((batch, time, pos, str(item), start + dt.timedelta(days=1, seconds=arrival)))
            streams[time.date()].append(item)
    want = []
    for day, items in streams.items():
        table = Counter()
        for t, item in enumerate(items, 1):
            table[item] += 1
            if t % 50 == 0:
                table = Counter({i: c for i, c in table.items() if c >= (0.07 - 0.02) * t})
        want += [(day, i, c) for i, c in table.items()]
    items = items_by_day(spark.createDataFrame(rows, ITEM_BATCH_SCHEMA))
    found = fq.sticky_table(items, 0.07, 0.02, group=["day"])
    assert len(streams) == 2 and sorted(map(tuple, found.collect())) == sorted(want)


def test_tasks_that_count_by_bucket_stay_small(spark, monkeypatch):
    monkeypatch.setattr(fq, "ITEMS_A_TASK", 100)
    items = spark.range(1, 4001).select(F.col("id").alias("seq"), (F.col("id") % 500).alias("item"))
    counts = fq.bucket_counts(items, 0.02)
    sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 400


def test_tasks_that_count_by_hour_stay_small(spark, monkeypatch):
    monkeypatch.setattr(item_src, "LINES_A_TASK", 100)
    at = dt.datetime(2026, 12, 2, 12, 30)
    log = spark.createDataFrame([(1, at, n, str(n), at) for n in range(4000)], ITEM_BATCH_SCHEMA)
    counts = item_src.items_by_hour(log).groupBy("hour", "item").count().drop("count")
    sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 400


def test_only_items_that_can_stay_are_counted_by_bucket(spark, monkeypatch):
    counted, count = [], fq.bucket_counts
    monkeypatch.setattr(fq, "bucket_counts", lambda items, *rest: counted.append(items.count()) or count(items, *rest))
    items = spark.range(1, 4001).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 5 == 0, 0).otherwise(F.col("id")).alias("item"))
    assert [tuple(r) for r in fq.sticky_table(items, 0.07, 0.02).collect()] == [(0, 800)]
    assert counted == [800]
