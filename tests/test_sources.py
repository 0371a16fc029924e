"""Source cleaning.  Text lines and ids below are made up for the test."""

from pointstream.sources import items, pickups


def test_pickups_dedupe_and_quarantine(spark):
    rows = [
        (1, 45.1, 12.1, "P00001"), (1, 45.1, 12.1, "P00001"),       # delivered twice
        (2, None, 12.0, "P00002"), (3, float("nan"), 12.0, None),
        (4, 45.2, float("inf"), "P00004"), (5, 0.0, 0.0, None), (6, 45.1, 12.1, "P00001"),
    ]
    df = spark.createDataFrame(
        [(i, None, None, b, la, lo) for i, la, lo, b in rows],
        "pickup_id long, picked_at timestamp, loaded_at timestamp, base_code string, "
        "lat double, lon double")
    pts = pickups.pickup_points(df)
    assert sorted(r["id"] for r in pts.collect()) == [1, 5, 6]
    rej = {r["pickup_id"]: r["reason"] for r in pickups.pickup_rejects(df).collect()}
    assert rej == {2: "missing", 3: "not_finite", 4: "not_finite"}


def item_log(spark, rows):
    return spark.createDataFrame(
        rows, "batch_id long, batch_time timestamp, pos int, line string, arrived_at timestamp")


def test_item_ingest_rules(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 12, 2, 12, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        (0, t0, 0, "5", t0), (0, t0, 1, " +07 ", t0), (0, t0, 2, "5.0", t0), (0, t0, 1, " +07 ", t0),
        (2, t0 + 2 * s, 0, "9", t0 + 2 * s),
        (1, t0 + s, 0, "8", t0 + 3 * s),              # arrives late, after batch 2
        (0, t0, 0, "5", t0 + 9 * s),                  # a replay of batch 0
        (3, t0 + 3 * s, 0, "99999999999999999999", t0 + 4 * s),
    ]
    log = item_log(spark, rows)
    got = [(r["seq"], r["item"], r["batch_id"], r["pos"])
           for r in items.ingest_items(log).orderBy("seq").collect()]
    assert got == [(1, 5, 0, 0), (2, 7, 0, 1), (3, 9, 2, 0), (4, 8, 1, 0)]
    rej = sorted((r["batch_id"], r["pos"]) for r in items.item_line_rejects(log).collect())
    assert rej == [(0, 2), (3, 0)]
    lengths = {r["batch_id"]: (r["n_items"], r["n_bad"], r["stream_length"])
               for r in items.stream_length_by_batch(log).collect()}
    assert lengths == {0: (2, 1, 2), 2: (1, 0, 3), 1: (1, 0, 4), 3: (0, 1, 4)}
    ing = items.ingest_items(log)
    assert items.stream_prefix(ing, 3).count() == 3
    assert items.stream_prefix(ing, 1, whole_batches=True).count() == 2


def test_lines_are_not_sorted_to_find_first_deliveries(spark):
    log = spark.createDataFrame([], items.ITEM_BATCH_SCHEMA)
    plan = items.first_deliveries(log.repartition(2))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
