"""Stream forms equal table forms, whatever the micro-batch split, also after
a stop and restart.  The item log below is made up for the test."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from pointstream import catalog
from pointstream.sources import items as item_src


def make_log(seed=1, batches=40):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 12, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for b in range(batches):
        arrive = t0 + dt.timedelta(seconds=b + (30 if b % 13 == 5 else 0))   # some arrive late
        for pos in range(rng.randint(0, 60)):
            v = 7 if rng.random() < 0.2 else rng.randrange(1, 40)
            line = str(v) if rng.random() > 0.03 else rng.choice(["", "x1", "1.0", " 0012 "])
            rows.append((b, t0 + dt.timedelta(seconds=b), pos, line, arrive))
        if b % 11 == 3:   # a replay, delivered again later
            rows += [(b, t0 + dt.timedelta(seconds=b), p, line, arrive + dt.timedelta(minutes=5))
                     for (bb, _, p, line, _a) in list(rows) if bb == b]
    pdf = pd.DataFrame(rows, columns=["batch_id", "batch_time", "pos", "line", "arrived_at"])
    return pdf.astype({"batch_id": "int64", "pos": "int32"})


def write_split(pdf, folder, n_files):
    os.makedirs(folder)
    pdf = pdf.sort_values(["arrived_at", "batch_id", "pos"], kind="mergesort")
    cuts = sorted(pdf["arrived_at"].unique())
    edges = [cuts[int(len(cuts) * k / n_files)] for k in range(1, n_files)]
    start = None
    for k in range(n_files):
        lo = start
        hi = edges[k] if k < len(edges) else None
        part = pdf
        if lo is not None:
            part = part[part["arrived_at"] >= lo]
        if hi is not None:
            part = part[part["arrived_at"] < hi]
        path = f"{folder}/item_batches-{k:04d}.parquet"
        part.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        start = hi


def static_items(spark, pdf):
    log = spark.createDataFrame(pdf, item_src.ITEM_BATCH_SCHEMA)
    return item_src.ingest_items(log)


def test_lines_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(item_src, "LINES_A_TASK", 50)
    log = spark.createDataFrame(make_log(), item_src.ITEM_BATCH_SCHEMA)
    assert item_src.first_deliveries(log).rdd.getNumPartitions() == log.count() // 50 > 8


def test_stream_that_can_stop_early_takes_small_files_together(spark, scratch):
    write_split(make_log(), f"{scratch}/log", 9)
    catalog.sticky_stream_job(spark, f"{scratch}/log", n=1000, out_dir=f"{scratch}/out")
    assert [d for d in os.listdir(f"{scratch}/out/ingest/items") if d.startswith("epoch")] == ["epoch-000000000000"]
