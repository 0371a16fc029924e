"""Shard placement: balance, stability, ties, missing keys."""

from collections import Counter

import pytest

from pointstream.llm.sharding import assign_shards, claim_slots


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(10)]
    before = claim_slots(names, 10007)
    sizes = Counter(before)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    after = claim_slots(names[:-1], 10007)
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.05 * 10007


@pytest.mark.parametrize("names, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (list("abcd"), 3)])
def test_bad_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        claim_slots(names, slots)


def test_rows_stay_whole(spark):
    rows = [(i, f"text {i}", "old") for i in range(500)] + [(None, None, None), (7, "text 7", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = assign_shards(docs, ["a", "b", "c"])
    assert placed.columns == ["doc_id", "text", "shard"]
    found = placed.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    shard_of = {}
    assert all(shard_of.setdefault(r.doc_id, r.shard) == r.shard for r in found)
    assert {r.shard for r in found} == {"a", "b", "c"}
    assert assign_shards(docs.limit(0), ["a"]).count() == 0
    named = docs.withColumnRenamed("text", "_slot")
    assert assign_shards(named, ["a"]).drop("shard").exceptAll(named.drop("shard")).count() == 0
