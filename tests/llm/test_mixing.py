"""Source mixing: targets against hand-worked shares, takings, positions."""

import pytest

from pointstream.llm.mixing import mix_documents, source_targets, standard_schedule, training_order

SCHEMA = "doc_id long, source string, text string, size string"


def test_excess_is_shared_by_weight(spark):
    # 100 words in all.  a is worth 62.5 and stops at 30; the other 70 go 2 : 1,
    # so b (46.7) stops at 30 too and c takes what is left.
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 10, 2.0), ("c", 80, 1.0), ("d", 0, 5.0)],
                                    "key string, source_size long, weight double")
    found = {r.key: r.target for r in source_targets(sources, 100).collect()}
    assert found == pytest.approx({"a": 30, "b": 30, "c": 40, "d": 0})
    small = {r.key: r.target for r in source_targets(sources.filter("key = 'a'"), 100).collect()}
    assert small == {"a": 30}


def test_mix_meets_targets_and_follows_the_schedule(spark):
    rows = [(i, "abc"[i % 3], " ".join(["w"] * (i % 17)), "x") for i in range(3000)]
    rows += [(9001, None, "one two three\x0bfour", None), (9002, None, None, None),
             (9003, "empty", "", None), (None, "a", "no id", None), (5, "c", rows[5][2], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_documents(docs, standard_schedule(docs))
    found = mix.collect()
    assert len(found) == len(rows)
    by_source = {}
    for r in found:
        assert r.taken == r.size * len(r.positions) and len(r.positions) <= 3
        assert all(0 <= p <= 1 for p in r.positions) and list(r.positions) == sorted(r.positions)
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in found)
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(total)
    for source, rs in by_source.items():
        assert rs[0].source_size == sum(r.size for r in rs)
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= 9, source
    assert {r.doc_id: r.size for r in by_source[None]} == {9001: 3, 9002: 0}
    heavy = [p for r in by_source["a"] for p in r.positions]
    assert sum(p < 0.5 for p in heavy) / len(heavy) == pytest.approx(0.45, abs=0.02)
    assert [r.positions for r in found] == [r.positions for r in mix_documents(
        docs.repartition(5), standard_schedule(docs)).collect()]

    ordered = training_order(docs, mix)
    assert ordered.columns == docs.columns
    uses = {r.doc_id: len(r.positions) for r in found}
    assert ordered.count() == sum(uses[r[0]] for r in rows if r[0] is not None)


def test_empty_table_and_unscheduled_source(spark):
    docs = spark.createDataFrame([(1, "a", "x y", None), (2, "b", "z", None)], SCHEMA)
    plan = standard_schedule(docs).filter("source = 'a'")
    # The target is 3 words; taking two once or twice misses it by as much.
    assert {r.doc_id: r.taken for r in mix_documents(docs, plan).collect()} == {1: 2, 2: 0}
    assert mix_documents(docs.limit(0), plan).count() == 0
