"""Fingerprints against exact shingle sets and a plain edit of each text."""

import hashlib
import random

from pyspark.sql import functions as F

from pointstream.llm.sketches import add_sketch, compare_with_edits, containment, merge


def edited(rows):
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        k = len(text) // 4
        yield i, text, text[:len(text) - k] + following[:k], following


def jaccard(a, b):
    a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.lower().split()) else set()
            for t in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_and_likeness(spark):
    rng = random.Random(1)
    words = [f"wörd{i}" for i in range(3000)]
    rows = [(i * 7 - 300, " ".join(rng.choices(words, k=rng.choice([1, 4, 40, 800])))) for i in range(300)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, rows[3][1]), (5004, "x y " * 40_000),
             (5005, "𝄞é" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("sketch", F.lit("x"))
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(found) == len(rows)
    off = []
    for i, text, other, following in edited(rows):
        r = found[i]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(other.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if len(set(text.split())) > 300:  # estimates need enough different shingles
            off += [abs(r.near_edited - jaccard(text, other)), abs(r.near_next - jaccard(text, following))]
    assert max(off) < 0.25 and sum(off) / len(off) < 0.04
    assert found[5003].fingerprint == found[rows[3][0]].fingerprint != ""
    assert found[5000].fingerprint == found[5001].fingerprint == found[5002].fingerprint == ""


def test_repeated_rows_missing_ids_and_small_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h")] * 3 + [(None, "x"), (None, None)],
                                 "doc_id long, text string")
    found = compare_with_edits(docs).collect()
    assert sorted(r.n_chars for r in found) == [0, 1, 15, 15, 15]
    one = compare_with_edits(docs.filter("text = 'x'")).collect()
    assert [(r.near_edited, r.near_next) for r in one] == [(1, 1)]
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_sketches_merge_and_measure_containment(spark):
    rng = random.Random(2)
    long = [str(rng.randrange(10**6)) for _ in range(6000)]
    rows = [(" ".join(long), " ".join(long[1000:1900])), ("a b c d e f", "g h i"), ("", "a b c d e f")]
    df = spark.createDataFrame(rows, "a string, b string").withColumn(
        "both", F.concat_ws(" ", "a", F.lit("| | | |"), "b"))
    for c in ("a", "b"):
        df = add_sketch(df, c, f"s{c}")
    got = df.select(containment(F.col("sb"), F.col("sa")).alias("part"),
                    containment(F.col("sb"), merge(F.col("sa"), F.col("sb"))).alias("whole"),
                    merge(F.col("sa"), F.col("sa")).alias("same"), "sa").collect()
    assert got[0].part == 1 and got[0].whole == 1 and got[1].part == 0
    assert all(r.same == r.sa for r in got)
