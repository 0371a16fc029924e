"""Benchmark leaks: brute-force subsequences, planted copies, odd rows."""

import random
from functools import lru_cache

import numpy as np

from pointstream.llm.decontaminate import common_subsequence, drop_leaks, find_leaks


def test_common_subsequence_by_definition():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))

        @lru_cache(None)
        def longest(i, j, a=tuple(a), b=tuple(b)):
            if i == len(a) or j == len(b):
                return 0
            if a[i] == b[j]:
                return 1 + longest(i + 1, j + 1)
            return max(longest(i + 1, j), longest(i, j + 1))

        assert common_subsequence(np.array(a, int), np.array(b, int)) == longest(0, 0)


def test_planted_items_are_found_and_others_left(spark):
    rng = random.Random(7)
    common = [f"c{i}" for i in range(40)]

    def prose(n):
        return [rng.choice(common) if rng.random() < 0.4 else f"r{rng.randrange(20_000)}"
                for _ in range(n)]

    items = [(i, prose(rng.randrange(12, 70))) for i in range(60)]
    rows, want = [], set()
    for d in range(600):
        words = prose(rng.choice([5, 60, 300, 3000]))
        if d % 5 == 0:
            item, text = items[d // 5 % 60]
            text = list(text)
            if d % 10 == 0:  # a paraphrase: every ninth word is another one
                text[4::9] = prose(len(text[4::9]))
            at = rng.randrange(len(words))
            words[at:at] = text
            want.add((d, item))
        rows.append((d, " ".join(words), "x"))
    rows += [(900, None, "x"), (901, "", None), (902, "c1 " * 70_000 + " ".join(items[3][1]), "x"),
             (None, " ".join(items[4][1]), "x"), (0, rows[0][1], "x")]
    want |= {(902, 3), (None, 4)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(i, " ".join(w), 1) for i, w in items] + [(70, None, 1), (71, "", 1), (72, "c1 c2", 1),
                                                    (None, None, 1), (3, " ".join(items[3][1]), 2)],
        "item_id long, text string, doc_id int")
    leaks = find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == want
    kept = drop_leaks(docs, leaks)
    assert kept.columns == docs.columns
    bad = {None} | {d for d, _ in want}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in rows if r[0] not in bad)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_long_items_are_found(spark):
    rng = random.Random(3)

    def prose(n):
        return [f"r{rng.randrange(5000)}" for _ in range(n)]

    items = [(i, prose(rng.choice([150, 300, 1000]))) for i in range(40)]
    rows = [(i, " ".join(prose(200) + words + prose(200))) for i, words in items]
    rows += [(i, " ".join(prose(500))) for i in range(100, 400)]
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items],
                                             "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.share) for r in leaks.collect()} == {(i, i, 1.0) for i, _ in items}


def test_rare_words_of_a_large_corpus_have_vectors(spark):
    items = [(i, " ".join(f"item{i}word{j}" for j in range(12))) for i in range(30)]
    docs = spark.createDataFrame(items, "doc_id long, text string").union(
        spark.range(100, 40_000).selectExpr("id", "'the same few words'"))
    leaks = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(i, i) for i, _ in items}


def test_short_items_are_found_by_exact_copies(spark):
    docs = spark.createDataFrame(
        [(1, "x one two three four five"), (2, "one two three, FOUR five six"), (3, "one two four three five"),
         (4, "one two three four"), (5, "one one two three four five six seven"), (6, None)],
        "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two. Three four five"), (2, "one two three four"),
                                   (3, "two three four five six seven")], "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.word) for r in found) == [(1, 1, 1), (2, 1, 0), (5, 1, 1), (5, 3, 2)]
