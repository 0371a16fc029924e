"""Ranked search against a plain score of every document."""

import math
import random
import re

import numpy as np
import pytest

from pointstream.llm import ranking
from pointstream.llm.ranking import best_documents, read_lists

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, best=20):
    words = [(i, terms(t)) for i, t in docs]
    filled = [w for _, w in words if w]
    documents, length = len(filled), sum(map(len, filled))
    holders = {t: sum(t in w for w in map(set, filled)) for t in {t for _, q in items for t in terms(q)}}
    found = []
    for item, text in items:
        scores = []
        for doc, held in words:
            m = 75 + 25 * len(held) * documents // length if held else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * held.count(t) // (1000 * held.count(t) + 12 * m))
                        for t in terms(text) if t in held)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("depth, queries", [(1, 7), (256, 2000)])
def test_ranks(spark, monkeypatch, depth, queries):
    monkeypatch.setattr(ranking, "FIRST_DEPTH", depth)
    monkeypatch.setattr(ranking, "QUERIES_A_PASS", queries)
    rng = random.Random(depth)
    words = [rng.choice(["w", "Ä", "ö", "Q", "数"]) + str(int(rng.paretovariate(0.4)) % 500) for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 300])))) for i in range(-200, 200)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]      # ties
    docs += [(2000, None), (2001, ""), (2002, "?! "), (None, docs[5][1]), (2003, "w1 " * 30_000)]
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 4, 30])))) for i in range(30)]
    items += [(100, docs[5][1]), (101, None), (102, "nowhere"), (103, "w1 W1_w1-w2")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as query")
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string").selectExpr("*", "2 as rank")
    found = sorted(map(tuple, best_documents(frame.repartition(3), asked).collect()))
    assert found == sorted(plain_search(docs, items))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_documents(docs, asked).count() == 0
    assert best_documents(asked.withColumnRenamed("item_id", "doc_id"), asked.filter("false")).count() == 0


def test_lists_are_read_until_scores_are_exact(monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(3)
    for _ in range(200):
        lists = []
        total = np.zeros(50, int)
        for _ in range(rng.integers(1, 6)):
            docs = rng.permutation(50)[:rng.integers(1, 50)]
            gains = -np.sort(-rng.integers(1, 9, len(docs)))
            lists.append((docs, gains))
            total[docs] += gains
        left, scores = read_lists(lists, 50, 5, 0)
        assert (total[left] == scores).all()
        bar = max(1, np.sort(total)[-5])
        assert set(np.flatnonzero(total >= bar)) <= set(left)
