"""Shared passages: windows by definition, planted repeats, odd rows."""

import random

import numpy as np

from pointstream.llm import passages
from pointstream.llm.passages import compact_windows, matching_parts, shared_passages, tokens_of


def test_windows_by_definition():
    rng = np.random.default_rng(2)
    for n in (10, 46, 47, 300):
        tokens = rng.integers(0, 1 << 63, n).astype(np.uint64)
        hashes = (tokens * passages._MULTIPLIERS[passages.TOKEN_WORDS]).tolist()
        want = set()
        for c in range(n):
            left = max((i for i in range(c) if hashes[i] < hashes[c]), default=-1) + 1
            right = min((i for i in range(c, n) if hashes[i] < hashes[c]), default=n) - 1
            if right - left + 1 >= 46:
                want.add((c, left, right))
        found = compact_windows(tokens, 0)
        assert set(zip(*(part.tolist() for part in found), strict=True)) == want
        end = np.zeros(1, np.uint64)
        apart = np.concatenate([tokens, end, tokens[:50], end, end, tokens])
        again = zip(*(part.tolist() for part in compact_windows(apart, 0)), strict=True)
        assert {w for w in again if w[0] < n} == want


def test_repeats_are_found_and_others_left(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    shared = [prose(rng.randrange(55, 120)) for _ in range(12)]
    rows, holders = [], {}
    for doc in range(400):
        words = prose(rng.choice([3, 60, 200, 900]))
        if doc % 3 == 0:
            k = doc // 3 % 12
            at = rng.randrange(len(words))
            words[at:at] = shared[k]
            holders.setdefault(k, []).append(doc)
        rows.append((doc, " ".join(words), 0))
    near = prose(300)
    rows.append((1000, " ".join(near), 0))
    near[150] = "another"
    rows += [(1001, " ".join(near), 0), (1002, None, 0), (1003, "", 0), (None, rows[0][1], 0),
             (1000, rows[-1][1], 0), (1004, "a b " * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = shared_passages(docs).collect()
    got = {(r.doc_id, r.other_id) for r in found}
    # Each holder is linked to the first one; links to further ones may come on top.
    assert got >= {(d, ds[0]) for ds in holders.values() for d in ds[1:]} | {(1001, 1000)}
    assert got <= {(d, e) for ds in holders.values() for d in ds for e in ds if e < d} | {(1001, 1000)}
    texts = {r[0]: r[1].split() for r in rows if r[0] is not None and r[1]}
    for r in found:
        if r.doc_id < 1000:
            part = texts[r.doc_id][r.start_word:r.end_word + 1]
            assert " ".join(shared[r.doc_id // 3 % 12][5:50]) in " ".join(part)
    assert shared_passages(docs.limit(0)).count() == 0


def test_earlier_pieces_do_not_hide_a_passage(spark):
    """Earlier documents hold all of each passage, but only in pieces."""
    rng = random.Random(3)

    def prose(n):
        return [f"w{rng.randrange(50_000)}" for _ in range(n)]

    rows = []
    for k in range(120):
        passage, piece = prose(60), (20, 30, 45)[k % 3]
        rows += [(1000 * (at + 1) + k, " ".join(prose(70) + passage[at:at + piece] + prose(70)))
                 for at in range(0, 60, 15)]
        edited = list(passage)
        if k % 4 == 0:
            edited[30] = "another"
        rows += [(100_000 + k, " ".join(prose(40) + passage + prose(90))),
                 (200_000 + k, " ".join(prose(90) + edited + prose(10)))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(200_000 + k, 100_000 + k) for k in range(120)}
    for r in found:
        assert 90 <= r.start_word <= r.end_word - 49 <= 100
        assert (r.other_start_word, r.other_end_word) == (r.start_word - 50, r.end_word - 50)


def test_parts_whose_ends_occur_elsewhere():
    """The last token of a copy also stands before it, and the first one behind."""
    copy = np.arange(100, 200)
    other = np.concatenate([np.arange(3), [199], np.arange(10, 90), copy, np.arange(300, 380), [100]])
    mine = np.concatenate([np.arange(400, 484), copy, np.arange(500, 540)])
    assert list(matching_parts(mine, other)) == [(84, 183, 84, 183, 1.0)]


def test_tokens_are_runs_of_five_words():
    assert len(tokens_of("a b c d")) == len(tokens_of(None)) == 0
    a, b = tokens_of("A b, c d e f"), tokens_of("x a B c d e")
    assert a[0] == b[1] and len(a) == 2
