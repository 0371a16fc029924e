"""Line deduplication against a comparison of all pairs of lines."""

import random

from pointstream.llm.lines import drop_repeated_lines


def within_one(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain(rows):
    seen, result = [], {}
    for doc, text in sorted((r for r in rows if r[0] is not None and r[1] is not None)):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            if not words or words not in seen and not (len(words) >= 5 and any(
                    within_one(words, s) for s in seen if len(s) >= 5)):
                kept.append(line)
            seen.append(words)
        result[doc] = "\n".join(kept)
    return result


def test_lines_match_brute_force(spark):
    rng = random.Random(6)
    base = [[rng.choice("abcdefgh") + str(rng.randrange(4)) for _ in range(rng.randrange(3, 12))]
            for _ in range(60)]
    rows = []
    for doc in range(120):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = rng.choice([[], ["new"], [f"n{rng.randrange(99)}"]])
            lines.append(rng.choice([" ", "  "]).join(words))
        rows.append((doc * 3 - 100, "\n".join(lines)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "one two three four five\n" * 3000),
             (904, "x " * 50_000), (None, rows[5][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, dropped_lines int")
    found = drop_repeated_lines(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows) and got[None].text == rows[5][1] and got[900].text is None
    want = plain(rows)
    assert {d: r.text for d, r in got.items() if d in want} == want
    assert got[903].dropped_lines == 2999
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_if_equal(spark):
    docs = spark.createDataFrame(
        [(1, "All rights reserved.\n\n}\n版权所有不得转载"), (2, "All  rights reserved.\n\nAll rights\n}"),
         (3, "版权所有不得转载\nAll rights reversed.")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (docs.first().text, 0), 2: ("\nAll rights", 2), 3: ("All rights reversed.", 1)}


def test_long_lines(spark):
    """Lines around the length from which variants are made another way, and two
    near copies of 200,000 words."""
    rng = random.Random(9)
    base = [f"w{rng.randrange(40)}" for _ in range(70)]
    rows = []
    for doc in range(60):
        words = base[:rng.choice([62, 63, 64, 65, 66, 67])]
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = rng.choice([[], ["new"], [f"n{rng.randrange(9)}"]])
        rows.append((doc, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == plain(rows)
    book = [f"w{rng.randrange(5000)}" for _ in range(200_000)]
    books = [(1, " ".join(book)), (2, " ".join(book[:90_000] + ["x"] + book[90_000:])),
             (3, " ".join(book[:7] + ["x"] + book[8:190_000] + ["x"] + book[190_001:]))]
    found = drop_repeated_lines(spark.createDataFrame(books, "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped_lines for r in found} == {1: 0, 2: 1, 3: 0}
