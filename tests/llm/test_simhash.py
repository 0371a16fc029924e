"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from pointstream.llm.components import connected_components
from pointstream.llm.simhash import (fingerprint, group_near_duplicates, keep_one_of_each_group,
                                     link_fingerprints)


def plain_fingerprint(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text)).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition():
    long = " ".join(random.Random(1).choices(["The", "É", "cat x", "İ"], k=40_000))
    for text in ("", " \n", "One", "one TWO", "A b\tC", "a b c d a b c d", "É é\x0b x y", long):
        assert fingerprint(text.encode()) == plain_fingerprint(text)
    assert fingerprint(None) == 0


def components(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and name[b] < name[a]:
                    name[a], changed = name[b], True
    return name


def test_every_link_is_found(spark):
    rng = random.Random(3)
    prints = {0, -1, 1, 1 << 62, -(1 << 63)}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(6):
            x = centre
            for _ in range(rng.randrange(5)):
                x ^= 1 << rng.randrange(64)
            prints.add(x - (1 << 64) if x >> 63 else x)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for most in (1, 2):
        found = {(r.a, r.b) for r in link_fingerprints(table, most).collect()}
        assert found == {(a, b) for a in prints for b in prints
                         if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += [(3, 3), (None, 4), (5, None), (1, 2), (2, 1), (2, 1), (300, 7)]
    random.Random(5).shuffle(links)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == ({i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 300, *range(200, 260)]}
                     | {1: 1, 2: 1})


def test_groups_of_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        for copy in range(4):
            rows.append((1000 - len(rows), " ".join(words), copy))
            words[rng.randrange(400)] = "changed"
    rows += [(2000, None, 0), (2001, "", 0), (2002, " \n ", 0), (None, "", 0), (None, "alone", 0),
             (2000, None, 0), (2003, "x " * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = group_near_duplicates(docs)
    got = found.collect()
    prints = {fingerprint((t or "").encode()) for _, t, _ in rows}
    root = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, t, _ in rows:
        if i is not None:
            r = root[fingerprint((t or "").encode())]
            first[r] = min(i, first.get(r, i))
    want = sorted((str(i), f"{(p := fingerprint((t or '').encode())):016x}", str(first.get(root[p])))
                  for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    kept = keep_one_of_each_group(docs, found)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert group_near_duplicates(docs.limit(0)).count() == 0
