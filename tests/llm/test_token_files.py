"""Separator scan against a plain split of each file."""

import numpy as np

from pointstream.llm.token_files import count_tokens


def test_counts_match_a_plain_split(spark, scratch):
    rng = np.random.default_rng(3)
    files = [rng.integers(0, 6, n) for n in (0, 1, 7, 500, 4096, 5000)]
    files += [np.full(20, 5), np.zeros(3000), np.append(np.zeros(2500), 5)]
    want = set()
    for k, tokens in enumerate(files):
        name = f"{scratch}/part {k}.bin"
        tokens.astype("<u2").tofile(name)
        start = number = 0
        for end in np.flatnonzero(tokens == 5).tolist():
            want.add((k, number, start, end - start, True))
            start, number = end + 1, number + 1
        if start < len(tokens):
            want.add((k, number, start, len(tokens) - start, False))
    with open(f"{scratch}/part 1.bin", "ab") as half:
        half.write(b"x")
    for block in (1, 64, 1 << 20):
        found = count_tokens(spark, scratch, 5, block_tokens=block).collect()
        got = {(int(r.path.replace("%20", " ").split("part ")[1][0]), *r[1:]) for r in found}
        assert len(found) == len(got) and got == want
