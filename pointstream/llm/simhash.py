"""Near-duplicate documents by SimHash, found through a covering code.

A fingerprint has 64 bits.  Two fingerprints that differ in one or two bits
have a common midpoint, one bit from each at most.  Bits 1 to 63 of the
midpoint lie within one bit (the covering radius) of exactly one word of the
perfect Hamming code of that length.  So each fingerprint is replicated to
every code word within the covering radius plus half the threshold, two bits,
and every linked pair meets at one of these anchors.

There are at most 32 anchors for a fingerprint, and at most 4,034 fingerprints
can lie around an anchor, whatever the data.  Equal fingerprints are joined
into one before, so a large group of copies is one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pointstream.llm.components import connected_components
from pointstream.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Bit i of a code word has the number i as its parity column, so the exclusive
# or of the numbers of all set bits is the syndrome, 0 for a code word.  Bit 0
# has no influence and is cleared in anchors.
_PARITY = [sum(1 << i for i in range(64) if i >> b & 1) for b in range(6)]
_SYNDROME = " + ".join(
    f"(bit_count(print & {m - (1 << 64) if m >> 63 else m}L) % 2) * {1 << b}"
    for b, m in enumerate(_PARITY))
_ANCHORS = """
    transform(
      if(syndrome = 0, array(0L),
         transform(filter(sequence(0, 63), i -> i < (i ^ syndrome)),
                   i -> shiftleft(1L, i) | shiftleft(1L, i ^ syndrome))),
      flips -> (print ^ flips) & -2L)"""


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, 0 for one without words.

    A to Z are lower-cased, words are cut at ASCII white space, and each run of
    ``shingle_words`` words (or all, if there are fewer) counts once for each
    time it occurs.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    cuts = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)),
                         np.dtype(">u8"), n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``, with the fingerprint as a signed 64-bit integer."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts),
                                 np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, print long")


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: every pair of different values of ``print`` with at most
    ``max_distance`` (1 or 2) differing bits.  ``print`` must not repeat."""
    if max_distance not in (1, 2):
        raise ValueError("the anchors cover distances of 1 and 2 bits")
    near = (prints.select("print", F.expr(_SYNDROME).cast("int").alias("syndrome"))
            .select("print", F.explode(F.expr(_ANCHORS)).alias("anchor")))
    a, b = near.withColumnRenamed("print", "a"), near.withColumnRenamed("print", "b")
    # There are up to 32 times as many anchors as fingerprints.  Spark judges them by
    # the size of the fingerprints and would broadcast them.
    return (a.join(b.hint("merge"), "anchor")
            .filter((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b").distinct())


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that can be reached
    over links, the document itself included.  Null, empty and blank texts have
    the fingerprint 0 and are linked like others.  Repeated rows stay.  Rows
    without an id belong to a group but don't name it.
    """
    prints = materialize(add_fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(link_fingerprints(distinct, max_distance), "a", "b")
    rooted = (distinct.join(groups, distinct["print"] == groups["node"], "left")
              .select("print", "first", F.coalesce("component", "print").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = materialize(rooted.join(named, "root").select("print", "component_id"), "members")
    return prints.join(members, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that name their group, one row for each.  Documents
    without an id can't name one and are left out."""
    names = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(names, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
