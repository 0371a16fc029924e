"""Assign documents to shards through a permutation-filled lookup table.

Every shard has its own permutation of the slots of a prime-sized table, and
the shards take turns claiming the first slot of their permutation that is
still free.  The finished table gives each shard the same number of slots
(within one), and dropping or adding a shard moves few slots besides those of
that shard.  A document is placed by one lookup of its key's hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, over 250 slots for each of the standard shards.
SLOTS = 65537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.  ``slots`` must be prime,
    so that every step length visits all of them."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one a slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % slots
        owner[position[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id",
                  slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, the name of the shard that holds the row, and lay the
    rows out shard by shard.

    Rows with equal keys share a shard, as do all rows without a key.  A
    column already named ``shard`` is replaced.  Only the lookup table, whose
    size is fixed by ``slots``, is broadcast.  The layout lets Spark split a
    shard that is too large for one task.
    """
    owner = claim_slots(shards, slots)
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame({"_slot": range(slots), "shard": [shards[i] for i in owner]}),
        "_slot long, shard string")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"])
    placed = docs.select(row.alias("row"), F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot"))
    return placed.join(F.broadcast(table), "_slot").select("row.*", "shard").hint("rebalance", "shard")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their shard, by document id."""
    return assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
