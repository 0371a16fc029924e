"""Positions in a total order, computed without a single-partition window.

A row's position is the number of rows before it.  Rows are cut into
bounded blocks, blocks are counted, the block counts get a prefix sum that
is itself distributed (range partitions, then a sum over the partition
totals, which are as many as the partitions), and each row adds its rank
inside its block.  No step puts more than one block, or one range partition
of block counts, into a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointstream.session import materialize, shuffle_partitions, tasks_for

DEFAULT_BLOCK = 1 << 16

# A task that numbers rows sorts about this many.
ROWS_A_TASK = 2_500_000


def exclusive_prefix_sum(df: DataFrame, order_cols: Sequence[str], value_col: str,
                         out_col: str, parts: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows that come
    before the row in ``order_cols`` order (the order must be unique).

    The rows are range-partitioned on the order; each range partition keeps a
    local running sum, and the partition totals (one row per partition) get
    their own prefix sum, which is broadcast back.
    """
    order_cols = list(order_cols)
    if parts is None:
        parts = shuffle_partitions(df.sparkSession)
    # Range bounds come from sampling rows whose order after a shuffle is not
    # fixed, so a second evaluation could cut the ranges elsewhere.  The
    # partitioned rows (one per block: a small table) are written once, and
    # both the local sums and the partition totals read that copy.
    ranged = materialize(df.repartitionByRange(parts, *order_cols)
                         .withColumn("_part", F.spark_partition_id()), "ranges")
    local_w = (Window.partitionBy("_part").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local_w), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_total"))
    # One row per range partition: a bounded table, so one window is fine.
    part_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_total").over(part_w), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def _block_of(col: Column, block_size: int) -> Column:
    b = F.lit(block_size)
    return ((col - F.pmod(col, b)) / b).cast("long")


def number_rows(df: DataFrame, order_cols: Sequence[str], name: str, start: int = 0,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the row's position in ``order_cols`` order, from ``start``.

    The order must be unique and non-null, and its last column integral; it
    cuts the rows into blocks of at most ``block_size`` consecutive values,
    so a key that holds many rows is still spread over many blocks.
    """
    *lead, last = list(order_cols)
    keyed = df.withColumn("_blk", _block_of(F.col(last), block_size))
    block_keys = [*lead, "_blk"]
    counts = keyed.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix_sum(counts, block_keys, "_n", "_off")
    rows = offsets.agg(F.sum("_n")).first()[0] or 0
    keyed = keyed.repartition(tasks_for(df.sparkSession, rows, ROWS_A_TASK), *block_keys)
    in_block = Window.partitionBy(*block_keys).orderBy(last)
    return (keyed.join(offsets.drop("_n").hint("shuffle_hash"), block_keys)
            .withColumn(name, (F.col("_off") + F.row_number().over(in_block) - 1 + start)
                        .cast("long"))
            .drop("_blk", "_off"))
