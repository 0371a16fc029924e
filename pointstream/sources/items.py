"""The micro-batch item log to a numbered item stream.

Rows arrive as deliveries: the lines of one ``batch_id`` stored together at
one ``arrived_at``.  A batch delivered again after a restart is a replay;
only the earliest delivery of each batch counts.  Stream order is (arrival
of the first delivery, batch_id, pos).  Each valid line gets ``seq``, its
1-based position among valid lines; bad lines take no position and go to a
quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.functions.numbers import integer_of_normalized, normalized_number_text
from pointstream.functions.positions import exclusive_prefix_sum, number_rows
from pointstream.session import materialize, shuffle_partitions, tasks_for
from pointstream.sources.pickups import utc_day

ITEM_BATCH_SCHEMA = ("batch_id BIGINT, batch_time TIMESTAMP, pos INT, line STRING, "
                     "arrived_at TIMESTAMP")
ITEM_SCHEMA = "seq BIGINT, item BIGINT, batch_id BIGINT, pos INT"

# A task that looks for copies holds about this many lines.
LINES_A_TASK = 500_000


def read_item_batches(spark, path: str) -> DataFrame:
    return spark.read.schema(ITEM_BATCH_SCHEMA).parquet(path)


def first_deliveries(batches: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Lines of the earliest delivery of each batch, with ``first_arrived_at``,
    the parsed ``item`` (null for a bad line) and the columns in ``also``.
    Copies of a line inside one delivery are kept once.

    The log is compact: one part of its files can hold tens of millions of lines.
    So lines are dealt out before copies are looked for, in as many parts as there
    are lines for."""
    parts = max(shuffle_partitions(batches.sparkSession), batches.count() // LINES_A_TASK)
    first = (batches.groupBy("batch_id")
             .agg(F.min("arrived_at").alias("first_arrived_at"))
             .withColumnRenamed("batch_id", "_first_batch"))
    # There are far fewer batches than lines: looked up by hash, the lines needn't be sorted.
    rows = batches.join(
        first.hint("shuffle_hash"),
        (F.col("batch_id") == F.col("_first_batch"))
        & (F.col("arrived_at") == F.col("first_arrived_at")),
    ).select("batch_id", "pos", "line", "first_arrived_at", *also)
    # Lines repeated inside one delivery are exact copies, so a distinct over
    # the whole row (a hash aggregate) removes them.
    rows = rows.repartition(parts, "batch_id", "pos").distinct()
    return (rows.withColumn("_text", normalized_number_text(F.col("line")))
            .withColumn("item", integer_of_normalized(F.col("_text"))).drop("_text"))


def number_items(lines: DataFrame, offset: int = 0) -> DataFrame:
    """seq for every valid line, in (first_arrived_at, batch_id, pos) order."""
    valid = lines.where(F.col("item").isNotNull())
    numbered = number_rows(valid, ["first_arrived_at", "batch_id", "pos"], "seq",
                           start=offset + 1)
    return numbered.select("seq", "item", "batch_id", "pos")


def ingest_items(batches: DataFrame) -> DataFrame:
    """seq, item, batch_id, pos: the numbered valid items of first deliveries."""
    # Numbering reads the lines twice.  Bad ones are left out after writing: Spark would
    # move the condition to the start and parse each line there once more.
    return number_items(materialize(first_deliveries(batches).drop("line"), "parsed_lines"))


def items_by_day(batches: DataFrame) -> DataFrame:
    """day, seq, item: the valid items of each UTC day of ``batch_time`` as a
    stream of its own, numbered from 1 in stream order."""
    parsed = (first_deliveries(batches, ["batch_time"])
              .select(utc_day("batch_time").alias("day"), "first_arrived_at", "batch_id", "pos", "item"))
    # Numbering reads the lines twice.
    valid = materialize(parsed, "parsed_lines").where(F.col("item").isNotNull())
    numbered = number_rows(valid, ["day", "first_arrived_at", "batch_id", "pos"], "_at")
    # One row per day.
    first = numbered.groupBy("day").agg(F.min("_at").alias("_first"))
    return (numbered.join(first, "day")
            .select("day", (F.col("_at") - F.col("_first") + 1).alias("seq"), "item"))


def items_by_hour(batches: DataFrame) -> DataFrame:
    """hour, item for every valid item: the UTC hour of its ``batch_time``,
    counted from 1970, however late it arrived.  Rows of one hour and item lie together."""
    parts = tasks_for(batches.sparkSession, batches.count(), LINES_A_TASK)
    return (first_deliveries(batches, ["batch_time"]).where(F.col("item").isNotNull())
            .select(F.floor(F.unix_micros("batch_time") / F.lit(3_600_000_000)).alias("hour"), "item")
            .repartition(parts, "hour", "item"))


def item_line_rejects(batches: DataFrame) -> DataFrame:
    """batch_id, pos, line for each bad line of a first delivery."""
    return (first_deliveries(batches).where(F.col("item").isNull())
            .select("batch_id", "pos", "line"))


def stream_length_by_batch(batches: DataFrame) -> DataFrame:
    """Per batch: first arrival, valid and bad line counts, and the running
    stream length after it."""
    per = (first_deliveries(batches).groupBy("batch_id", "first_arrived_at")
           .agg(F.count("item").alias("n_items"),
                F.sum(F.when(F.col("item").isNull(), 1).otherwise(0)).cast("long").alias("n_bad")))
    ranked = exclusive_prefix_sum(per, ["first_arrived_at", "batch_id"], "n_items", "_before")
    return ranked.select(
        "batch_id", "first_arrived_at", "n_items", "n_bad",
        (F.col("_before") + F.col("n_items")).cast("long").alias("stream_length"))


def stream_prefix(items: DataFrame, n: int, whole_batches: bool = False) -> DataFrame:
    """The first ``n`` items; with ``whole_batches`` the batch that reaches n
    is kept whole, as a consumer that takes a micro-batch at a time sees it."""
    if not whole_batches:
        return items.where(F.col("seq") <= n)
    reached = (items.groupBy("batch_id").agg(F.min("seq").alias("_first"))
               .where(F.col("_first") <= n).select("batch_id"))
    return items.join(reached, "batch_id", "left_semi")
