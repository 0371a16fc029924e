"""Frequent items over a numbered item stream (seq, item).

Three estimators:

* exact counting, with "truly frequent" meaning cnt > phi * U (U distinct
  items, the project's definition) or cnt >= phi * N (stream length);
* reservoir sampling of m = ceil(1/phi) positions, drawn by a seeded hash of
  the position so the sample is uniform and the same on every run;
* sticky sampling, in two partitionable forms: the coin form admits an
  untracked item at position t with probability min(1, r/t) and counts every
  later occurrence; the table form admits freely and drops, after every w
  positions, the items whose count is below (phi - eps) * t.

Thresholds that need N or U use a scalar subquery, so they stay inside the
plan and nothing is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.hashing import seeded_uniform
from pointstream.functions.positions import number_rows
from pointstream.session import materialize, tasks_for


def sample_size(phi: float) -> int:
    """m = ceil(1 / phi)."""
    return int(math.ceil(1.0 / phi))


def bucket_width(epsilon: float) -> int:
    """w = int(1 / eps)."""
    return int(1.0 / epsilon)


def sticky_rate(phi: float, epsilon: float, delta: float) -> float:
    """r = ln(1 / (delta * phi)) / eps."""
    return math.log(1.0 / (delta * phi)) / epsilon


def stream_length(items: DataFrame):
    """N as a scalar subquery Column."""
    return items.select(F.count(F.lit(1))).scalar()


def item_counts(items: DataFrame) -> DataFrame:
    """item, cnt: exact count per distinct item (partial aggregation first,
    so a heavy item costs one row per partition before the shuffle)."""
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("cnt"))


def frequent_items(counts: DataFrame, phi: float, basis: str = "distinct") -> DataFrame:
    """Items with cnt > phi * U (``basis='distinct'``) or cnt >= phi * N
    (``basis='length'``), products in double."""
    if basis == "distinct":
        u = counts.select(F.count(F.lit(1))).scalar()
        return counts.where(F.col("cnt") > F.lit(float(phi)) * u.cast("double"))
    if basis == "length":
        n = counts.select(F.sum("cnt")).scalar()
        return counts.where(F.col("cnt") >= F.lit(float(phi)) * n.cast("double"))
    raise ValueError(f"basis must be 'distinct' or 'length', not {basis!r}")


def frequent_spells(items: DataFrame, phi: float) -> DataFrame:
    """item, started_at, n_hours, cnt: the longest runs of consecutive hours in
    each of which the item is frequent, from one row (hour, item) per occurrence.

    In an hour an item is frequent if its count exceeds phi times the number of
    distinct items of that hour.  An item has at most one row per hour here, so
    the window holds few rows, however common the item is.
    """
    counts = items.groupBy("hour", "item").agg(F.count(F.lit(1)).alias("cnt"))
    # One row per hour.
    distinct = counts.groupBy("hour").agg(F.count(F.lit(1)).alias("_u"))
    frequent = (counts.join(distinct, "hour")
                .where(F.col("cnt") > F.lit(float(phi)) * F.col("_u").cast("double")))
    # Within a run, the hour and the row number rise together.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("item").orderBy("hour"))
    return (frequent.withColumn("_run", run).groupBy("item", "_run")
            .agg(F.min("hour").alias("_start"), F.count(F.lit(1)).alias("n_hours"),
                 F.sum("cnt").alias("cnt"))
            .select("item", F.timestamp_seconds(F.col("_start") * 3600).alias("started_at"),
                    "n_hours", "cnt"))


def with_priority(items: DataFrame, seed: int) -> DataFrame:
    return items.withColumn("priority", seeded_uniform(F.col("seq"), seed))


def reservoir_sample(items: DataFrame, m: int, seed: int) -> DataFrame:
    """seq, item, priority of the min(m, N) positions with the smallest
    seeded priority u(seq), ties to the smaller seq.  A top-m: each
    partition keeps m rows, then one merge."""
    return with_priority(items, seed).orderBy("priority", "seq").limit(m) \
        .select("seq", "item", "priority")


def reservoir_items(sample: DataFrame) -> DataFrame:
    """item, n_sampled: the distinct sampled items."""
    return sample.groupBy("item").agg(F.count(F.lit(1)).alias("n_sampled"))


def sticky_sample(items: DataFrame, phi: float, epsilon: float, delta: float,
                  seed: int) -> DataFrame:
    """item, first_seq, cnt: items admitted by the seeded coin.

    An item is admitted at the first of its positions t with u(t) < r / t
    (always for t < r) and counted from there on.  No pruning.
    """
    r = sticky_rate(phi, epsilon, delta)
    coin = seeded_uniform(F.col("seq"), seed) < F.lit(r) / F.col("seq").cast("double")
    admitted = (items.where(coin).groupBy("item").agg(F.min("seq").alias("first_seq")))
    # Admissions number about r * (1 + ln(N / r)); the join is left to the
    # optimizer, which broadcasts the side once its runtime size is known.
    return (items.join(admitted, "item").where(F.col("seq") >= F.col("first_seq"))
            .groupBy("item", "first_seq").agg(F.count(F.lit(1)).alias("cnt")))


STICKY_CHUNK = 1024

# A task counts about this many items by bucket, or scans a fifth as many counts.
ITEMS_A_TASK = 2_500_000


def bucket_of(seq, epsilon: float):
    """The 1-based bucket of w positions that ``seq`` lies in."""
    return F.floor((seq - 1) / F.lit(bucket_width(epsilon))).cast("long") + 1


def bucket_counts(items: DataFrame, epsilon: float, group: Sequence[str] = ()) -> DataFrame:
    """group..., item, bucket, c: occurrences per item and bucket.

    Buckets are so short that there are nearly as many counts as items."""
    parts = tasks_for(items.sparkSession, items.count(), ITEMS_A_TASK)
    return (items.withColumn("bucket", bucket_of(F.col("seq"), epsilon))
            .repartition(parts, *group, "item", "bucket")
            .groupBy(*group, "item", "bucket").agg(F.count(F.lit(1)).alias("c")))


def sticky_table(items: DataFrame, phi: float, epsilon: float, drop: str = "lt",
                 chunk: int = STICKY_CHUNK, group: Sequence[str] = ()) -> DataFrame:
    """group..., item, cnt: the pruned count table with free admission.

    Positions are scanned in seq order; after every multiple t of w, tracked
    items with cnt < (phi - eps) * t (``drop='le'``: <=) are dropped, and a
    dropped item restarts at 1 when it recurs.  Each ``group`` is a stream of
    its own, numbered from 1.
    """
    key = [*group, "item"]
    totals = items.groupBy(*key).agg(
        F.count(F.lit(1)).alias("c"), bucket_of(F.max("seq"), epsilon).alias("bucket"))
    if group:
        # One row per group; the optimizer broadcasts it if it is small.
        lengths = items.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
        totals = totals.join(lengths, list(group))
    else:
        totals = totals.withColumn("n", stream_length(items))
    # Few items can stay, so the rest of the stream isn't counted by bucket.  Written
    # first, their true number decides how they are joined.
    able = materialize(_able_to_stay(totals, phi, epsilon, drop, group), "able_to_stay")
    per = bucket_counts(items.join(able.select(*key), key, "left_semi"), epsilon, group)
    return _pruned(per.join(able, key), phi, epsilon, drop, chunk, group).select(*key, "cnt")


def _needed(prune, phi: float, epsilon: float, drop: str):
    """The smallest count that survives the prune after bucket ``prune``."""
    threshold = F.lit(float(phi - epsilon)) * (prune * F.lit(bucket_width(epsilon))).cast("double")
    return F.ceil(threshold) if drop == "lt" else F.floor(threshold) + 1


def _able_to_stay(per: DataFrame, phi: float, epsilon: float, drop: str, group: Sequence[str]) -> DataFrame:
    """group..., item, _B: the items that may survive the last prune, which follows
    bucket _B, from ``per`` (group..., item, bucket, c, n).

    An item last seen before that prune survives it only if its whole count reaches
    the threshold; every other such item is absent.
    """
    if drop not in ("lt", "le"):
        raise ValueError("drop must be 'lt' or 'le'")
    last_prune = F.floor(F.max("n") / F.lit(bucket_width(epsilon))).cast("long")
    return (per.groupBy(*group, "item")
            .agg(F.sum("c").alias("_tot"), F.max("bucket").alias("_last"), last_prune.alias("_B"))
            .where((F.col("_last") > F.col("_B")) | (F.col("_tot") >= _needed(F.col("_B"), phi, epsilon, drop)))
            .select(*group, "item", "_B"))


def prune_counts(per: DataFrame, phi: float, epsilon: float, drop: str = "lt",
                 chunk: int = STICKY_CHUNK, group: Sequence[str] = ()) -> DataFrame:
    """group..., item, cnt, bucket: the items still tracked after n positions,
    with the last bucket that has them, from ``per`` (group..., item, bucket, c, n).

    A count carried over from an earlier part of the stream takes part as a row
    of the bucket where the item was last seen.
    """
    # The long tail is dropped before the scans per item.
    able = _able_to_stay(per, phi, epsilon, drop, group)
    return _pruned(per.drop("n").join(able, [*group, "item"]), phi, epsilon, drop, chunk, group)


def _pruned(per: DataFrame, phi: float, epsilon: float, drop: str, chunk: int,
            group: Sequence[str]) -> DataFrame:
    """``prune_counts`` for items that may stay, each row with its last prune _B.

    Computed per item without a sequential scan.  A start at bucket b survives
    if, at the last prune before each later occurrence (and the last prune of
    all), the count since b reaches the threshold; the thresholds only rise, so
    those prunes are the binding ones.  The item's final count is the count
    since its earliest surviving start.

    The running sums, next buckets and suffix minima this needs are scans
    per item.  They run in two levels so that a heavy item is never one
    task: inside chunks of ``chunk`` buckets, then per item over one summary
    row per chunk.
    """
    key = [*group, "item"]
    in_key = [*key, "chunk"]
    per = materialize(per.withColumn("chunk", F.floor(F.col("bucket") / F.lit(chunk)).cast("long")), "bucket_counts")
    per = per.repartition(tasks_for(per.sparkSession, per.count(), ITEMS_A_TASK // 5), *in_key)

    # Level 1: inside a chunk.
    in_chunk = Window.partitionBy(*in_key).orderBy("bucket")
    rows = (per.withColumn("lcum", F.sum("c").over(
                in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("lnext", F.lead("bucket").over(in_chunk)))

    # Level 2: one row per (item, chunk), scanned per item.
    chunks = per.groupBy(*in_key).agg(F.sum("c").alias("ctotal"), F.min("bucket").alias("cfirst"))
    by_item = Window.partitionBy(*key).orderBy("chunk")
    chunks = (chunks
              .withColumn("cbefore", F.coalesce(F.sum("ctotal").over(
                  by_item.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("cnext", F.lead("cfirst").over(by_item))
              .withColumn("total", F.sum("ctotal").over(
                  by_item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    rows = (rows.join(chunks.select(*in_key, "cbefore", "cnext", "total"), in_key)
            .withColumn("cum", F.col("cbefore") + F.col("lcum"))
            .withColumn("before", F.col("cum") - F.col("c"))
            .withColumn("next_bucket", F.coalesce("lnext", "cnext")))
    last = F.least(F.coalesce(F.col("next_bucket") - 1, F.col("_B")), F.col("_B"))
    rows = rows.withColumn("_term", F.when(F.col("bucket") <= F.col("_B"),
                                           F.col("cum") - _needed(last, phi, epsilon, drop)))

    # Suffix minimum of the terms: inside the chunk, then over later chunks.
    later_in_chunk = (Window.partitionBy(*in_key).orderBy(F.col("bucket").desc())
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("lsuf", F.min("_term").over(later_in_chunk))
    cmins = rows.groupBy(*in_key).agg(F.min("_term").alias("cmin"))
    later_chunks = (Window.partitionBy(*key).orderBy(F.col("chunk").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    cmins = cmins.withColumn("csuf", F.min("cmin").over(later_chunks)).drop("cmin")
    rows = (rows.join(cmins, in_key)
            .withColumn("slack", F.least("lsuf", "csuf")))
    valid = F.col("slack").isNull() | (F.col("slack") >= F.col("before"))
    return (rows.groupBy(*key)
            .agg(F.max(F.when(valid, F.col("total") - F.col("before"))).cast("long").alias("cnt"),
                 F.max("bucket").alias("bucket"))
            .where(F.col("cnt").isNotNull()))


def sticky_frequent_items(table: DataFrame, items: DataFrame, epsilon: float) -> DataFrame:
    """Rows of a sticky table with cnt > eps * N."""
    n = stream_length(items)
    return table.where(F.col("cnt") > F.lit(float(epsilon)) * n.cast("double"))


def sticky_frequent_items_paper(sample: DataFrame, items: DataFrame, phi: float,
                                epsilon: float) -> DataFrame:
    """Rows of the coin sample with cnt >= (phi - eps) * N."""
    n = stream_length(items)
    return sample.where(F.col("cnt") >= F.lit(float(phi - epsilon)) * n.cast("double")) \
        .select("item", "cnt")


def flag_by_support(estimates: DataFrame, n, phi: float, epsilon: float) -> DataFrame:
    """Add sign: '+' if cnt >= (phi - eps) * n, else '-' (no ground truth).
    ``n`` is a number or a scalar Column."""
    n_col = n if not isinstance(n, int) else F.lit(n)
    ok = F.col("cnt") >= F.lit(float(phi - epsilon)) * n_col.cast("double")
    return estimates.withColumn("sign", F.when(ok, F.lit("+")).otherwise(F.lit("-")))


def label_estimates(estimates: DataFrame, truth: DataFrame) -> DataFrame:
    """item, sign: '+' if the estimated item is truly frequent, else '-'.
    Truly frequent items that are not estimated are not listed."""
    t = truth.select("item", F.lit(True).alias("_true"))
    return (estimates.select("item").join(t, "item", "left")
            .select("item", F.when(F.col("_true"), F.lit("+")).otherwise(F.lit("-"))
                    .alias("sign")))


def reservoir_by_batch(items: DataFrame, batch_lengths: DataFrame, m: int,
                       seed: int) -> DataFrame:
    """slot, seq, item: a reservoir kept the way a micro-batch consumer keeps it.

    The first m positions fill slots 0..m-1.  Every later position replaces
    a slot with probability m / L, where L is the stream length at the end
    of its micro-batch (not its own position), and the slot is drawn
    uniformly; later replacements overwrite earlier ones.  Draws come from
    seeded hashes of the position, so the per-position loop becomes one
    aggregate per slot: the latest position that drew it.

    ``batch_lengths`` has batch_id and stream_length (after the batch).
    """
    draw = seeded_uniform(F.col("seq"), seed)
    slot_draw = seeded_uniform(F.col("seq"), seed + 1)
    # One row per micro-batch: looked up by hash, the items needn't be sorted.
    sized = items.join(batch_lengths.select("batch_id", "stream_length").hint("shuffle_hash"), "batch_id")
    chosen = (sized
              .withColumn("slot", F.when(F.col("seq") <= m, (F.col("seq") - 1).cast("int"))
                          .when(draw < F.lit(float(m)) / F.col("stream_length").cast("double"),
                                F.floor(slot_draw * F.lit(m)).cast("int")))
              .where(F.col("slot").isNotNull()))
    return (chosen.groupBy("slot").agg(F.max_by(F.struct("seq", "item"), "seq").alias("w"))
            .select("slot", F.col("w.seq").alias("seq"), F.col("w.item").alias("item")))


def sorted_items(report: DataFrame, method: str = "method") -> DataFrame:
    """Add place, the 1-based place of an item among those of its method by
    ascending number.  (method, item) is unique.  The list may be long: places
    come from a distributed numbering, not from one task."""
    placed = number_rows(report, [method, "item"], "_at")
    # One row per method.
    first = placed.groupBy(method).agg(F.min("_at").alias("_first"))
    return (placed.join(first, method)
            .withColumn("place", F.col("_at") - F.col("_first") + 1).drop("_at", "_first"))
