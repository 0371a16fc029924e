"""Mix sources to target weights that change over the training run.

A schedule gives every source a weight in each phase of the run.  The integral
of a source's weight over the run sets how many words the mix takes from it,
and the integral up to a moment sets how many of these the run has used by
then.  Inverting that demand turns a document's place in its source's running
word total into a training position between 0 and 1.

Everything is built from DataFrame expressions.  Running totals are summed
over buckets of a source first, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated at most so many times.
MAX_REPEATS = 3
#: Documents in one bucket of a source's running total.
BUCKET_ROWS = 20_000


def word_count(text: str | Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: str | Column) -> Column:
    """The source as a string that is never null and sorts by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(">"))


def source_targets(sources: DataFrame, total: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``key, source_size, weight``: ``total`` shared by
    weight, where no source gives more than ``max_repeats`` times its size and
    the excess is shared by weight among the others.

    The rate per unit of weight rises until no further source reaches its
    limit.  Each pass is one aggregate; two sums reach the driver.
    """
    limit = F.col("source_size") * max_repeats
    rate, full = 0.0, -1
    while True:
        at_limit = (F.col("weight") * rate >= limit) if full >= 0 else F.lit(False)
        row = sources.agg(
            F.count(F.when(at_limit, 1)).alias("full"),
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if row["full"] == full or row["open"] <= 0:
            break
        rate, full = (total - row["given"]) / row["open"], row["full"]
    full_rate = F.lit(rate if row["open"] > 0 else float("inf"))
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(
        F.col("weight") * full_rate, limit.cast("double"))).otherwise(0.0))


def mix_documents(docs: DataFrame, schedule: DataFrame, seed: int = 0,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how often, and when, each document is trained on.

    ``docs`` needs ``doc_id, source, text``.  ``schedule`` has ``source,
    start, end, weight``, one row for each phase of a source, with phases that
    don't overlap and times from 0 to 1; a source without a row is not used.
    The mix is as large as all documents together.

    Returns ``doc_id, source, size, source_size, target, taken, positions``,
    sorted by first position, unused documents last.  ``positions`` has one
    entry for each time that the document is used.  A document counts as
    reached if the middle of its words is, so a source's words miss its target
    by half a document at most.  Texts that are null or blank have size 0.
    Repeated rows are documents of their own.  Ties are broken by id and size,
    so reruns agree.
    """
    sized = materialize(docs.select(
        "doc_id", "source", source_key("source").alias("key"), word_count("text").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "sizes")
    everything = sized.agg(F.count(F.lit(1)).alias("rows"),
                           F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    buckets = everything["rows"] // BUCKET_ROWS + 1
    sized = sized.withColumn("bucket", F.pmod("draw", F.lit(buckets)))

    by_start = Window.partitionBy("key").orderBy("start")
    phases = (schedule
              .select(source_key("source").alias("key"), "start", "end",
                      (F.col("weight") * (F.col("end") - F.col("start"))).alias("share"))
              .filter("share > 0")
              .withColumn("upto", F.sum("share").over(by_start))
              .groupBy("key").agg(
                  F.sum("share").cast("double").alias("weight"),
                  F.sort_array(F.collect_list(F.struct("upto", "share", "start", "end")))
                  .alias("phases")))
    parts = sized.groupBy("key", "bucket").agg(F.sum("size").alias("part"))
    sources = materialize(
        parts.groupBy("key").agg(F.sum("part").alias("source_size"))
        .join(phases, "key", "left").fillna(0.0, ["weight"]), "sources")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
               .join(source_targets(sources, everything["words"], max_repeats), "key"))

    in_bucket = (Window.partitionBy("key", "bucket").orderBy("draw", "doc_id", "size")
                 .rowsBetween(Window.unboundedPreceding, -1))
    middle = (F.col("offset") + F.coalesce(F.sum("size").over(in_bucket), F.lit(0))
              + F.col("size") / 2)
    placed = (sized.join(offsets, ["key", "bucket"]).withColumn("middle", middle)
              .withColumn("rounds", F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(
                  F.lit(max_repeats), F.ceil((F.col("target") - F.col("middle"))
                                             / F.greatest("source_size", F.lit(1)))))).otherwise(0)))

    def position(k: Column) -> Column:
        demand = F.least(F.col("weight"), F.col("weight") * (
            F.col("middle") + k * F.col("source_size")) / F.col("target"))
        phase = F.element_at(F.filter("phases", lambda p: p["upto"] >= demand * (1 - 1e-12)), 1)
        return phase["end"] - (phase["upto"] - demand) / phase["share"] * (
            phase["end"] - phase["start"])

    return (placed
            .withColumn("positions", F.when(
                F.col("rounds") > 0, F.transform(F.sequence(F.lit(0), F.col("rounds") - 1), position))
                .otherwise(F.array().cast("array<double>")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.col("rounds")).cast("long").alias("taken"), "positions")
            .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id"))


def training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix in training order, each as often as it is used.

    Columns stay as in ``docs``.  Documents without an id can't be told apart
    and are left out.
    """
    uses = mix.dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("_id"), F.explode("positions").alias("_position"))
    return (docs.join(uses, docs["doc_id"] == uses["_id"])
            .orderBy("_position", "_id").drop("_id", "_position"))


def standard_schedule(docs: DataFrame) -> DataFrame:
    """Sources in code point order, null last, weigh 5, 2 and 1 in turn over
    the whole run.  The heavy ones gain as the run goes on and the light ones
    fade, which leaves the sum of each phase as it was."""
    names = docs.select("source", source_key("source").alias("key")).distinct()
    # One row for each source, not for each document.
    ranked = names.withColumn("turn", F.row_number().over(Window.orderBy("key")) % 3)
    early = F.when(F.col("turn") == 1, 4.5).when(F.col("turn") == 2, 2.0).otherwise(1.5)
    late = F.when(F.col("turn") == 1, 5.5).when(F.col("turn") == 2, 2.0).otherwise(0.5)
    return (ranked.select("source", F.explode(F.array(
        F.struct(F.lit(0.0).alias("start"), F.lit(0.5).alias("end"), early.alias("weight")),
        F.struct(F.lit(0.5).alias("start"), F.lit(1.0).alias("end"), late.alias("weight"))))
        .alias("phase")).select("source", "phase.*"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents by the standard schedule."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_documents(docs, standard_schedule(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions")
