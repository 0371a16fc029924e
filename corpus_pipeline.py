"""From raw documents to training shards, stage by stage.

Each stage takes the documents that its predecessor kept and returns those
that go on.  ``run`` writes the result of every stage as a table below the
session's checkpoint folder and reads it back for the next.

Ids may be missing or shared by different texts, so stages that decide about
documents tell them apart by a key made of the whole row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.positions import exclusive_prefix_sum
from pointstream.llm import decontaminate, mixing, quality, sharding, simhash
from pointstream.session import materialize


def row_hash(docs: DataFrame) -> Column:
    """A hash of all columns.  It skips nulls, so where they are counts as well."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns],
                      *[F.isnull(f"`{c}`") for c in docs.columns])


def with_key(docs: DataFrame, key: Column) -> DataFrame:
    """``docs`` with ``key`` for ``doc_id``, which moves to ``_own_id``."""
    return docs.withColumns({"_own_id": F.col("doc_id"), "doc_id": key})


def without_key(keyed: DataFrame, columns: list[str]) -> DataFrame:
    return keyed.withColumn("doc_id", F.col("_own_id")).select(columns)


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic or poor.

    The model is fitted on the labelled rows of the raw documents.  Null and
    blank texts count as ordinary.
    """
    raw = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return (quality.rate_documents(docs, raw, labels)
            .filter("_rating.p_high >= 0.5").select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, or
    one without an id if no other is there."""
    keyed = with_key(docs, F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"),
                                    row_hash(docs).alias("hash")))
    return without_key(
        simhash.keep_one_of_each_group(keyed, simhash.group_near_duplicates(keyed)), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a paraphrase of one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = with_key(docs, row_hash(docs))
    return without_key(
        decontaminate.drop_leaks(keyed, decontaminate.find_leaks(keyed, benchmark)), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, as often as their source's weight asks."""
    keyed = with_key(docs, row_hash(docs))
    mix = mixing.mix_documents(keyed, mixing.standard_schedule(docs))
    return without_key(mixing.training_order(keyed, mix), docs.columns)


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position``, the place of each row in the written table ``docs``,
    from 0.  It follows from the files, so no document moves."""
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).cast("long")
    rows = docs.drop("position").select("*", file.alias("_file"), row.alias("_row"))
    sizes = docs.select(part.alias("part"), file.alias("_file")).groupBy("part", "_file").count()
    # One row for each file.
    before = exclusive_prefix_sum(sizes, ["part", "_file"], "count", "_before").select("_file", "_before")
    return (rows.join(F.broadcast(before), "_file")
            .withColumn("position", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before"))


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that holds each document and its ``position`` in training
    order, by which each part of a shard is sorted."""
    return sharding.assign_shards(with_position(docs)).sortWithinPartitions("shard", "position")


STAGES = [
    ("quality classifier", select_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the placed documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
