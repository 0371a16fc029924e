"""Document fingerprints: all shingle hashes below a fixed fraction of the range.

The size of such a sketch follows the size of its text, so a short document's
share in a long one can be estimated, and the sketch of several documents
together is made from their sketches.  A text with so few shingles that none
lies below the limit keeps its smallest hash.

Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.session import shuffle_partitions

SHINGLE_WORDS = 5
#: One hash of so many is retained.
SCALE = 8
_LIMIT = -(1 << 63) + (1 << 64) // SCALE
_SPACE = " \t\n\x0b\x0c\r"


def _retain(hashes: Column) -> Column:
    below = F.filter(hashes, lambda h: h < _LIMIT)
    return F.sort_array(F.array_distinct(
        F.when(F.exists(hashes, lambda h: h < _LIMIT), below)
        .when(F.size(hashes) > 0, F.array(F.array_min(hashes)))
        .otherwise(F.array().cast("array<bigint>"))))


def add_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the sorted retained hashes of the text's shingles: runs of
    five words, or all words if there are fewer, lower-cased and cut at ASCII
    white space.  Null and blank texts have an empty sketch."""
    words = F.filter(F.split(F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE)),
                             r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Steps are columns of their own, so that none is worked out again for each shingle.
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    word, count = F.col("_words"), F.size("_words")
    shingles = F.when(count >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), count - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[word[i + k] for k in range(SHINGLE_WORDS)]))
    ).when(count > 0, F.array(F.xxhash64(word))).otherwise(F.array().cast("array<bigint>"))
    return (hashed.withColumn("_shingles", shingles)
            .withColumn(name, _retain(F.col("_shingles"))).drop("_words", "_shingles"))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two documents together."""
    return _retain(F.array_union(a, b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty texts."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has; 1 if ``a`` is empty."""
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def as_text(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _range_number(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` the value has reached, by bisection."""
    if not cuts:
        return F.lit(0)
    table = F.array(*[F.lit(c).cast("long") for c in cuts])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(cuts)) & (F.get(table, at + step - 1) <= value), at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, sketch, next_text, next_sketch``, where the next document
    is that with the next higher id, and the first for the last.

    The ids are cut into ranges of about equal size.  The first document of a
    range also goes to the range before, so each range is worked on alone.
    Rows without an id come first.  Rows with equal ids follow one another by
    text.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * shuffle_partitions(spark)
    cuts = sorted({int(c) for c in docs.approxQuantile(
        "doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)})
    ranged = docs.withColumn("_range", _range_number(F.col("doc_id"), cuts))
    # One row for each range.
    first = [tuple(r) for r in ranged.groupBy("_range").agg(F.min("doc_id")).orderBy("_range").collect()]
    after = spark.createDataFrame(
        [(n, first[(i + 1) % len(first)][1]) for i, (n, _) in enumerate(first)],
        "_range int, doc_id long")
    rows = (ranged.withColumn("_guest", F.lit(False))
            .unionByName(docs.join(F.broadcast(after), "doc_id").withColumn("_guest", F.lit(True))))
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id", "text")
    following = F.lead(F.struct("text", "sketch")).over(order)
    return (add_sketch(rows, "text", "sketch").withColumn("_next", following).filter(~F.col("_guest"))
            .select("doc_id", "text", "sketch",
                    F.coalesce("_next.text", "text").alias("next_text"),
                    F.coalesce("_next.sketch", "sketch").alias("next_sketch")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, whose last quarter is taken from
    the start of the next document, and estimate how alike they are."""
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = with_next(docs).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter)))
    return add_sketch(edited, "edited", "edited_sketch").select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(spark.read.parquet(f"{tables}/documents.parquet"))
