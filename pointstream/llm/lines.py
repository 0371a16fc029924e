"""Remove lines that repeat an earlier line, or nearly do.

Two lines are near copies if inserting, removing or replacing one word turns
one into the other.  Each line emits the hash of every variant with one word
less: lines that differ in one word share the variant without it, and a longer
line has the shorter one among its variants.  The words of each pair found are
compared before a line goes.

Equal lines are joined into one first.  Then only lines that share their first
or last half with another line emit variants, since any near copy does.
Variants link to the earliest line with the same variant, never all to all.
Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.session import materialize

#: Lines of fewer words (headings, brackets) go only if they equal an earlier
#: line: one word is too much of them to count as a small edit.
MIN_WORDS = 5

# Words are compared by their 64-bit hashes.
_WORDS = r"""transform(filter(split(line, '[\\x20\\x09-\\x0D]+'), w -> w != ''), w -> xxhash64(w))"""
# Of two lines within one edit, the longer of n words, one half of (n - 1) / 2
# words is the same.  The other line has n or n - 1 words.
_HALVES = """array_distinct(flatten(transform(array(n, n + 1), n -> array(
    xxhash64(n, 'start', slice(words, 1, (n - 1) div 2)),
    xxhash64(n, 'end', slice(words, -((n - 1) div 2), (n - 1) div 2))))))"""
#: Lines of so many words or more have their variants made word by word, since
#: copying a line once for each of its words takes time in the square of its length.
LONG_LINE = 64
# Both ways serve lines of LONG_LINE words and one more, so that lines on either
# side of the limit still meet.
_VARIANTS = """transform(sequence(1, n), i -> struct(
    i AS place, xxhash64(concat(slice(words, 1, i - 1), slice(words, i + 1, n))) AS variant))"""


def _same_start(a: str, b: str) -> str:
    """SQL for the number of words with which both lists start."""
    return (f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> NOT x <=> y), true), 0) - 1, "
            f"size({a}))")


#: SQL: the lists ``a`` and ``b`` differ by one word at most.
WITHIN_ONE_EDIT = (f"{_same_start('a', 'b')} + {_same_start('reverse(a)', 'reverse(b)')} "
                   ">= greatest(size(a), size(b)) - 1")


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.filter("doc_id IS NOT NULL")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")))


def _long_variants(found: DataFrame) -> DataFrame:
    """``hash, first, n, place, variant, line_key`` for each word of long lines.

    The key of a line sums a hash of each word with its place, so a variant's key
    follows from two running sums: of the words before the gap, and of those
    behind it, each one place further forward.
    """
    def mixed(place: str) -> Column:
        # Below 2^38, so that the sums of 2^25 words fit a long.
        return F.pmod(F.xxhash64("word", F.expr(place)), F.lit(1 << 38))

    words = (found.filter(F.col("n") >= LONG_LINE)
             .select("hash", "first", "n", F.posexplode("words").alias("place", "word"))
             .select("hash", "first", "n", "place", mixed("place").alias("here"),
                     mixed("place - 1").alias("forward")))
    line = Window.partitionBy("hash")
    until = line.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    behind = F.sum("forward").over(line) - F.sum("forward").over(until)
    before = F.sum("here").over(until) - F.col("here")
    return words.select("hash", "first", "n", "place", F.xxhash64(before + behind).alias("variant"),
                        F.xxhash64(F.sum("here").over(line)).alias("line_key"))


def near_copies(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``hash`` of the distinct lines that are within one edit of an earlier one."""
    halves = distinct.select("hash", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
              .filter("low != high"))
    wanted = (halves.join(shared, "half", "left_semi").select("hash").distinct()
              .join(distinct.select("hash", "first"), "hash"))
    texts = lines.select("doc_id", "number", "line")
    found = materialize(
        texts.join(wanted.select("hash", "first.*"), ["doc_id", "number"])
        .select("hash", F.struct("doc_id", "number").alias("first"), F.expr(_WORDS).alias("words"))
        .dropDuplicates(["hash"]).withColumn("n", F.size("words")), "candidates")

    variants = materialize(
        found.filter(F.col("n") <= LONG_LINE + 1)
        .select("hash", "first", "n", F.inline(F.expr(_VARIANTS)), F.col("hash").alias("line_key"))
        .unionByName(_long_variants(found)), "variants")
    # One word replaced: all lines with one variant are within one edit of each other.
    earliest = variants.groupBy("n", "place", "variant").agg(
        F.min(F.struct("first", "hash")).alias("least"), F.count(F.lit(1)).alias("lines"))
    replaced = (variants.join(earliest.filter("lines > 1"), ["n", "place", "variant"])
                .select("hash", F.col("least.hash").alias("other")))
    # One word more or less: the variant is itself a line.
    shorter = variants.filter(F.col("place") == 1).select(
        F.col("line_key").alias("variant"), F.col("hash").alias("other"), F.col("first").alias("other_first"))
    longer = variants.join(shorter, "variant")
    inserted = longer.select(
        F.when(F.col("other_first") < F.col("first"), F.col("hash")).otherwise(F.col("other")).alias("hash"),
        F.when(F.col("other_first") < F.col("first"), F.col("other")).otherwise(F.col("hash")).alias("other"))

    pairs = replaced.union(inserted).filter("hash != other").distinct()
    return (pairs.join(found.select("hash", F.col("words").alias("a")), "hash")
            .join(found.select(F.col("hash").alias("other"), F.col("words").alias("b")), "other")
            .filter(WITHIN_ONE_EDIT).select("hash").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and ``dropped_lines``, how many went.

    Of equal lines the earliest stays, by document id and place in the text.
    Blank lines all stay.  A line within one edit of an earlier line goes,
    whether or not that line stays, if both have five words or more.  White space between words doesn't count.  Rows with equal ids are
    taken for one document.  Documents without an id keep all lines, and a null
    text stays null.
    """
    lines = _lines(docs)
    worded = (lines.withColumn("words", F.expr(_WORDS)).withColumn("n", F.size("words"))
              .filter("n > 0")
              .select("doc_id", "number", F.expr("xxhash64(words)").alias("hash"),
                      F.when(F.col("n") >= MIN_WORDS, F.expr(_HALVES)).alias("halves")))
    worded = materialize(worded, "lines")
    distinct = materialize(
        worded.groupBy("hash").agg(F.min(F.struct("doc_id", "number")).alias("first"),
                                   F.min("halves").alias("halves"),
                                   F.count(F.lit(1)).alias("copies")), "distinct")
    near = near_copies(lines, distinct).withColumn("near", F.lit(True))
    # Written before the join, so that Spark can split a very common line.
    verdict = materialize(distinct.select("hash", "first", "copies").join(near, "hash", "left")
                          .filter("near OR copies > 1").drop("copies"), "verdict")
    drops = (worded.select("doc_id", "number", "hash").join(verdict, "hash")
             .filter(F.col("near") | (F.struct("doc_id", "number") != F.col("first")))
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("number").alias("_drop")))
    kept = F.array_join(F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains("_drop", i)), "\n")
    columns = [c for c in docs.columns if c != "dropped_lines"]
    return (docs.select(columns).join(drops, docs["doc_id"] == drops["_id"], "left")
            .select(*[F.when(F.col("_drop").isNull(), F.col("text")).otherwise(kept).alias("text")
                      if c == "text" else F.col(c) for c in columns],
                    F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).alias("dropped_lines")))


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that earlier documents, or earlier lines, hold."""
    return drop_repeated_lines(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
