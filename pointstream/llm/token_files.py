"""Count the tokens of each document in flat token files without an index.

A file holds the token ids of many documents in a row, each closed by an
end-of-document id.  Files are searched for that id in blocks, all blocks at
once.  A prefix scan over the blocks of a file then tells each block how many
documents end before it and where the last of these ended, so documents that
span blocks are counted right.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.session import materialize, shuffle_partitions

BLOCK_TOKENS = 1 << 22


def find_separators(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """Add ``ends``, the places of the separator, to rows of ``path, block,
    start, tokens``.  Places and sizes count tokens from the start of the file."""
    width = np.dtype(dtype).itemsize

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                store, name = FileSystem.from_uri(quote(row["path"], safe=":/@%"))
                with store.open_input_file(name) as file:
                    data = file.read_at(row["tokens"] * width, row["start"] * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype) == separator) + row["start"]
                yield pa.RecordBatch.from_pylist([row | {"ends": ends.tolist()}], schema=pa.schema([
                    ("path", pa.string()), ("block", pa.int64()), ("start", pa.int64()),
                    ("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    return blocks.mapInArrow(
        search, "path string, block long, start long, tokens long, ends array<long>")


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, document, start, n_tokens, closed`` for each document of the files
    in ``folder``, numbered from 0 in each file.

    Separators don't count as tokens.  Two separators in a row enclose an empty
    document.  Tokens behind the last separator are a document that isn't
    closed; half a token at the end of a file is ignored.  Empty files hold none.
    """
    width = np.dtype(dtype).itemsize
    # The contents aren't read here, only names and sizes.
    files = (spark.read.format("binaryFile").load(folder)
             .select("path", F.expr(f"length div {width}").alias("size")).filter("size > 0"))
    blocks = (files.select("path", "size", F.explode(F.expr(
        f"sequence(0L, (size - 1) div {block_tokens})")).alias("block"))
        .select("path", "block", (F.col("block") * block_tokens).alias("start"),
                F.least(F.lit(block_tokens), F.col("size") - F.col("block") * block_tokens)
                .cast("long").alias("tokens")))
    found = materialize(find_separators(
        blocks.repartition(shuffle_partitions(spark), "path", "block"), separator, dtype), "separators")

    sums = found.select("path", "block", F.size("ends").alias("documents"),
                        F.try_element_at("ends", F.lit(-1)).alias("last"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("path", "block",
                          F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("earlier"),
                          F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_since"))
    closed = found.join(carried, ["path", "block"]).select("path", F.expr("""
        inline(transform(ends, (end, i) -> struct(
            earlier + i AS document,
            if(i = 0, open_since, ends[greatest(i, 1) - 1] + 1) AS start, end AS end)))"""))
    rest = found.groupBy("path").agg(
        F.sum(F.size("ends")).alias("document"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))) + 1, F.lit(0)).alias("start"),
        F.sum("tokens").alias("end")).filter("start < end")
    return (closed.withColumn("closed", F.lit(True))
            .unionByName(rest.withColumn("closed", F.lit(False)))
            .select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"),
                    "closed"))
