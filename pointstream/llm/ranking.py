"""Ranked lexical search: the best documents for each query text.

A document's score is a sum over the terms it shares with the query, all in
whole numbers, so equal documents have equal scores.  Documents are searched in
blocks.  Within a block each term has a list of documents by falling gain.  The
lists are read from the top in step.  What was read of a document is the lower
end of its score; the upper end adds the next unread gain of every list where it
has not turned up yet.  Documents whose upper end falls below the best lower
ends are given up, and reading goes on until the rest have exact scores.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.session import materialize

BEST = 20
#: So many queries are searched in one pass over the documents.
QUERIES_A_PASS = 2000
#: Entries of each list in the first step; every step reads four times as far.
FIRST_DEPTH = 256
#: Ids of documents without one sort last.
_LAST = (1 << 63) - 1

# ASCII letters, ASCII digits and all characters beyond ASCII make terms; the
# latter have no ASCII bytes in UTF-8.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c > 0x7F else 0x20 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, with A to Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: the number of all terms of each document,
    and how often those in ``numbers`` occur, by their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int,
               least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``best``, with exact scores.

    Each list holds different document numbers below ``size``, and gains above
    0 that never rise.  Documents that surely score below ``least`` are left
    out, as are those without any gain.
    """
    low = np.zeros(size, np.int64)
    open_ = np.ones(size, bool)
    done, depth = 0, FIRST_DEPTH
    while True:
        for docs, gains in lists:
            part = docs[done:depth]
            still = open_[part]
            low[part[still]] += gains[done:depth][still]
        unread = [int(gains[depth]) if depth < len(gains) else 0 for _, gains in lists]
        high = low + sum(unread)
        for (docs, _), gain in zip(lists, unread, strict=True):
            if gain:
                high[docs[:depth]] -= gain
        bar = max(least, 1)
        if size > best:
            bar = max(bar, int(np.partition(low, size - best)[size - best]))
        open_ &= high >= bar
        left = np.flatnonzero(open_)
        if (high[left] == low[left]).all():
            return left, low[left]
        done, depth = depth, 4 * depth


def _search_block(batch: pa.RecordBatch, queries: list[dict[int, int]], weights: np.ndarray,
                  documents: int, length: int, best: int, bars: list[list[int]]) -> pa.RecordBatch:
    ids = batch.column("doc_id")
    order_ids = pc.fill_null(ids, _LAST).to_numpy(zero_copy_only=False)
    spread = np.array([75 + 25 * n * documents // length for n in batch.column("n").to_pylist()], np.int64)
    docs = pc.list_parent_indices(batch.column("terms")).to_numpy()
    terms = pc.list_flatten(batch.column("terms")).to_numpy()
    counts = pc.list_flatten(batch.column("counts")).to_numpy()
    impacts = 1_000_000_000 * counts // (1000 * counts + 12 * spread[docs])
    order = np.lexsort((-impacts, terms))
    docs, terms, impacts = docs[order], terms[order], impacts[order]
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    found = defaultdict(list)
    for number, query in enumerate(queries):
        lists = [(docs[starts[t]:starts[t + 1]], impacts[starts[t]:starts[t + 1]] * (weights[t] * times))
                 for t, times in query.items() if weights[t] and starts[t] < starts[t + 1]]
        if not lists:
            continue
        bar = bars[number][-1] if len(bars[number]) == best else 0
        left, scores = read_lists(lists, len(ids), best, bar)
        top = np.lexsort((order_ids[left], -scores))[:best]
        bars[number] = sorted(bars[number] + scores[top].tolist(), reverse=True)[:best]
        found["query"].append(np.full(len(top), number, np.int32))
        found["at"].append(left[top])
        found["score"].append(scores[top])
    joined = {name: np.concatenate(parts) for name, parts in found.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(joined.get("query", []), pa.int32()), ids.take(pa.array(joined.get("at", []), pa.int64())),
         pa.array(joined.get("score", []), pa.int64())], ["query", "doc_id", "score"])


def _search_pass(docs: DataFrame, texts: list[str], best: int) -> DataFrame:
    """``query, doc_id, score``: candidates for the best documents of each text."""
    words = [Counter(terms_of((text or "").encode())) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    queries = [{numbers[term]: times for term, times in query.items()} for query in words]
    index = materialize(count_terms(docs, numbers), "terms")
    documents, length = index.filter("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    # One row for each term of the queries.
    for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars: list[list[int]] = [[] for _ in queries]
        for batch in batches:
            yield _search_block(batch, queries, weights, documents, length, best, bars)

    return index.filter("n > 0").mapInArrow(search, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: up to ``best`` documents with a score
    above 0 for each row of ``queries`` (``item_id``, ``text``), equal scores by
    ascending id.

    Whole texts count, and null texts have no terms.  Documents without an id
    take part and come last among equal scores.  Equal query rows count once;
    different texts under one item id are ranked each by itself.
    """
    spark = docs.sparkSession
    asked = materialize(queries.select("item_id", "text").distinct(), "queries")
    passes = math.ceil(asked.count() / QUERIES_A_PASS)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for at in range(passes):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == at).collect()
        found = _search_pass(docs, [r.text for r in rows], best)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query int, item_id long")
        ranked = ranked.union(
            found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def search_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return best_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/benchmark.parquet"))
