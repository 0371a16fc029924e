"""Find passages that documents share, or nearly share, with earlier documents.

Every run of five words is a token.  Under one hash function, all subsequences
whose smallest hash is that of the same token form a compact window: they begin
and end between the next smaller hashes on either side, which the Cartesian
tree of the hashes gives.  Only windows that can hold a passage are kept, about
two for each passage length of text.  Windows of different documents with the
same smallest token pair up, and where enough hash functions agree on about the
same alignment, the passages are compared token by token.

Each window pairs with the earliest document that has its token, never all with
all, so a passage shared by many documents costs each of them the same.  That
document may hold only a piece of the passage, such as a common phrase.  Tokens
left without a passage are therefore open, and where windows of open tokens
overlap, a second pass pairs whole stretches of the passage length, which no
piece can have.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.decontaminate import hash_words
from pointstream.session import file_system, materialize, scratch_path

TOKEN_WORDS, PASSAGE_WORDS, MIN_SIMILARITY = 5, 50, 0.8
#: Hash functions, and how many of them must agree on a passage.
HASHES, MIN_HASHES = 4, 2
#: Words by which an alignment may shift inside a passage.
SHIFT = 32
#: Texts are searched together, for speed, up to about so many tokens.
TOKENS_AT_ONCE = 1 << 18
_WIDTH = PASSAGE_WORDS - TOKEN_WORDS + 1
_MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 16, np.uint64) | np.uint64(1)


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words."""
    words = hash_words([text])[0].astype(np.uint64)
    n = len(words) - TOKEN_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    tokens = sum((words[i:i + n] + np.uint64(i + 1)) * _MULTIPLIERS[i] for i in range(TOKEN_WORDS))
    return tokens ^ tokens >> np.uint64(31)


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """How many values come up to and with the last smaller one before each value."""
    values = np.append(np.uint64(0), values)
    found = np.maximum(np.arange(len(values)) - 1, 0)
    unsure = np.arange(len(values))
    while len(unsure):
        unsure = unsure[values[found[unsure]] > values[unsure]]
        # All values between another value and its own find are larger than it.
        found[unsure] = found[found[unsure]]
    return found[1:]


def compact_windows(tokens: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``centre, left, right`` of the windows of hash function ``which`` that
    hold a whole passage: the centre has the smallest hash from left to right.
    Zeros separate texts, and no window holds one."""
    n = len(tokens)
    if n < _WIDTH:
        return (np.zeros(0, np.int64),) * 3
    hashes = tokens * _MULTIPLIERS[TOKEN_WORDS + which]
    # The place in the low bits breaks ties and tells where a minimum is.
    place_bits = np.uint64(n.bit_length())
    keys = hashes >> place_bits << place_bits | np.arange(n, dtype=np.uint64)
    least, width = keys, 1
    while width < _WIDTH:
        step = min(width, _WIDTH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    centres = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    centres = centres[np.append(True, centres[1:] != centres[:-1])]
    # Ancestors in the Cartesian tree have larger windows, so they are all here.
    values = keys[centres]
    edges = np.concatenate([[-1], centres, [n]])
    left = edges[_nearest_smaller(values)] + 1
    right = edges[len(centres) + 1 - _nearest_smaller(values[::-1])[::-1]] - 1
    inside = tokens[centres] != 0
    return centres[inside], left[inside], right[inside]


def _nearest_place(order: np.ndarray, ranked: np.ndarray, token: np.generic, place: int) -> int:
    """Where ``token`` stands closest to ``place``.  ``order`` sorts the tokens
    into ``ranked``."""
    found = order[np.searchsorted(ranked, token):np.searchsorted(ranked, token, "right")]
    return int(found[np.abs(found - place).argmin()])


def matching_parts(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """First and last place in ``a`` and in ``b``, and similarity, of the parts of
    ``a`` that ``b`` has too at about the same place.

    A common token gains a point and another one loses four, so the run of
    tokens with the most points has at most a fifth of others.
    """
    known = np.isin(a, b)
    order = np.argsort(b, kind="stable")
    ranked = b[order]
    parts = [(0, len(a))]
    while parts:
        start, end = parts.pop()
        if end - start < _WIDTH:
            continue
        points = np.append(0, np.cumsum(np.where(known[start:end], 1, -4)))
        low = np.minimum.accumulate(points)
        last = int(np.argmax(points - low))
        first = int(np.argmin(points[:last + 1]))
        if last - first < _WIDTH:
            continue
        first, last = start + first, start + last
        parts += [(start, first), (last, end)]
        # Both begin and end with common tokens.  A token may occur elsewhere too.
        ends = sorted(_nearest_place(order, ranked, a[at], at) for at in (first, last - 1))
        other = b[ends[0]:ends[1] + 1]
        mine = a[first:last]
        common = len(np.intersect1d(mine, other))
        similarity = common / len(np.union1d(mine, other))
        if similarity >= MIN_SIMILARITY:
            yield first, last - 1, *ends, similarity


def _compare(pairs: DataFrame) -> DataFrame:
    names = ["doc_id", "start_word", "end_word", "other_id", "other_start_word", "other_end_word",
             "similarity"]

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for doc_id, a_from, a, other_id, b_from, b, spans in zip(*batch.columns, strict=True):
                a, b, a_from, b_from = a.values.to_numpy(), b.values.to_numpy(), a_from.as_py(), b_from.as_py()
                parts = set()
                for start, end, other_start, other_end in {tuple(s.values()) for s in spans.as_py()}:
                    parts |= {
                        (start + first, start + last + TOKEN_WORDS - 1, other_id.as_py(),
                         other_start + other_first, other_start + other_last + TOKEN_WORDS - 1, similarity)
                        for first, last, other_first, other_last, similarity in matching_parts(
                            a[start - a_from:end + 1 - a_from],
                            b[other_start - b_from:other_end + 1 - b_from])}
                found += [(doc_id.as_py(), *part) for part in parts]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    return pairs.select("doc_id", "start", "tokens", "other_id", "other_start", "other_tokens", "spans").mapInArrow(
        compare, "doc_id long, start_word long, end_word long, other_id long, other_start_word long, "
                 "other_end_word long, similarity double")


def _windows(docs: DataFrame) -> DataFrame:
    """``key``, the smallest hash, and where its window lies in the document."""
    fields = ["key", "which", "doc_id", "centre", "before", "after"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def windows_of(doc_ids: list[int], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        starts = np.cumsum([0, *map(len, texts)])
        tokens = np.concatenate(texts)
        for which in range(HASHES):
            centre, left, right = compact_windows(tokens, which)
            doc = np.searchsorted(starts, centre, "right") - 1
            key = (tokens[centre] * _MULTIPLIERS[TOKEN_WORDS + which]).view(np.int64)
            columns = [key, np.full(len(key), which), np.array(doc_ids)[doc], centre - starts[doc],
                       centre - left, right - centre]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c).cast(t) for c, t in zip(columns, kinds, strict=True)], fields)

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(*batch.columns, strict=True):
                tokens = tokens_of(text.as_py())
                if len(tokens) < _WIDTH:
                    continue
                doc_ids.append(doc_id.as_py())
                texts += [np.append(tokens, np.uint64(0))]
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield from windows_of(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                yield from windows_of(doc_ids, texts)

    return docs.mapInArrow(find, "key long, which int, doc_id long, centre int, before int, after int")


def _shared(windows: DataFrame) -> DataFrame:
    """Windows whose key several documents have, and ``other_id``, the first of them."""
    # Spark splits a very common key in a join only if neither side is aggregated
    # in the same stage, so aggregates are written first, here and below.
    keys = materialize(
        windows.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id"))
        .filter("other_id < last_id").drop("last_id"), "keys")
    return windows.join(keys, "key")


def _candidates(shared: DataFrame) -> DataFrame:
    """``doc_id, start, end, other_id, other_start, other_end`` in tokens."""
    first = materialize(
        shared.filter("doc_id = other_id").groupBy("key")
        .agg(F.min(F.struct("centre", "before", "after")).alias("other")), "first")
    aligned = (shared.filter("doc_id > other_id").join(first, "key")
               .withColumn("before", F.least("before", "other.before"))
               .withColumn("after", F.least("after", "other.after"))
               .filter(F.col("before") + F.col("after") + 1 >= _WIDTH)
               .withColumn("offset", F.col("other.centre") - F.col("centre")))
    # Alignments that differ by less than the shift share one of two bands.
    bands = F.array(*[F.floor((F.col("offset") + k * SHIFT) / (2 * SHIFT)) * 2 + k for k in (0, 1)])
    return (aligned.withColumn("band", F.explode(bands)).groupBy("doc_id", "other_id", "band")
            .agg(F.count_distinct("which").alias("hashes"),
                 F.min(F.col("centre") - F.col("before")).alias("start"),
                 F.max(F.col("centre") + F.col("after")).alias("end"),
                 F.min(F.col("centre") - F.col("before") + F.col("offset")).alias("other_start"),
                 F.max(F.col("centre") + F.col("after") + F.col("offset")).alias("other_end"))
            .filter(F.col("hashes") >= MIN_HASHES).drop("hashes", "band").distinct())


def _open_windows(shared: DataFrame, passages: DataFrame) -> DataFrame:
    """Windows whose key has no passage in some later document: ``doc_id``, and
    ``first`` and ``last``, where the stretches around the centre begin."""
    block = 64
    covered = passages.select(
        "doc_id", "start_word", "end_word",
        F.explode(F.sequence(F.floor(F.col("start_word") / block), F.floor(F.col("end_word") / block)))
        .alias("block"))
    open_keys = materialize(
        shared.filter("doc_id > other_id").withColumn("block", F.floor(F.col("centre") / block)).alias("w")
        .join(covered.alias("c"), F.expr(
            "w.doc_id = c.doc_id AND w.block = c.block AND w.centre BETWEEN c.start_word AND c.end_word"),
            "left_anti")
        .select("key").distinct(), "open_keys")
    return shared.join(open_keys, "key").select(
        "doc_id", (F.col("centre") - F.least("before", F.lit(_WIDTH - 1))).alias("first"),
        (F.col("centre") + F.least("after", F.lit(_WIDTH - 1)) - _WIDTH + 1).alias("last"))


def _stretches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, doc_id, at`` of all stretches of the passage length that lie in
    windows of enough hash functions.  One key stands for all tokens of the
    stretch, another for its two ends, which an edit between them leaves alone."""
    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for doc_id, text, spans in zip(*batch.columns, strict=True):
                tokens = tokens_of(text.as_py())
                n = max(len(tokens) - _WIDTH + 1, 0)
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, np.minimum(spans.values.field("first").to_numpy(), n), 1)
                np.add.at(edges, np.minimum(spans.values.field("last").to_numpy() + 1, n), -1)
                at = np.flatnonzero(np.cumsum(edges)[:n] >= MIN_HASHES)
                sums = np.append(np.uint64(0), np.cumsum(tokens))
                whole = sums[at + _WIDTH] - sums[at]
                ends = tokens[at] * _MULTIPLIERS[0] + tokens[at + _WIDTH - 1] * _MULTIPLIERS[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(whole, ends).view(np.int64)),
                     pa.array(np.full(2 * len(at), doc_id.as_py())),
                     pa.array(np.append(at, at).astype(np.int32))], ["key", "doc_id", "at"])

    spans = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (docs.join(spans, "doc_id").select("doc_id", "text", "spans")
            .mapInArrow(find, "key long, doc_id long, at int"))


def _stretch_candidates(stretches: DataFrame) -> DataFrame:
    """As ``_candidates``, from stretches that an earlier document has too."""
    first = materialize(
        stretches.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("other"),
                                     F.max("doc_id").alias("last_id"))
        .filter("other.doc_id < last_id").drop("last_id"), "first")
    end = F.max("at") + _WIDTH - 1
    return (stretches.join(first, "key").filter("doc_id > other.doc_id")
            .groupBy("doc_id", F.col("other.doc_id").alias("other_id"),
                     (F.col("other.at") - F.col("at")).alias("offset"))
            .agg(F.min("at").alias("start"), end.alias("end"))
            .withColumn("other_start", F.col("start") + F.col("offset"))
            .withColumn("other_end", F.col("end") + F.col("offset")).drop("offset"))


def _not_linked(found: DataFrame, passages: DataFrame) -> DataFrame:
    """Candidates without those whose two parts lie in passages that link both
    documents to the same earlier one, or to each other."""
    inside = F.expr(f"start >= start_word AND end + {TOKEN_WORDS - 1} <= end_word")
    through = found.join(
        passages.select("doc_id", F.col("other_id").alias("through"), "start_word", "end_word"),
        "doc_id").filter(inside).select(*found.columns, "through").distinct()
    also = (through.join(
        passages.select(F.col("doc_id").alias("other_id"), F.col("other_id").alias("through"),
                        F.col("start_word").alias("from_word"), F.col("end_word").alias("to_word")),
        ["other_id", "through"])
        .filter(f"other_start >= from_word AND other_end + {TOKEN_WORDS - 1} <= to_word"))
    linked = through.filter("through = other_id").select(found.columns).union(also.select(found.columns))
    return found.join(linked.distinct(), found.columns, "left_anti")


def _contents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, start, tokens`` of the part of each document that takes in all its
    candidates, and ``earlier``, whether it is the earlier document of a pair.

    Tokens are cut to 32 bits here, since only two documents at a time are compared.
    """
    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for doc_id, text, start, end, earlier in zip(*batch.columns, strict=True):
                tokens = tokens_of(text.as_py())[start.as_py():end.as_py() + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.array([start.as_py()], pa.int32()),
                     pa.array([tokens.astype(np.uint32).view(np.int32)], pa.list_(pa.int32())),
                     pa.array([earlier.as_py()])], ["doc_id", "start", "tokens", "earlier"])

    parts = (found.select("doc_id", "start", "end", F.lit(False).alias("earlier"))
             .union(found.select("other_id", "other_start", "other_end", F.lit(True)))
             .groupBy("doc_id").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                    F.max("earlier").alias("earlier")))
    return (docs.join(parts, "doc_id").select("doc_id", "text", "start", "end", "earlier")
            .mapInArrow(cut, "doc_id long, start int, tokens array<int>, earlier boolean")
            .dropDuplicates(["doc_id"]))


def _passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The candidates that are passages indeed."""
    contents = materialize(_contents(docs, found), "contents")
    earlier = (contents.filter("earlier").drop("earlier")
               .toDF("other_id", "other_start", "other_tokens"))
    pairs = found.groupBy("doc_id", "other_id").agg(
        F.collect_list(F.struct("start", "end", "other_start", "other_end")).alias("spans"))
    return _compare(pairs.join(earlier, "other_id").join(contents.drop("earlier"), "doc_id"))


@contextmanager
def _while_needed(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """``table`` written once, for tables about as large as the texts: this copy is
    deleted when the steps that read it have written their own results."""
    spark = table.sparkSession
    path = scratch_path(spark, name)
    table.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        store, folder = file_system(spark, path)
        store.delete(folder, True)


def shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start_word, end_word, other_id, other_start_word, other_end_word,
    similarity``: passages of at least 50 words whose five-word runs agree by 0.8
    or more with a passage of an earlier document.

    Words are numbered from 0 and the end is inclusive.  Documents that share a
    passage are linked to the first of them, or all to one with nearly the same
    passage, and perhaps to others, also where earlier documents hold its pieces.  Documents without an id,
    null texts and texts of fewer than 50 words have no passages; of rows with
    equal ids one is taken.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    with ExitStack() as first_pass:
        with _while_needed(_windows(docs), "windows") as windows:
            shared = first_pass.enter_context(_while_needed(_shared(windows), "shared"))
        passages = materialize(_passages(docs, materialize(_candidates(shared), "found")), "passages")
        stretches = _while_needed(_stretches(docs, _open_windows(shared, passages)), "stretches")
        stretches = first_pass.enter_context(stretches)
        found = materialize(_stretch_candidates(stretches), "found")
    more = materialize(_not_linked(found, passages), "found")
    return passages.union(_passages(docs, more)).distinct()


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of all documents that an earlier document holds."""
    return shared_passages(spark.read.parquet(f"{tables}/documents.parquet"))
