"""Find benchmark items, and paraphrases of them, inside documents.

Latent semantic retrieval: a randomised singular value decomposition of the
TF-IDF weights of all passages gives each word a short vector.  Passages whose
vector sum points the same way as that of a benchmark item, or of a passage of
a long item, are candidates.  For these
the longest common subsequence of words decides, and for paraphrases also
whether the item's answer is there.

Documents are read once and kept as word hashes.  Word counts, decomposition
and search cover all of them.  The sums are made in Spark, and only matrices
whose size the parameters fix reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.session import materialize

#: Hashed words, dimensions of the latent space, words in a passage.
TERMS, RANK, PASSAGE = 1 << 14, 64, 32
#: Items of fewer words say too little to know a paraphrase of them.  They are
#: found where all their words stand in a row.
MIN_WORDS = 8
#: Runs of fewer words than this occur by chance, so such items are passed over.
MIN_EXACT_WORDS = 5
#: Items shorter than this are compared with half passages.
SHORT_ITEM = 24
MIN_COSINE = 0.55
#: A leak shares this much of the item in order, or less if the answer is there too.
COPY_SHARE, PARAPHRASE_SHARE, ANSWER_SHARE = 0.8, 0.6, 0.8
#: Benchmark items that are searched for in one pass over the documents.
BLOCK_ITEMS = 2000
#: Words, and bytes of text, that are worked on together.
CHUNK_WORDS, CHUNK_BYTES = 1 << 15, 1 << 20
#: The fit works on fewer words at once, so that its matrices stay in the cache.
FIT_WORDS = 1 << 11

_SENTENCE = re.compile(r"(?<=[.?!:])\s+|\n+")
# Letters, digits, the underscore and all bytes of other alphabets make words.
# Capital letters A to Z count as small ones.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
_BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)[
    np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Item:
    item_id: object
    words: np.ndarray
    answer: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def hash_words(texts: Sequence[str | bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words of all texts in a row, and where each text's
    words begin and, as the last entry, end.

    A word's hash is a polynomial of its bytes.  With a running sum of the
    terms it is the difference at the word's ends, moved back to its start.
    """
    data = [(t.encode("utf-8", "replace") if isinstance(t, str) else t) or b"" for t in texts]
    text = np.frombuffer(b"\n" + b"\n".join(data) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[text])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_BYTE_VALUE[text] * _powers(_BASE, len(text) - 1), dtype=np.uint64)
    back = _powers(pow(_BASE, -1, 1 << 64), len(text) - 1)
    words = (sums[ends - 1] - sums[starts - 1]) * back[starts]
    words = ((words ^ words >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)
    begins = np.cumsum([1, *(len(d) + 1 for d in data)])
    return words.astype(np.uint32), np.searchsorted(starts, begins)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.  Bit i of the state is 0 where
    the length grows with ``a[i]``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    state = full
    for word in b.tolist():
        if hit := places.get(word, 0) & state:
            state = (state + hit | state - hit) & full
    return len(a) - state.bit_count()


def _hashed(docs: DataFrame) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).cast(pa.large_binary())
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[
                texts.offset:texts.offset + len(texts) + 1])
            parts = np.cumsum(sizes) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                words, begins = hash_words(texts[start:end].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.Array.from_buffers(pa.binary(), end - start, [
                        None, pa.py_buffer((begins * 4).astype(np.int32)), pa.py_buffer(words)])],
                    ["doc_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, words binary"), "words")


def _documents(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
    for batch in rows:
        for doc_id, words in zip(batch.column(0), batch.column(1), strict=True):
            yield doc_id, np.frombuffer(words.as_buffer(), np.uint32)


def document_counts(hashed: DataFrame) -> tuple[float, np.ndarray]:
    """The number of documents, and of documents that hold each term."""
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(TERMS, np.int64)
        for _, words in _documents(rows):
            total += 1
            seen[np.unique(words % TERMS) if len(words) < 1000
                 else np.flatnonzero(np.bincount(words % TERMS))] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, TERMS)), pa.array(np.append(total, seen))], ["term", "n"])

    found = (hashed.mapInArrow(count, "term long, n long").filter("n > 0")
             .groupBy("term").agg(F.sum("n")).collect())
    seen = np.zeros(TERMS + 1)
    for term, n in found:
        seen[term] = n
    return seen[-1], seen[:-1]


def latent_space(hashed: DataFrame, weights: np.ndarray, seed: int = 0) -> np.ndarray:
    """Term vectors (terms by ``RANK``) from a one-pass randomised decomposition.

    With A the passages by their normalised TF-IDF weights and R random
    directions, the sums Y = A'AR are enough: Y (R'Y)^-1 Y' is close to A'A and
    has its leading singular vectors.  These are divided by their singular
    values, so that frequent topics don't drown the rest.
    """
    random = np.random.default_rng(seed).standard_normal((TERMS + 1, RANK)).astype(np.float32)
    padded = np.append(weights, np.float32(0))

    def project(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros((TERMS + 1, RANK)), np.zeros(TERMS + 1, np.int64)
        for terms in _chunks(rows):
            value = padded[terms].reshape(-1, PASSAGE)
            value = value / (np.sqrt(np.square(value).sum(axis=1, keepdims=True)) + 1e-9)
            # A small matrix of passages by the terms that they hold.
            held = np.flatnonzero(np.bincount(terms, minlength=TERMS + 1))
            number[held] = np.arange(len(held))
            row = np.repeat(np.arange(len(value)) * len(held), PASSAGE)
            passages = np.bincount(row + number[terms], value.ravel(), len(value) * len(held)).astype(
                np.float32).reshape(-1, len(held))
            total[held] += passages.T @ (passages @ random[held])
        used = np.flatnonzero(total[:TERMS].any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, j].astype(np.float32)) for j in range(RANK))],
            ["term", *(f"y{j}" for j in range(RANK))])

    columns = [f"y{j}" for j in range(RANK)]
    found = (hashed.mapInArrow(project, "term long, " + ", ".join(f"{c} float" for c in columns))
             .groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
    sums = np.zeros((TERMS, RANK))
    if found.num_rows:
        sums[found.column("term").to_numpy()] = np.column_stack(
            [found.column(c).to_numpy() for c in columns])
    core = random[:TERMS].T @ sums
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    keep = values > max(values.max(), 0) * 1e-6
    root = sums @ (vectors[:, keep] / np.sqrt(values[keep]))
    left, singular, _ = np.linalg.svd(root, full_matrices=False)
    keep = singular > singular.max(initial=0) * 1e-6
    return (left[:, keep] / singular[keep]).astype(np.float32)


def _chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Terms of the passages of many documents in a row.  The last passage of a
    document is filled up with the number ``TERMS``."""
    held: list[np.ndarray] = []
    size = 0
    for _, words in _documents(rows):
        for at in range(0, len(words), FIT_WORDS):
            part = (words[at:at + FIT_WORDS] % TERMS).astype(np.int64)
            held += [part, np.full(-len(part) % PASSAGE, TERMS)]
            size += len(part)
            if size >= FIT_WORDS:
                yield np.concatenate(held)
                held, size = [], 0
    if size:
        yield np.concatenate(held)


def read_items(rows: list) -> list[Item]:
    """Items of enough words, from rows of ``item_id, text``.  The answer is the
    last sentence."""
    items = []
    for item_id, text in rows:
        sentences = [w for s in _SENTENCE.split(text or "") if len(w := hash_words([s])[0])]
        if sum(map(len, sentences)) >= MIN_EXACT_WORDS:
            items.append(Item(item_id, np.concatenate(sentences), sentences[-1]))
    return items


def exact_runs(items: list[Item], words: np.ndarray) -> Iterator[tuple[Item, int]]:
    """The items whose words stand in a row in ``words``, and where first."""
    firsts = np.array([item.words[0] for item in items], np.uint32)
    starts = np.flatnonzero(np.isin(words, firsts)) if items else []
    for item in items if len(starts) else []:
        at = starts[(words[starts] == item.words[0]) & (starts + len(item.words) <= len(words))]
        for n, word in enumerate(item.words[1:], 1):
            at = at[words[at + n] == word]
        if len(at):
            yield item, int(at[0])


def query_parts(words: np.ndarray) -> list[np.ndarray]:
    """The item as a whole and, if it is longer than a passage, each passage of
    it: one passage of a document resembles a long item too little."""
    last = len(words) - PASSAGE
    return [words, *(words[at:at + PASSAGE] for at in [*range(0, last, PASSAGE), last] if last > 0)]


class _Search:
    """Finds a fixed set of items in documents."""

    def __init__(self, items: list[Item], vectors: np.ndarray):
        self.items, self.vectors = items, np.vstack([vectors, np.zeros_like(vectors[:1])])
        parts = [(n, part) for n, item in enumerate(items) for part in query_parts(item.words)]
        #: The item that each query stands for.
        self.owner = np.array([n for n, _ in parts])
        long = np.array([len(i.words) >= SHORT_ITEM for i in items], bool)[self.owner]
        #: Passage length, step and the queries that it serves, a bounded number at once.
        self.scales = [(width, width // 4, served[at:at + BLOCK_ITEMS])
                       for width, is_long in ((PASSAGE, True), (PASSAGE // 2, False))
                       for served in [np.flatnonzero(long == is_long)]
                       for at in range(0, len(served), BLOCK_ITEMS)]
        queries = np.array([vectors[part % TERMS].sum(axis=0) for _, part in parts])
        self.queries = queries / (np.linalg.norm(queries, axis=1, keepdims=True) + 1e-9)
        self.holds = np.zeros((len(items), TERMS + 1), bool)
        for n, item in enumerate(items):
            self.holds[n, item.words % TERMS] = True
        self.needed = np.array([len(i.words) for i in items]) * PARAPHRASE_SHARE * 0.8

    def candidates(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """Documents and items, and the passages, from and to, that resemble them."""
        held, origin, size = [], [], 0
        for n, words in enumerate(docs):
            for at in range(0, len(words), CHUNK_WORDS):
                # Passages that begin here may reach into the next part.  Behind
                # it are words without a vector, so no passage spans two parts.
                part = (words[at:at + CHUNK_WORDS + PASSAGE] % TERMS).astype(np.int64)
                held += [part, np.full(-len(part) % 8 + PASSAGE, TERMS)]
                origin.append((size, n, at))
                size += len(part) + len(held[-1])
                if size >= CHUNK_WORDS:
                    yield from self._resembling(np.concatenate(held), np.array(origin))
                    held, origin, size = [], [], 0
        if size:
            yield from self._resembling(np.concatenate(held), np.array(origin))

    def _resembling(self, terms: np.ndarray, origin: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        sums = sum(self.vectors[terms[i::4]] for i in range(4))
        width = 4
        while width < PASSAGE:
            sums = sums[:-(width // 4)] + sums[width // 4:]
            width *= 2
            for wanted, stride, served in self.scales:
                if wanted != width:
                    continue
                passages = sums[::stride // 4]
                length = np.sqrt(np.einsum("ij,ij->i", passages, passages))
                place, query = np.nonzero(
                    passages @ self.queries[served].T >= MIN_COSINE * length[:, None] + 1e-9)
                # Several queries of an item may resemble one passage.
                place, item = np.divmod(
                    np.unique(place * len(self.items) + self.owner[served[query]]), len(self.items))
                # The words that a passage shares with an item bound their subsequence.
                for part in range(0, len(place), 1 << 14):
                    p, i = place[part:part + (1 << 14)] * stride, item[part:part + (1 << 14)]
                    shared = self.holds[i[:, None], terms[p[:, None] + np.arange(width)]].sum(axis=1)
                    close = np.flatnonzero(shared >= np.minimum(self.needed[i], width * PARAPHRASE_SHARE * 0.8))
                    start, doc, at = origin[np.searchsorted(origin[:, 0], p[close], "right") - 1].T
                    begin = at + p[close] - start
                    yield from zip(doc.tolist(), i[close].tolist(), begin.tolist(),
                                   (begin + width).tolist(), strict=True)

    def leaks(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, float, float, int]]:
        """Document, item, share of it in order, share of its answer, and where, at best."""
        best: dict[tuple[int, int], tuple[float, float, int]] = {}
        for doc, i, start, end in self.candidates(docs):
            item, known = self.items[i], best.get((doc, i), (0.0, 0.0, 0))
            if known[0] == 1:
                continue
            near = docs[doc][max(0, start - len(item.words)):end + len(item.words)]
            share = common_subsequence(item.words, near) / len(item.words)
            if share < PARAPHRASE_SHARE:
                continue
            answer = common_subsequence(item.answer, near) / len(item.answer)
            if share >= COPY_SHARE or answer >= ANSWER_SHARE:
                best[doc, i] = max(known, (share, answer, -start))
        for (doc, i), (share, answer, start) in sorted(best.items()):
            yield doc, i, share, answer, -start


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share, answer_share, word``: each benchmark item that a
    document holds, how much of it and of its answer is there in order, and the
    word near which it starts.

    Repeated documents are searched alike.  Null and empty texts and items
    hold nothing.  Items of five to seven words are found by exact copies only,
    and shorter ones not at all.
    """
    spark = docs.sparkSession
    hashed = _hashed(docs)
    vectors = None
    doc_kind, item_kind = (df.schema[c].dataType.simpleString()
                           for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = (f"doc_id {doc_kind}, item_id {item_kind}, share double, answer_share double, "
              "word long")
    found = spark.createDataFrame([], schema)
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    for block in range(blocks):
        items = read_items(benchmark.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
            .select("item_id", "text").distinct().collect())
        if not items:
            continue
        if vectors is None:
            total, counts = document_counts(hashed)
            weights = np.log((1 + total) / (1 + counts)).astype(np.float32)
            vectors = latent_space(hashed, weights) * weights[:, None]
        found = found.union(_search(hashed, items, vectors, schema))
    return found


def _search(hashed: DataFrame, items: list[Item], vectors: np.ndarray, schema: str) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = [item for item in items if len(item.words) < MIN_WORDS]
        long = [item for item in items if len(item.words) >= MIN_WORDS]
        finder = _Search(long, vectors) if long else None
        for batch in rows:
            docs = [words for _, words in _documents(iter([batch]))]
            leaks = [(batch.column(0)[doc].as_py(), long[i].item_id, share, answer, word)
                     for doc, i, share, answer, word in (finder.leaks(docs) if finder else [])]
            leaks += [(batch.column(0)[doc].as_py(), item.item_id, 1.0, 1.0, word)
                      for doc, words in enumerate(docs) for item, word in exact_runs(short, words)]
            if leaks:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*leaks, strict=True)],
                                                 names)

    return hashed.mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.  Those without an id can't be
    told apart and are left out."""
    return docs.filter("doc_id is not null").join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
