"""Select documents with an ordinal regression on graded ratings.

A cumulative-link model: a document's score is a sum of weights shared by all
grades, one for each hashed word feature that it holds, and ordered thresholds
cut the score into grades, P(grade <= k) = logistic(threshold[k] - score).
The chance of a high grade decides what stays.

The fit uses a bounded sample of rated documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the hashed feature space, a power of two.
FEATURES = 1 << 18
#: At most so many rated documents take part in a fit.
SAMPLE_ROWS = 20_000
#: A feature takes part if its count among low grades is so many standard deviations off.
MIN_DEVIATION = 4.0
STEPS, RATE, SHRINK = 200, 0.1, 1e-5
#: The value of a feature that is present; small, since a text holds hundreds.
PRESENT = 0.1
#: Words whose features a worker remembers.
CACHE_WORDS = 200_000
SYMBOLS = "!?%&$#*|~^=+<>"


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= k) for each score (rows) and each grade but the highest."""
        return _logistic(self.thresholds[None, :] - scores[:, None])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _word_features(word: str) -> tuple[int, ...]:
    """The word without punctuation, its first letters, and its look.  The first
    letters catch inflected and compound forms."""
    core = word.lower().strip(".,;:'\"()" + SYMBOLS)
    tail = word[len(word.rstrip(SYMBOLS)):][-2:]
    look = f"{tail} {len(word) > 1 and word.isupper()}"
    return tuple(crc32(f"{kind} {part}".encode("utf-8", "replace")) % FEATURES
                 for kind, part in (("word", core), ("start", core[:4]),
                                    ("start", core[:6]), ("look", look)))


def featurizer(wanted: np.ndarray | None = None) -> Callable[[str | None], np.ndarray]:
    """A function from a text to the distinct features it holds, of those that
    are ``wanted``.  How often words repeat is a feature as well."""
    known: dict[str, tuple[int, ...]] = {}

    def features(text: str | None) -> np.ndarray:
        words = (text or "").split()
        distinct = set(words)
        found: set[int] = set()
        for word in distinct:
            own = known.get(word)
            if own is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                own = _word_features(word)
                if wanted is not None:
                    own = tuple(f for f in own if wanted[f])
                known[word] = own
            if own:
                found.update(own)
        if words:
            found.add(crc32(b"distinct %d" % (10 * len(distinct) // len(words))) % FEATURES)
        return np.fromiter(found, np.int32, len(found))

    return features


def _telling(features: np.ndarray, grades: np.ndarray, all_grades: np.ndarray, k: int) -> np.ndarray:
    """Features whose share of low grades is too far off for chance, for any
    cut between low and high."""
    seen = np.bincount(features, minlength=FEATURES)
    share = seen / max(1, len(all_grades))
    telling = np.zeros(FEATURES, bool)
    for cut in range(k - 1):
        low = np.bincount(features[grades <= cut], minlength=FEATURES)
        rows = (all_grades <= cut).sum()
        spread = rows * share * (1 - share) * (1 - rows / max(1, len(all_grades)))
        telling |= np.abs(low - rows * share) >= MIN_DEVIATION * np.sqrt(spread + 0.25)
    return telling


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Maximum likelihood with a small penalty, by gradient steps.  The steps
    move the first threshold and the logarithms of the gaps above it, so the
    thresholds keep their order even if a grade is missing.

    ``texts`` holds each text's distinct features.  Without texts all weights
    are 0 and the thresholds spread evenly.
    """
    n, k = len(texts), n_grades
    weights = np.zeros(FEATURES)
    thresholds = np.linspace(-2, -1, k - 1)
    if not n:
        return OrdinalModel(weights, thresholds)
    row = np.repeat(np.arange(n, dtype=np.int32), [len(t) for t in texts])
    features = np.concatenate(texts)
    wanted = np.flatnonzero(_telling(features, grades.astype(np.int8)[row], grades, k))
    number = np.full(FEATURES, -1, np.int32)
    number[wanted] = np.arange(len(wanted))
    keep = number[features] >= 0
    row, column = row[keep], number[features[keep]]

    params = np.concatenate([np.zeros(len(wanted)), thresholds[:1], np.log(np.diff(thresholds))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        w, gaps = params[:len(wanted)], np.exp(params[len(wanted) + 1:])
        cuts = params[len(wanted)] + np.append(0, np.cumsum(gaps))
        score = PRESENT * np.bincount(row, weights=w[column], minlength=n)
        upper = np.where(grades < k - 1, _logistic(np.append(cuts, 0)[grades] - score), 1.0)
        lower = np.where(grades > 0, _logistic(np.append(0, cuts)[grades] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        pull = np.array([down[grades == g + 1].sum() - up[grades == g].sum() for g in range(k - 1)])
        gradient = np.concatenate([
            PRESENT * np.bincount(column, weights=(up - down)[row], minlength=len(wanted)) / n
            + SHRINK * w,
            np.cumsum(pull[::-1])[::-1] / n * np.append(1, gaps)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params = params - RATE * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights[wanted] = params[:len(wanted)]
    return OrdinalModel(weights, params[len(wanted)] + np.append(
        0, np.cumsum(np.exp(params[len(wanted) + 1:]))))


def train_on_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int,
                     sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on ``ratings`` (``doc_id, grade``, grades from 0 up), or on
    ``sample_rows`` of them drawn by a hash of the id.

    The sample has a fixed bound, so it can be broadcast and its features can
    be fitted in one place.  Ratings that are null, out of range or of unknown
    documents don't count; of several for one document the lowest does.
    """
    sample = (ratings.filter(F.col("grade").between(0, n_grades - 1))
              .groupBy("doc_id").agg(F.min("grade").cast("int").alias("_grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(featurizer())

    rated = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.col("_grade"), features("text").alias("_features"))).toArrow()
    lists = rated.column("_features").combine_chunks()
    return fit_ordinal([x.values.to_numpy(zero_copy_only=False) for x in lists],
                       rated.column("_grade").to_numpy().astype(np.int64), n_grades)


def rate(model: OrdinalModel, text: str | Column, tail: int) -> Column:
    """A struct with ``expected_grade`` and ``p_high``, the chance that the
    grade is ``tail`` or more.  A null or blank text is rated by the thresholds
    alone."""
    weights, thresholds = model.weights, model.thresholds

    @F.pandas_udf("expected_grade double, p_high double")
    def rated(texts: pd.Series) -> pd.DataFrame:
        features = featurizer(weights != 0)
        scores = np.array([PRESENT * weights[features(t)].sum() for t in texts])
        at_most = OrdinalModel(weights, thresholds).at_most(scores)
        return pd.DataFrame({"expected_grade": (1 - at_most).sum(axis=1),
                             "p_high": 1 - at_most[:, tail - 1]})

    return rated(text)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for poor ones, 2 for the rest."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def rate_documents(docs: DataFrame, model_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_rating``, from a model fitted on the labelled ``model_docs``."""
    model = train_on_ratings(model_docs, grades_from_labels(labels), n_grades=3)
    return docs.withColumn("_rating", rate(model, "text", tail=2))


def rate_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rate all documents and select those that are probably of the top grade,
    with their expected grade and the chance of the top grade."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rated = rate_documents(docs, docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return rated.select("doc_id", "_rating.*").filter("p_high >= 0.5")
