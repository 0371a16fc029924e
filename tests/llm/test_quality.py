"""Ordinal quality model: held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from pointstream.llm.quality import (fit_ordinal, grades_from_labels, rate, rate_documents,
                                     train_on_ratings)


def test_held_out_documents_are_graded_right(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    grades = grades_from_labels(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0
    model = train_on_ratings(docs, grades.filter(~held), n_grades=3)
    assert (np.diff(model.thresholds) >= 0).all()
    rated = (docs.join(grades.filter(held), "doc_id")
             .select("grade", rate(model, "text", tail=2).alias("r")).select("grade", "r.*"))
    kept = {r.grade: r for r in rated.groupBy("grade").agg(
        F.avg((F.col("p_high") >= 0.5).cast("int")).alias("share"),
        F.avg("expected_grade").alias("mean")).collect()}
    assert kept[0].share < 0.05 and kept[1].share < 0.25 and kept[2].share > 0.98
    assert kept[0].mean < kept[1].mean < kept[2].mean


def test_odd_rows_and_labels(spark):
    # Made-up rude and plain texts.
    rows = [(i, f"you vile fool number {i}" if i % 2 else f"a calm note number {i}", "x")
            for i in range(200)]
    rows += [(1000, None, None), (1001, "", "x"), (1002, "calm " * 50_000, "x"), (None, "a calm note", "x"),
             (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    labels = spark.createDataFrame(
        [(i, 1, i % 2) for i in range(200)] + [(0, 1, 0), (None, 1, 0), (5, None, None), (999, 0, 0)],
        "doc_id long, quality int, toxic int")
    rated = rate_documents(docs, docs, labels)
    assert rated.drop("_rating").columns == docs.columns
    found = rated.select("doc_id", "text", "_rating.*").collect()
    assert len(found) == len(rows)
    assert all((r.p_high >= 0.5) == ("vile" not in (r.text or "")) for r in found if r.text)
    assert all(0 <= r.p_high <= 1 and 0 <= r.expected_grade <= 2 for r in found)
    assert rate_documents(docs.limit(0), docs, labels).count() == 0
    unlabelled = rate_documents(docs, docs, labels.limit(0)).select("_rating.p_high").distinct()
    assert [r.p_high > 0.5 for r in unlabelled.collect()] == [True]


def test_fit_without_rows():
    assert not fit_ordinal([], np.array([], int), 3).weights.any()
