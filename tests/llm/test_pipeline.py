"""Stages of the corpus pipeline on documents whose ids are missing or shared."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_whatever_their_ids(spark, scratch):
    rng = random.Random(5)

    def prose():
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(60))

    item, copied = prose(), prose()
    clean = [(i, prose(), "a") for i in (None, None, 1, 1, 2)] + [(3, copied, "a")]
    rows = [*clean, (None, copied, "a"), (4, copied, "a"), clean[2], (None, item, "a"), (1, item + " end", "a")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def sort(found):
        return sorted(map(tuple, found), key=str)

    unique = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert unique.columns == docs.columns
    assert sort(r for r in unique.collect() if item not in r.text) == sort(clean)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sort(kept.collect()) == sort(rows[:-2])
    # A single source is used once as a whole.
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(clean, docs.schema), scratch)
    assert sort(mixed.collect()) == sort(clean)


def test_shards_keep_the_training_order(spark, scratch):
    """The texts are numbers in training order, written to several files."""
    ordered = (spark.range(1000).selectExpr("id % 97 as doc_id", "cast(id as string) as text", "'a' as source")
               .repartitionByRange(7, "text").sortWithinPartitions("text"))
    ordered.write.parquet(f"{scratch}/mixed")
    texts = sorted(map(str, range(1000)))
    placed = corpus_pipeline.place_on_shards(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    placed.write.parquet(f"{scratch}/placed")
    for part in spark.read.parquet(f"{scratch}/placed").rdd.glom().collect():
        assert [(r.shard, r.position) for r in part] == sorted((r.shard, r.position) for r in part)
    found = placed.orderBy("position").collect()
    assert [r.position for r in found] == list(range(1000)) and [r.text for r in found] == texts


def test_pipeline(spark, scratch):
    """Good and bad texts, copies and a leak, made up for the test.  The mix uses
    every document of a single source."""
    rng = random.Random(7)

    def prose(words, n=60):
        return " ".join(rng.choice(words) + str(rng.randrange(400)) for _ in range(n))

    item = prose(["item"])
    rows = [(i, prose(["good", "fine"] if i % 4 else ["spam"]), "en", "a", 0) for i in range(400)]
    rows += [(1000, rows[1][1], "en", "a", 0), (1001, "good " + item, "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in found}
    assert not kept & {1000, 1001} and len({r.shard for r in found}) > 100
    good = {i for i in range(400) if i % 4}
    assert len(kept & good) > 0.95 * len(good) and len(kept - good) < 10
    assert sorted(r.position for r in found) == list(range(len(found)))
