from pyspark.sql import functions as F

import corpus_pipeline
from kassabok.llm.source_mix import mix_sources


def test_stages_keep_what_they_should(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_root)
        columns += ["mix_place"] if name == "source_mix" else []
        assert docs.columns == columns, name
        left = docs.count()
        assert 0.7 * count < left <= count, name
        count = left
    assert corpus_pipeline.run(spark, mid_root).count() == count


def test_own_columns_with_the_names_of_results_stay(spark, mid_root):
    names = ["slot", "place", "score", "lang_pred", "bytes", "fingerprint", "at", "doc", "component_id", "kept"]
    docs = spark.read.parquet(f"{mid_root}/documents.parquet").where("doc_id < 300")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, mid_root)
        added = ["mix_place"] if name == "source_mix" else []
        assert left.columns == docs.columns + added, name
        assert left.drop(*added).exceptAll(docs).isEmpty() and not left.isEmpty(), name
        assert stage(spark, docs.limit(0), mid_root).isEmpty(), name
    assert corpus_pipeline.tokens(spark, docs, mid_root).count() == docs.count()


def test_tokens_keep_the_order_of_the_mix(spark, mid_root, tmp_path):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    mixed = [r.doc_id for r in mix_sources(docs).orderBy("slot", "place", "doc_id").collect()]
    corpus_pipeline.mixed_sources(spark, docs, mid_root).write.parquet(str(tmp_path / "mixed"))
    tokens = corpus_pipeline.tokens(spark, spark.read.parquet(str(tmp_path / "mixed")), mid_root)
    assert [r.doc_id for r in tokens.collect()] == mixed
    tokens.write.parquet(str(tmp_path / "tokens"))
    stored = spark.read.parquet(str(tmp_path / "tokens"))
    assert [r.doc_id for r in stored.orderBy("slot", "place", "doc_id").collect()] == mixed


def test_tokens_follow_the_places_that_the_mix_gave(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet").where("doc_id < 100")
    # Places in falling order of doc_id, which no mix would give.
    turned = docs.withColumn("mix_place", F.struct((-F.col("doc_id")).alias("slot"), F.lit(0).cast("long").alias("place")))
    got = corpus_pipeline.tokens(spark, turned, mid_root).collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), reverse=True) and all(r.slot == -r.doc_id for r in got)
