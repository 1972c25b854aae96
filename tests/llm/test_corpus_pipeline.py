"""The pipeline's stages in turn, on a small and on an odd corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hujan.llm.storage import stored


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages_keep_the_columns_and_drop_only_what_they_name(spark, folder, request):
    base = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, base))
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0.6 * before <= docs.count() <= before, name
            before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_pass_on_columns_named_like_their_own(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 60")
    names = ["kept", "n_removed", "n_bytes", "size", "taken", "times", "document", "node", "key", "text_hash", "__copy", "__k", "epochs", "cut"]
    docs = stored(docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)]))
    for name, stage in corpus_pipeline.STAGES:
        docs, before = stored(stage(spark, docs, sf001)), docs
        if name != "packing":
            assert docs.columns == before.columns and docs.select(*names).distinct().count() == 1, name
    assert docs.count() > 0


def test_an_empty_corpus_passes_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001))
    assert docs.count() == 0
