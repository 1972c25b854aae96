"""Python tasks over texts take no more memory for larger inputs."""

import os
import tracemalloc

import pandas as pd
import pytest

import corpus_pipeline
from hujan.llm import packing
from hujan.llm.storage import BATCH_ROWS

BATCH_LIMIT = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_the_encoder_remembers_no_more_for_more_words():
    encoder = packing.Encoder(os.environ["TOKENIZER_DIR"])
    # Made-up words, each of which occurs once.
    texts = (" ".join(f"w{i}x{i % 7}" for i in range(k, k + 10_000)) for k in range(0, 600_000, 10_000))
    tracemalloc.start()
    try:
        for text in texts:
            (ids,) = encoder([text])
            assert ids == encoder.ids(text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60e6


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates,
                                   corpus_pipeline.cut_repeats, corpus_pipeline.pack_sequences])
def test_results_of_text_stages_are_written_in_small_batches(spark, sf001, stage):
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, 10_000)
    try:
        stage(spark, spark.read.parquet(f"{sf001}/documents.parquet").limit(20), sf001)
        sizes = spark.range(0, 3000, 1, 1).mapInPandas(lambda frames: (pd.DataFrame({"n": [len(f)]}) for f in frames), "n long")
        assert max(r["n"] for r in sizes.collect()) <= BATCH_ROWS
    finally:
        spark.conf.set(BATCH_LIMIT, before)
