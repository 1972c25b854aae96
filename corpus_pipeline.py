"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and works on all that the stage before
has kept; ``run`` writes every stage's result to the shared folder and reads it
back for the next. Results are computed when they are written, so stages that
work on texts in Python limit the session's batches for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan.llm import mixing, near_duplicates, packing, repeats, toxicity
from hujan.llm.queries import toxicity_model
from hujan.llm.storage import limit_batches, stored

# A passage of this many words that occurs again is taken out wherever it stands.
REPEATED_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the classifier calls toxic."""
    limit_batches(spark)
    score = toxicity.scorer(*toxicity_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    return docs.where(score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    limit_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take long repeated passages out of the texts; documents with nothing left go."""
    limit_batches(spark)
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    left = repeats.without_repeats(whole, depth=REPEATED_WORDS, unit="words")
    text = F.when(F.col("n_removed") > 0, F.decode("kept", "UTF-8")).otherwise(F.col("text"))
    left = left.withColumn("text", text).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares."""
    return mixing.repeated(docs, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048."""
    limit_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
