"""Ready-to-run jobs over the text tables; each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hujan.llm import (common_lines, hard_negatives, html_text, language, mixing, near_duplicates, packing, repeats, spelling,
                       toxicity, vector_search)
from hujan.llm.storage import bounded, bounded_by, stored


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id; a null id is in none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Fit the classifier to labelled documents outside the held-out fold."""
    chosen = bounded(labels.where((_fold(5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic"),
                     "doc_id", toxicity.MAX_LABELLED)
    # The labels are bounded in number, so they can go to every task.
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "toxic")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of them held out from learning."""
    docs = _read(spark, base_dir, "documents")
    score = toxicity.scorer(*toxicity_model(docs, _read(spark, base_dir, "labels")))
    return (docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, base_dir, "pages")
    return (pages.select("page_id", "url", html_text.main_text_of(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences."""
    return packing.pack(_read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    docs = _read(spark, base_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))
    return mixing.allot(sized, "doc_id").select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _read(spark, base_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, on shingles of four words."""
    found = near_duplicates.near_duplicates(_read(spark, base_dir, "documents"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, with a quarter of them held out from learning."""
    docs = _read(spark, base_dir, "documents")
    known = docs.where((_fold(4) != 2) & F.col("lang").isNotNull())
    model = language.fit(bounded_by(known, "doc_id", "lang", language.MAX_LABELLED), "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return language.predict(docs.select("doc_id", held_out, "text"), "text", model).drop("text")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; the labels of every seventh are shifted by one."""
    vectors = _read(spark, base_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", shifted)
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def word_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frequent word with the far commoner word that it may be a misspelling of."""
    return spelling.spelling_forms(_read(spark, base_dir, "documents"))


def uncommon_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    left = common_lines.without_common_lines(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
