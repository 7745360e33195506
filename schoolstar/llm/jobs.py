"""Ready-made jobs over a folder of training data: documents, labels, pages, embeddings and benchmark.

Each takes (spark, folder) and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstar.llm import (
    bpe, decontamination, languages, licenses, middles, ngrams, pages, pii, secrets, simhash, toxicity, vectors,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.pii_report(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secrets_report(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = docs.select("doc_id", "text", languages.held_out("doc_id").alias("held_out"))
    model = languages.learn_languages(docs.where(~languages.held_out("doc_id")))
    return languages.identify_languages(held, model, "held_out")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labels of three quarters of the documents."""
    labels = table(spark, folder, "labels").where(~languages.held_out("doc_id")).select("doc_id", "toxic")
    return toxicity.learn_toxicity(table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; 0.3 or more counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id", languages.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and its decoded text."""
    return bpe.encoding_report(table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.main_text(table(spark, folder, "pages"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as training text for filling in its middle."""
    return middles.fill_in_middle_report(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return ngrams.score_documents(table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))
