"""Corpus jobs over a folder of tables.

Each takes the session and the folder that holds ``documents.parquet`` and, where they are needed,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.byte_pairs import token_digests, tokenize
from cohortlens.llm.centroids import cluster_vectors
from cohortlens.llm.contamination import benchmark_leaks
from cohortlens.llm.jaccard_join import jaccard_groups
from cohortlens.llm.language import identify_languages
from cohortlens.llm.main_text import extract_main_text
from cohortlens.llm.pseudonyms import pseudonymise
from cohortlens.llm.quality_rules import filter_by_quality
from cohortlens.llm.ranked_search import top_documents
from cohortlens.llm.repeated_passages import cut_repeats
from cohortlens.llm.secrets import secret_spans
from cohortlens.llm.toxicity import toxicity
from cohortlens.plans.output import output_root

#: Session setting with the key of the pseudonyms; by its name Spark blackens it in logs.
PSEUDONYM_KEY = "cohortlens.pseudonyms.secret"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms.

    Without ``key`` the session's setting ``PSEUDONYM_KEY`` is used.  If that is unset, too, the run gets a random key
    that is kept nowhere: equal values stay linked within its result, but not with those of other runs.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY, None) or token_hex(32)
    return pseudonymise(table(spark, folder, "documents"), key)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    return token_digests(tokenize(table(spark, folder, "documents")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return jaccard_groups(table(spark, folder, "documents"), length=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best for every document whose id is divisible by 50."""
    documents = table(spark, folder, "documents")
    return top_documents(documents, documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=10)


def document_secrets(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Passwords, keys and tokens in every document.

    The ledger of scanned texts stays in the output folder as ``secret_ledger``, so that a later run scans new texts only.
    """
    return secret_spans(table(spark, folder, "documents"), f"{output_root(spark, folder, output_dir)}/secret_ledger")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = cut_repeats(table(spark, folder, "documents"), 200, lambda kept: F.sha2(kept, 256))
    return cut.withColumnRenamed("kept", "kept_sha256")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are toxic, with the probability found for it."""
    found = toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.where("flagged").select("doc_id", F.col("toxic").alias("probability"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, one of 40 found in five rounds, and how far it is from the centroid."""
    return cluster_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What every document's text is made of, and whether it is good enough to keep."""
    return filter_by_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
