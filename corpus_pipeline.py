"""Documents to training tokens, in five stages.

``STAGES`` names them in order.  Each takes the session, the documents that the stage before it kept and the
folder of the other tables; all but the last return documents with the columns they came with.  ``run`` applies
them to the table ``documents`` and writes each result before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import shared_folder
from cohortlens.llm.byte_pairs import token_digests, tokenize
from cohortlens.llm.contamination import without_leaks
from cohortlens.llm.jaccard_join import without_near_copies
from cohortlens.llm.language import in_known_language
from cohortlens.llm.secrets import without_secrets


def language_identification(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are in a language at all."""
    return in_known_language(docs)


def near_copy_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares 80 % of its runs of five words."""
    return without_near_copies(docs, length=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no item of the table ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def secret_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets cut out of the text."""
    return without_secrets(docs)


def tokenization(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with their number and the digests of ids and decoded text."""
    tokenized = tokenize(docs)
    return token_digests(tokenized, F.col("token_ids"))


STAGES = [
    ("language identification", language_identification),
    ("near-copy removal", near_copy_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret removal", secret_removal),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``.

    Intermediate tables are written to a new folder of this run under ``spark.checkpoint.dir``, which a
    cluster must set.
    """
    written = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{k}")
        docs = spark.read.parquet(f"{written}/{k}")
    return docs
