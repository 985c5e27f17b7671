"""From raw documents to packed training sequences.

Five stages, each a function of the session, the documents left by the stage before and
the data directory: poor documents go, one of each group of near duplicates stays,
documents with benchmark items go, secrets are masked, and what is left is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from stayframe.llm.queries import vocabulary
from stayframe.llm.shared import shared_folder
from stayframe.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters that the text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that fail the rules, and documents that lose too much or fail as a whole."""
    return _recounted(quality_rules.keep_good(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the text."""
    return _recounted(secret_scan.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences that each hold the sources in their overall shares."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read again by the next.

    The files lie in a ``corpus-`` folder of the shared checkpoint folder. Whoever owns that folder clears it.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
