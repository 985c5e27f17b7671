"""The text operators applied to the tables of a data directory, each with its production settings.

Every function takes the session and the directory and returns its result for the
whole ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import (
    collocations, decontamination, language_id, near_duplicates, packing, quality_model, quality_rules, repeated_lines, repeated_text, secret_scan, sharding,
    token_counts,
)
from stayframe.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(folds: int) -> Column:
    """A document's fold for held-out evaluation, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its place."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts of the pattern findings, a digest of them, and the places of all findings."""
    found = secret_scan.scan_documents(read_table(spark, data_dir, "documents"))
    patterns = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda findings: F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id", *map(count, patterns),
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(*patterns))), 256).alias("base_sha256"),
        listed("findings").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality score of every document; a third of the labels is held out."""
    held_out = _fold(3) == 1
    scored = quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return quality_rules.assess(read_table(spark, data_dir, "documents")).drop("cleaned")


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its slot there, for 40 shards of nearly equal size."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the labels is held out."""
    held_out = _fold(5) == 0
    found = language_id.identify_languages(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, a digest of the rest, and the rest as text."""
    left = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),  # a cut may fall inside a character
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document stand in another one too, and a digest of the text without them."""
    left = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of each language among those found 100 times or more."""
    phrases = collocations.collocations(read_table(spark, data_dir, "documents"), min_count=100)
    best = collocations.top_phrases(phrases, 2000)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
