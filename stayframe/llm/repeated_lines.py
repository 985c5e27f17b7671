"""Removal of lines that many documents share, such as licence notices, menus and footers.

Lines are compared by a normalised key. All keys are hashed and counted over the whole
corpus; a key found in enough documents loses its lines everywhere but in one document.
Only hashes and positions are shuffled for that. The texts themselves move once, to meet
the positions of the lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.shared import cut_lineage

_SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["hash_a", "hash_b"]
_ROW = ["doc_id", "text_hash"]


def line_key(line: Column) -> Column:
    """The line without white space at both ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _LOWER)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """What is left of every document once lines that repeat across documents are gone.

    A key of at least ``min_length`` characters found in at least ``min_documents`` documents
    keeps its lines, all of them, in the document with the least id only. Columns: ``doc_id``;
    ``n_lines``, before removal; ``n_dropped``; ``kept``, the other lines joined by line feeds.

    A null or empty text is one empty line. Rows that share an id count as one document, and
    each is returned; rows without an id count as one document that comes after all others.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    lines = texts.select(*_ROW, F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = lines.select(*_ROW, "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_length)
    # Two hashes with different seeds: 128 bits keep different lines apart in any corpus.
    hashed = cut_lineage(keyed.select(*_ROW, "position", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")))

    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    # Written before the join, which can then broadcast it or split a line that very many documents share over several tasks.
    shared = cut_lineage(
        hashed.groupBy(*_HASH).agg(documents.alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents).select(*_HASH, "keeper")
    )
    dropped = (
        hashed.join(shared, _HASH).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_set("position").alias("dropped"))
    )

    same = texts["doc_id"].eqNullSafe(dropped["id"]) & (texts["text_hash"] == dropped["hash"])
    # A one-element list makes the lines a column of their own, so that they are split once and not for each line picked.
    split = texts.join(dropped, same, "left").select(
        "doc_id", "text", "dropped", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines"))))
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(positions, lambda at: F.get("lines", at)), "\n")
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept"),
    )
