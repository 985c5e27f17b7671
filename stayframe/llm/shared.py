"""What several text operators need: cutting lineage and reading a column's raw bytes."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A local session that names none gets a temporary one; a cluster must name a shared
    folder in ``spark.checkpoint.dir``.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files.

    Later steps then survive the loss of an executor without repeating the work before this point.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, for large tables of numbers: they take less room as Parquet."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def raw_texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A string column's values as UTF-8 bytes."""
    return batch.column(name).cast(pa.binary()).to_pylist()


_BASE = 0x2127599BF4325C37
_INVERSE = pow(_BASE, -1, 1 << 64)
_STRETCH = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    """The first ``_STRETCH`` powers of ``base`` modulo 2**64."""
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(_STRETCH - 1, base, np.uint64))), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Spans:
    """Polynomial hashes of any spans of a byte string, each in constant time; takes 8 bytes of memory for each of its bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for at in range(0, len(data), _STRETCH):
            part = data[at : at + _STRETCH].astype(np.uint64) + np.uint64(1)
            part *= _powers(_BASE)[: len(part)] * np.uint64(pow(_BASE, at, 1 << 64))
            np.cumsum(part, out=self.sums[at + 1 : at + 1 + len(part)])
            self.sums[at + 1 : at + 1 + len(part)] += self.sums[at]
        self.far = np.array([pow(_INVERSE, at, 1 << 64) for at in range(0, len(data) + 1, _STRETCH)], np.uint64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * _powers(_INVERSE)[starts % _STRETCH]
        return mixed(found if len(self.far) == 1 else found * self.far[starts // _STRETCH])


def join_counted(many: DataFrame, few: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Inner join of ``many`` with the one row that ``few`` has for a key, however unevenly the keys are spread.

    ``count_col`` says how many rows of ``many`` have the key. A key with a thousandth of
    them or more would load one task: as there are at most a thousand such keys, their rows
    are broadcast, and the rows they meet are not shuffled.
    """
    few = stored(few)
    total = few.agg(F.sum(count_col)).first()[0] or 0
    frequent = F.col(count_col) * 1000 >= total
    hot, others = F.broadcast(few.where(frequent).drop(count_col)), few.where(~frequent).drop(count_col)
    return many.join(hot, keys).unionByName(many.join(hot.select(keys), keys, "left_anti").join(others, keys))
