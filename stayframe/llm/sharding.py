"""Documents dealt into shards of nearly equal size by sampled splitters.

Rows are ordered by their text's hash. A sample in which large texts are likelier gives
boundaries that cut this order into ranges of about equal size; a range that turns out
overfull is sampled again and subdivided. Sizes are then summed within ranges, and each
shard takes an equal stretch of the whole. Copies of a text are neighbours and go to the
same shard, unless they are so many that keeping them together would make it too large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.llm.shared import cut_lineage

ROW_BYTES = 16
SAMPLED_PER_RANGE = 24


def _ranges(splitters: np.ndarray) -> Column:
    """The number of splitters (hash, row) at or below a row's own ``hash`` and ``row``."""
    hashes, rows = splitters

    @F.pandas_udf("int")
    def place(hash_: pd.Series, row: pd.Series) -> pd.Series:
        own, row = hash_.to_numpy(), row.to_numpy()
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        # Splitters within a hash that many rows share cut these by their row number.
        for start, end in set(zip(low[high > low].tolist(), high[high > low].tolist())):
            same = (low == start) & (high == end)
            low[same] = start + np.searchsorted(rows[start:end], row[same], "right")
        return pd.Series(low.astype(np.int32))

    return place("hash", "row")


def _draw(rows: DataFrame, spacing: float) -> np.ndarray:
    """Splitters about ``spacing`` bytes apart: quantiles of a sample in which a row's chance grows with its size."""
    chance = F.col("size") * (SAMPLED_PER_RANGE / spacing)
    drawn = F.pmod(F.xxhash64("row", F.lit(5)), F.lit(1 << 30)) < chance * (1 << 30)
    sample = rows.where(drawn).select("hash", "row").toPandas().sort_values(["hash", "row"])
    picked = sample.iloc[SAMPLED_PER_RANGE // 2 :: SAMPLED_PER_RANGE]
    # A hash that is picked once starts a range, so that its copies stay together; only very frequent ones are cut inside.
    frequent = picked["hash"].duplicated(keep=False)
    return np.array([picked["hash"], np.where(frequent, picked["row"], -1)], np.int64)


def split(rows: DataFrame, total: int, range_bytes: float) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters, and for each range its number of rows and bytes; no range is over twice ``range_bytes`` unless it is one row."""
    splitters = _draw(rows, range_bytes) if total > range_bytes else np.zeros((2, 0), np.int64)
    while True:
        placed = rows.withColumn("range", _ranges(splitters))
        sums = placed.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.max("size").alias("largest")).toPandas()
        sums = sums.set_index("range").sort_index()
        overfull = sums.index[(sums["bytes"] > 2 * range_bytes) & (sums["bytes"] - sums["largest"] > range_bytes)].tolist()
        more = _draw(placed.where(F.col("range").isin(overfull)), range_bytes / 2) if overfull else np.zeros((2, 0), np.int64)
        merged = np.unique(np.concatenate((splitters, more), axis=1), axis=1)
        if merged.shape == splitters.shape:
            return splitters, sums
        splitters = merged


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", rows_per_range: int = 500_000, tolerance: float = 0.05) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without gaps) of every row.

    ``size`` is the text's UTF-8 bytes plus 16; shards differ in size by little more than
    their largest text. All copies of a text share a shard if they are no larger than two of
    the largest texts or make up at most ``tolerance`` of a shard; more than that would
    make it clearly too large. A null text has no bytes. Repeated rows and null ids each get a
    slot of their own.

    The driver holds 24 sampled keys for each range, and a range holds about
    ``rows_per_range`` rows or a fourth of a shard, whichever is less.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = cut_lineage(
        docs.select(docs[id_col].alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"))
    ).withColumn("row", F.monotonically_increasing_id())
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(4 * shards, count // rows_per_range)
    splitters, sums = split(rows, total, max(1, total / ranges))
    before = (sums[["rows", "bytes"]].cumsum() - sums[["rows", "bytes"]]).reset_index()
    offsets = rows.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in before.itertuples(index=False)], "range int, rows_before long, bytes_before long"
    )

    # Copies go where their middle lies, which moves a shard's end by half their size at most: no more than the largest text may.
    whole = max(2 * int(sums["largest"].max()) if len(sums) else 0, tolerance * total / shards)
    ordered = Window.partitionBy("range").orderBy("hash", "row")
    copies = Window.partitionBy("range", "hash")
    placed = (
        rows.withColumn("range", _ranges(splitters)).join(F.broadcast(offsets), "range")
        .withColumn("rank", F.col("rows_before") + F.row_number().over(ordered) - 1)
        .withColumn("begins", F.col("bytes_before") + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("copied", F.when(F.count("*").over(copies) > 1, F.sum("size").over(copies)))
        .withColumn("begins", F.when(F.col("copied") <= whole, F.min("begins").over(copies) + F.col("copied") / 2).otherwise(F.col("begins")))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("begins") * shards / max(total, 1))).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "rank")
    )
    placed = cut_lineage(placed)
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
