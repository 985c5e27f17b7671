"""The trie of all conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; the root is the empty one. Nearly all prefixes
of a large corpus belong to one conversation only, and a prefix that does can't be shared
further on either. A count-min sketch of all prefix digests finds them: it never counts too
low, so an estimate of one is proof. Those tails are worked out in the row where they stand.
Only the other prefixes are shuffled and grouped, exactly, whether or not they turn out to
be shared.

Each node belongs to its least conversation. What a conversation owns is then one path, from
the turn where it leaves all lesser conversations to its end, and sums over a subtree become
sums over the conversations that pass through its top. No step walks the trie level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.llm.shared import SPACES, cut_lineage, mixed

#: Turns are numbered within stretches of so many turn numbers, so that a very long conversation is not one task.
STRETCH = 1000
#: Rows of the sketch, each with a hash function of its own.
SKETCH_ROWS = 4
#: Builders of partial sketches and the most cells of a sketch row. They bound what is merged and broadcast, 64 MB at most.
SKETCH_TASKS, MOST_CELLS = 32, 1 << 24
_BLOCK = 1 << 16
_ROOT = bytes(16)


@dataclass
class PrefixTrie:
    """``nodes``, one row for each distinct prefix, and ``conversations``, each with the node it ends in."""

    nodes: DataFrame
    conversations: DataFrame


def _count(n: int) -> Column:
    return F.lit(n).cast("long")


def _running(turns: DataFrame, sums: dict[str, Column], order: list[str]) -> DataFrame:
    """Add running sums over each conversation's turns in order, and ``<name>_all``, the sum over the conversation.

    Sums run within stretches; only conversations of several stretches then add what came before.
    """
    key = ["conv_id", "stretch"]
    whole = Window.partitionBy(*key)
    so_far = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = turns.groupBy(*key).agg(*[F.sum(v).alias(f"_{n}") for n, v in sums.items()], F.count("*").alias("_rows"))
    conversation = Window.partitionBy("conv_id")
    before = conversation.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select(
        *key, F.count("*").over(conversation).alias("_stretches"),
        *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}_before") for n in sums],
        *[F.sum(f"_{n}").over(conversation).alias(f"_{n}_total") for n in sums],
    ).where("_stretches > 1").drop("_stretches")
    local = turns.select("*", *[F.sum(v).over(so_far).alias(n) for n, v in sums.items()], *[F.sum(v).over(whole).alias(f"{n}_all") for n, v in sums.items()])
    joined = local.join(offsets, key, "left")
    return joined.select(
        *turns.columns,
        *[(F.col(n) + F.coalesce(f"_{n}_before", F.lit(0))).alias(n) for n in sums],
        *[F.coalesce(f"_{n}_total", f"{n}_all").alias(f"{n}_all") for n in sums],
    )


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id``, ``position`` from 1, ``positions``, ``role`` and ``text``: every conversation's turns in order.

    Turns without a number come first; equal numbers are ordered by role, then text. A null
    role or text is empty.
    """
    plain = turns.select(
        turns[conv_col].alias("conv_id"), turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col], F.lit("")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"),
        F.coalesce(F.floor(turns[turn_col] / STRETCH), F.lit(-(1 << 62))).cast("long").alias("stretch"),
    ).where("conv_id IS NOT NULL")
    return _running(plain, {"position": F.lit(1)}, ["turn", "role", "text"]).select(
        "conv_id", "position", F.col("position_all").alias("positions"), "role", "text"
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: the digest of the prefix it ends, that of the prefix before, and the words up to either.

    A digest is the sum of 128-bit hashes of (position, role, text), so that it can be summed
    in stretches. The hashes are kept in four parts, whose sums can't overflow.
    """
    high, low = F.xxhash64(F.lit(1), "position", "role", "text"), F.xxhash64(F.lit(2), "position", "role", "text")
    part = lambda h, shift: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(0xFFFFFFFF))
    words = F.size(F.array_remove(F.split("text", f"{SPACES}+"), ""))
    hashed = cut_lineage(turns.select(
        "conv_id", "position", "positions", words.cast("long").alias("words"),
        part(high, 32).alias("a"), part(high, 0).alias("b"), part(low, 32).alias("c"), part(low, 0).alias("d"),
        F.floor(F.col("position") / STRETCH).alias("stretch"),
    ))
    parts = {f"{p}_sum": F.col(p) for p in "abcd"}
    summed = _running(hashed, parts | {"words_sum": F.col("words")}, ["position"])
    digest = lambda value: F.unhex(F.concat(*[F.lpad(F.hex(F.pmod(value(p), F.lit(1 << 32))), 8, "0") for p in "abcd"]))
    before = F.when(F.col("position") == 1, F.lit(_ROOT)).otherwise(digest(lambda p: F.col(f"{p}_sum") - F.col(p)))
    return summed.select(
        "conv_id", F.col("position").alias("depth"), (F.col("position") == F.col("positions")).alias("is_last"),
        digest(lambda p: F.col(f"{p}_sum")).alias("node"), before.alias("parent"),
        F.col("words_sum").alias("words"), (F.col("words_sum") - F.col("words")).alias("words_before"),
    )


def _cells(nodes: pd.Series, cells: int) -> Iterator[np.ndarray]:
    """For each row of the sketch the cells of the given digests."""
    digest = np.frombuffer(b"".join(nodes), ">u8").astype(np.uint64).reshape(-1, 2)
    for row in range(SKETCH_ROWS):
        yield (mixed(digest[:, 0] + np.uint64(row) * digest[:, 1]) % np.uint64(cells)).astype(np.int64)


def _count_min(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all prefix digests; counts stop at two, as only one and more than one differ."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            for row, at in zip(sketch, _cells(batch["node"], cells)):
                again = row[at] > 0
                row[at[again]] = 2
                found, counts = np.unique(at[~again], return_counts=True)
                row[found] = np.minimum(counts, 2)
        flat = sketch.ravel()
        for block in range(0, len(flat), _BLOCK):
            if flat[block : block + _BLOCK].any():
                yield pd.DataFrame({"block": [block], "counts": [flat[block : block + _BLOCK].tobytes()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(parts["counts"].iloc[0]), np.uint8)
        for counts in parts["counts"]:
            total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "counts": [total.astype(np.uint8).tobytes()]})

    schema = "block long, counts binary"
    merged = prefixes.select("node").coalesce(SKETCH_TASKS).mapInPandas(build, schema).groupBy("block").applyInPandas(merge, schema)
    sketch = np.zeros(SKETCH_ROWS * cells, np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.block : row.block + len(row.counts)] = np.frombuffer(row.counts, np.uint8)
    return sketch.reshape(SKETCH_ROWS, cells)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``alone`` and ``parent_alone``: whether the sketch proves that the prefix belongs to one conversation only."""
    cells = 1 << max(10, min(MOST_CELLS.bit_length() - 1, (2 * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(_count_min(prefixes, cells))

    @F.pandas_udf("boolean")
    def alone(nodes: pd.Series) -> pd.Series:
        return pd.Series(np.min([row[at] for row, at in zip(sketch.value, _cells(nodes, cells))], axis=0) == 1)

    # The root is not in the sketch: all conversations share it.
    return prefixes.select("*", alone("node").alias("alone"), (alone("parent") & (F.col("depth") > 1)).alias("parent_alone"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> PrefixTrie:
    """The trie of all prefixes of the conversations in ``turns``.

    ``conversations`` may name all conversations, where some have no turn at all; these
    belong to the root only. Turns are ordered as in :func:`numbered_turns`. Rows without a
    conversation id belong to no conversation and are left out.

    ``nodes`` has ``node``, a digest; ``conv_id``, the least conversation that begins with
    the prefix; ``depth``; ``parent_conv_id``, the same of the prefix one turn shorter, null
    at the root; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes of the subtree;
    and ``saved_words``, the words that need not be processed again where conversations share
    turns in the subtree, its top included. ``conversations`` has ``conv_id``, ``n_turns``
    and ``node``. Without any conversation both are empty.
    """
    prefixes = cut_lineage(_prefixes(numbered_turns(turns, conv_col, turn_col, role_col, text_col)))
    screened = cut_lineage(_screened(prefixes))
    ends = screened.where("is_last").select("conv_id", F.col("depth").alias("n_turns"), "node")
    if conversations is not None:
        named = conversations.select(conversations[conv_col].alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        ends = ends.union(named.join(ends, "conv_id", "left_anti").select("conv_id", _count(0), F.lit(_ROOT)))

    # Prefixes that more than one conversation may have, and the root, which all have.
    root = ends.select(
        "conv_id", _count(0).alias("depth"), (F.col("n_turns") == 0).alias("is_last"), F.lit(_ROOT).alias("node"),
        F.lit(None).cast("binary").alias("parent"), _count(0).alias("words"), _count(0).alias("words_before"),
    )
    open_prefixes = screened.where("not alone").select(root.columns).union(root)
    groups = cut_lineage(open_prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends"),
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("words_before").alias("words_before"),
    ))
    # A tail: the first prefix that the sketch proves to belong to one conversation, and all that follow.
    tails = screened.where("alone").select(
        "node", "conv_id", "depth", "parent", _count(1).alias("n_convs"), (~F.col("is_last")).cast("long").alias("n_children"),
        _count(1).alias("n_leaves"), _count(0).alias("saved_words"), "parent_alone", "words_before",
    )
    tail_tops = tails.where("not parent_alone")

    # What a conversation owns starts at its first own node; all words before stand in a lesser one.
    owned = (
        groups.select("conv_id", "words_before", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"))
        .union(tail_tops.select("conv_id", "words_before", _count(1)))
        .union(screened.where("is_last and not alone").select("conv_id", "words", _count(0)))
        .groupBy("conv_id").agg(F.min("words_before").alias("not_owned"), F.max("leaf").alias("leaf"))
    )
    saved = F.greatest(F.coalesce("not_owned", _count(0)) - F.col("words_before"), _count(0))
    sums = open_prefixes.join(owned, "conv_id", "left").groupBy("node").agg(
        F.sum(F.coalesce("leaf", _count(0))).alias("n_leaves"), F.sum(saved).alias("saved_words")
    )
    children = groups.select("parent").union(tail_tops.select("parent")).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    inner = groups.join(sums, "node").join(children, "node", "left").na.fill(0, ["n_children"])

    columns = ["node", "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_words"]
    parents = groups.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent that is in no group belongs to the same conversation alone.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    branches = inner.select(columns).union(tail_tops.select(columns)).join(parents, "parent", "left").withColumn("parent_conv_id", parent)
    local = tails.where("parent_alone").withColumn("parent_conv_id", F.col("conv_id"))
    result = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    return PrefixTrie(nodes=branches.select(result).union(local.select(result)), conversations=ends)
