"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when they differ in at most ``max_distance`` bits, and linked documents form
groups. The search is exact and never compares all pairs:

* Equal fingerprints are merged first, so copies cost one row.
* A vantage-point tree over a sample cuts Hamming space into shards: a node holds a
  vantage fingerprint and a radius; what lies within the radius goes inside, the rest
  outside. By the triangle inequality a fingerprint outside can only link to one inside
  if it lies within ``radius + max_distance``, so just this boundary layer is also
  copied inside. Every linked pair thus meets in some shard.
* Each shard is one task's work: the same tree goes on in memory down to small leaves,
  which are compared bit by bit.
* Balls too dense to be cut by any vantage point are linked through shared neighbours
  (see ``_dense_links``), spread over many tasks by neighbour.
* Shards return a spanning star per group, not pairs; stars are merged over shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.shared import cut_lineage, id_and_text, raw_texts

SEED = 42
LEAF = 96  # fingerprints compared with each other at the bottom of a tree
SAMPLED_PER_SHARD = 48
#: Fingerprints that the driver holds at most to grow the tree, 8 MB.
MOST_SAMPLED = 1 << 20
CHUNK = 1 << 15  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half the shingles' XXH64 values.

    A-Z are lower-cased, words are split at white space, a text of fewer words than a
    shingle is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit number."""
    narrow = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in raw_texts(batch)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return narrow.mapInArrow(score, f"doc_id {dict(narrow.dtypes)['doc_id']}, fingerprint long")


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _vantage(points: np.ndarray, max_distance: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius, of a few tried, that cut ``points`` best; None if no cut helps."""
    best = None
    for at in np.linspace(0, len(points) - 1, 5).astype(int):
        apart = np.bincount(_distance(points, points[at]), minlength=65 + max_distance).cumsum()
        inside, outside = apart[max_distance:], len(points) - apart[: len(apart) - max_distance]
        larger = np.maximum(inside, outside)
        radius = int(larger.argmin())
        if best is None or larger[radius] < best[0]:
            best = larger[radius], points[at], radius
    return best[1:] if best[0] <= 0.85 * len(points) else None


def plant(sample: np.ndarray, max_distance: int, leaf: int) -> list:
    """A vantage-point tree as nested lists ``[vantage, radius, inside, outside]``.

    A leaf is ``[share]``: 0 for an ordinary shard, else how many shards' worth of
    sampled fingerprints sit in a ball that no vantage point cuts.
    """
    if len(sample) <= leaf:
        return [0]
    cut = _vantage(sample, max_distance)
    if cut is None:
        return [len(sample) // leaf if len(sample) >= 3 * leaf else 0]
    apart = _distance(sample, cut[0])
    inside = plant(sample[apart <= cut[1] + max_distance], max_distance, leaf)
    return [int(cut[0]), cut[1], inside, plant(sample[apart > cut[1]], max_distance, leaf)]


def _route(tree: list, points: np.ndarray, max_distance: int, path: int = 1) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each leaf that gets any of ``points``: its number, its share, and those points."""
    if not len(points):
        return
    if len(tree) == 1:
        yield path, tree[0], points
        return
    vantage, radius, inside, outside = tree
    apart = _distance(points, np.uint64(vantage))
    yield from _route(inside, points[apart <= radius + max_distance], max_distance, 2 * path)
    yield from _route(outside, points[apart > radius], max_distance, 2 * path + 1)


def _masks(max_distance: int) -> np.ndarray:
    """All changes of up to half of ``max_distance`` bits."""
    flips = [c for n in range(max_distance // 2 + 1) for c in combinations(range(64), n)]
    return np.array([sum(1 << b for b in c) for c in flips], np.uint64)


def _dense_links(points: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every point to the first one that has the same neighbour.

    Two fingerprints differ in at most ``2 r`` bits exactly if some value lies within
    ``r`` bits of both, so grouping by these neighbours finds all links without pairs.
    """
    order = np.lexsort((points, neighbours))
    points, neighbours = points[order], neighbours[order]
    first = np.concatenate(([True], neighbours[1:] != neighbours[:-1]))
    return points, points[np.maximum.accumulate(np.where(first, np.arange(len(points)), 0))]


def _links(points: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked fingerprints of one shard, enough of them to connect each group."""
    stack = [points]
    while stack:
        held = stack.pop()
        if len(held) <= LEAF:
            near = np.triu(_distance(held[:, None], held[None, :]) <= max_distance, 1).nonzero()
            if len(near[0]):
                yield held[near[0]], held[near[1]]
            continue
        cut = _vantage(held, max_distance)
        if cut is None:
            masks, parts = _masks(max_distance), 1 + len(held) // 20_000
            for part in range(parts):  # a part of the neighbours at a time bounds the memory
                own, neighbours = [], []
                for mask in masks:
                    changed = held ^ mask
                    chosen = _mix(changed) % np.uint64(parts) == part
                    own.append(held[chosen])
                    neighbours.append(changed[chosen])
                yield _dense_links(np.concatenate(own), np.concatenate(neighbours))
            continue
        apart = _distance(held, cut[0])
        stack += [held[apart <= cut[1] + max_distance], held[apart > cut[1]]]


def _mix(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)


def _stars(points: np.ndarray, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge links into groups: each linked point with its group's least point."""
    points = np.unique(points)
    label = np.arange(len(points))
    for a, b in links:
        a, b = np.searchsorted(points, a), np.searchsorted(points, b)
        while True:
            x, y = label[a], label[b]
            if (x == y).all():
                break
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
    linked = label != np.arange(len(points))
    return points[linked], points[label[linked]]


def linked_fingerprints(distinct: DataFrame, max_distance: int = 2, shard_rows: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``max_distance`` bits.

    The tree that deals fingerprints out to shards is grown on the driver from a sample
    of 48 fingerprints for each ``shard_rows`` of them, 8 bytes each, and no more than
    ``MOST_SAMPLED``. Larger shards than that allows for are divided where they are searched.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    rows = distinct.count()
    shard_rows = max(shard_rows, rows * SAMPLED_PER_SHARD // MOST_SAMPLED)
    shards = -(-rows // shard_rows)
    sample = []
    if shards > 1:
        keep = F.pmod(F.xxhash64("fingerprint"), F.lit(shard_rows)) < SAMPLED_PER_SHARD
        sample = [r[0] for r in distinct.where(keep).collect()]
    tree = plant(np.array(sample, np.int64).view(np.uint64), max_distance, SAMPLED_PER_SHARD)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = _masks(max_distance)
        for batch in batches:
            for shard, share, points in _route(tree, np.asarray(batch.column(0)).view(np.uint64), max_distance):
                # Points of a dense ball go to one shard for each neighbour they have.
                for mask in masks if share else masks[:1]:
                    near = points ^ mask
                    part = (_mix(near) % np.uint64(max(1, share * len(masks)))).astype(np.int64)
                    columns = [part, near.view(np.int64), points.view(np.int64)]
                    same = [pa.array([str(shard)] * len(points)), pa.array([share > 0] * len(points))]
                    yield pa.RecordBatch.from_arrays(same + [pa.array(c) for c in columns], ["shard", "dense", "part", "neighbour", "point"])

    def search(shard: pa.Table) -> pa.Table:
        points = shard.column("point").to_numpy().view(np.uint64)
        if shard.column("dense")[0].as_py():
            links = iter([_dense_links(points, shard.column("neighbour").to_numpy().view(np.uint64))])
        else:
            links = _links(points, max_distance)
        a, b = _stars(points, links)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard string, dense boolean, part long, neighbour long, point long")
    return dealt.groupBy("shard", "part").applyInArrow(search, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked values: each value ``a`` with the least value ``b`` of its group.

    Alternates two star steps: every value passes its least neighbour to the larger
    neighbours, then to the smaller ones. The links become one star per group in a
    number of rounds that grows with the logarithm of a group's width. Least neighbours
    come from a grouped minimum, which Spark combines before the shuffle, so a value
    with very many links is no burden.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(small.union(least).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the least id of its group.

    A document without near duplicates is a group of its own. Null and empty texts have
    fingerprint 0 and group together. Repeated rows are returned as often as they come.
    A null id never names a group unless all ids of the group are null.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected(linked_fingerprints(distinct, max_distance)).select(F.col("a").alias("fingerprint"), F.col("b").alias("least"))
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("least", F.coalesce("least", "fingerprint"))
    named = rooted.groupBy("least").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(named, "least").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without the near duplicates: of each group only the document with the least id stays.

    Rows are told apart by id and text, so different texts under one id are judged each by
    its own group, and a row that is repeated as a whole stays once. Null ids come last.
    """
    row_key = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text"))
    groups = near_duplicates(docs.select(row_key.alias("key"), docs[text_col].alias("text")), "key", "text", shingle_words, max_distance)
    rows = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    marked = cut_lineage(rows.where("doc_id != first or n > 1"))
    repeated = marked.where("doc_id = first")
    kept = docs.join(marked, row_key == marked["doc_id"], "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, row_key == repeated["doc_id"], "left_semi").dropDuplicates([id_col, text_col]))
