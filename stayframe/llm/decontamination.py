"""Documents that contain benchmark items, found by the five-word shingles that they share.

For each item, windows of as many words as the item has slide over a document. A window
counts once its shingles and the item's, each weighted by how often it occurs, are as
similar as asked.

An index knows the items of each shingle. Similarity needs a certain number of shared
shingles, so counting an item's shingles in a document tells which windows can be similar
enough. Only these are compared, which spares most text the work and loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.shared import Spans, mixed

SHINGLE = 5
CHUNK = 1 << 20  # bytes of text whose words are hashed at once
MATCH = "array<struct<item:int,start_word:int,n_words:int,similarity:double>>"

#: Kana and ideographs: scripts without spaces, where each character counts as a word.
_OWN_WORD = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af]")
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words: runs of letters, digits and non-ASCII characters, in lower case; single kana and ideographs."""
    parts = [(t if t.isascii() else _OWN_WORD.sub(r" \g<0> ", t)).lower().encode() for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    hashes = Spans(data).hashes(starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in parts]))
    return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mixed(out)


class ItemIndex:
    """Benchmark items by shingle."""

    def __init__(self, texts: tuple[str, ...]):
        words = word_hashes(list(texts))
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.shingles = [np.unique(shingle_hashes(w), return_counts=True) for w in words]
        every = np.concatenate([s for s, _ in self.shingles] + [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.items = np.repeat(np.arange(len(texts)), [len(s) for s, _ in self.shingles])[order]
        self.known, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.known >> np.uint64(42)] = True

    def shared(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``shingles``, item that has the shingle), by item, then place."""
        at = np.flatnonzero(self.seen[shingles >> np.uint64(42)])
        if not len(at):
            return at, at
        known = np.minimum(np.searchsorted(self.known, shingles[at]), len(self.known) - 1)
        same = self.known[known] == shingles[at]
        at, known = at[same], known[same]
        counts = self.first[known + 1] - self.first[known]
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items = self.items[np.repeat(self.first[known], counts) + offset]
        order = np.argsort(items, kind="stable")
        return np.repeat(at, counts)[order], items[order]

    def matches(self, words: np.ndarray, threshold: float) -> list[dict]:
        """For each item in a document its most similar window, if similar enough."""
        if len(words) < SHINGLE:
            return []
        shingles = shingle_hashes(words)
        places, items = self.shared(shingles)
        found = []
        bounds = np.flatnonzero(np.diff(items, prepend=-1, append=-1)) if len(items) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            item, hits = int(items[a]), places[a:b]
            width = int(min(self.lengths[item], len(words)))
            size = width - SHINGLE + 1
            # Twice the shared weight over both weights; a window shares no more than its hits.
            most = 2.0 / float(size + self.lengths[item] - SHINGLE + 1)
            if len(hits) * most < threshold - 1e-9:
                continue
            starts = np.arange(max(0, hits[0] - size + 1), min(hits[-1], len(words) - width) + 1)
            bound = (np.searchsorted(hits, starts + size) - np.searchsorted(hits, starts)) * most
            best, place = 0.0, 0
            # The most promising windows first: the rest can't be better once their bound is lower.
            for w in np.argsort(-bound, kind="stable").tolist():
                if bound[w] < threshold - 1e-9 or bound[w] <= best:
                    break
                alike = self._similarity(shingles[starts[w] : starts[w] + size], item)
                if alike > best:
                    best, place = alike, int(starts[w])
            if best >= threshold:
                found.append({"item": item, "start_word": place, "n_words": width, "similarity": best})
        return found

    def _similarity(self, window: np.ndarray, item: int) -> float:
        """Twice the weight that both have, over the weight of both."""
        mine, weights = np.unique(window, return_counts=True)
        theirs, others = self.shingles[item]
        _, a, b = np.intersect1d(mine, theirs, assume_unique=True, return_indices=True)
        return 2.0 * float(np.minimum(weights[a], others[b]).sum()) / float(len(window) + others.sum())


@lru_cache(maxsize=4)
def _index(texts: tuple[str, ...]) -> ItemIndex:
    return ItemIndex(texts)


def _matches(text: Column, items: tuple[str, ...], threshold: float) -> Column:
    """A column with the matches of ``items`` in ``text``."""

    @F.pandas_udf(MATCH)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = _index(items)
        for texts in batches:
            found, held, size = [], [], 0
            for text in texts:
                held.append(text or "")
                size += len(held[-1])
                if size >= CHUNK:
                    found += [index.matches(w, threshold) for w in word_hashes(held)]
                    held, size = [], 0
            if held:
                found += [index.matches(w, threshold) for w in word_hashes(held)]
            yield pd.Series(found, dtype=object)

    return find(text)


def _passes(benchmark: DataFrame, item_col: str, text_col: str, items_per_pass: int) -> Iterator[tuple[list, tuple[str, ...]]]:
    """The benchmark in parts of about ``items_per_pass`` items, which bounds what the driver and each task hold."""
    items = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[text_col].alias("text")).where("text is not null").distinct()
    parts = max(1, -(-items.count() // items_per_pass))
    for part in range(parts):
        rows = sorted(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect(), key=str)
        yield [r[0] for r in rows], tuple(r[1] for r in rows)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", threshold: float = 0.8, items_per_pass: int = 2000,
) -> DataFrame:
    """One row for each document and benchmark item in it: ``doc_id``, ``item_id``, and its most similar window.

    ``start_word`` and ``n_words`` place the window, ``similarity`` is 1 for a verbatim
    copy. Items of fewer than five words say nothing about a document and are not
    searched. Null texts match nothing; repeated documents are reported as often as they
    come, repeated items once.
    """
    item_type = dict(benchmark.dtypes)[item_col]
    found = []
    for ids, texts in _passes(benchmark, item_col, item_text_col, items_per_pass):
        hits = docs.select(docs[id_col].alias("doc_id"), F.explode(_matches(docs[text_col], texts, threshold)).alias("m"))
        names = F.array(*map(F.lit, ids)).cast(f"array<{item_type}>") if ids else F.array().cast(f"array<{item_type}>")
        found.append(hits.select("doc_id", F.get(names, F.col("m.item")).alias("item_id"), "m.start_word", "m.n_words", "m.similarity"))
    return reduce(DataFrame.union, found)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    threshold: float = 0.8, items_per_pass: int = 2000,
) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item. Documents without text stay."""
    for _, texts in _passes(benchmark, item_col, item_text_col, items_per_pass):
        docs = docs.where(F.size(_matches(docs[text_col], texts, threshold)) == 0)
    return docs
