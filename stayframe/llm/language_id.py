"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that occur anywhere in a language's sample. The
better the language fits, the longer the phrases and the fewer of them: their number,
times the bits it takes to point into the sample, estimates the cross entropy. The
language with the lowest estimate wins.

A suffix automaton of each sample follows any substring of it one character at a time.
Texts are cut into blocks that all step through the automata together, so a batch takes
as many array operations as a block has characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
LETTERS = 250
CHUNK = 1 << 21  # characters parsed at once
UNKNOWN = "und"


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings; state 0 is the start, 0 also means none."""
    ways: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(ways)
        ways.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in ways[at]:
            ways[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = ways[at][symbol]
            if length[to] != length[at] + 1:
                copy = len(ways)
                ways.append(dict(ways[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and ways[at].get(symbol) == to:
                    ways[at][symbol] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    table = np.zeros((len(ways), width), np.int32)
    for state, onward in enumerate(ways):
        for symbol, to in onward.items():
            table[state, symbol] = to
    return table


class CrossParser:
    """The automata of all languages over a shared alphabet: 0 for what is no letter, 1 for rare letters."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        letters = _is_letter()
        counts = Counter()
        for _, text in samples:
            counts.update(p for p in _points(text).tolist() if letters[p])
        self.symbol = np.where(letters, np.uint8(1), np.uint8(0))
        for i, (point, _) in enumerate(counts.most_common(LETTERS)):
            self.symbol[point] = i + 2
        width = min(len(counts), LETTERS) + 2
        tables = [suffix_automaton(self.symbol[_points(text)].tolist(), width) for _, text in samples]
        self.starts = np.cumsum([0] + [len(t) for t in tables])[:-1]
        # One table for all: states are shifted, and a missing way leads to -1.
        self.table = np.concatenate([np.where(t > 0, t + s, -1) for t, s in zip(tables, self.starts)]).astype(np.int32)
        self.bits = np.array([np.log2(max(2, len(text))) for _, text in samples])

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language the bits its phrases take; and which texts have a letter."""
        symbols = [self.symbol[_points(t)] for t in texts]
        owner, blocks = [], []
        for i, s in enumerate(symbols):
            for at in range(0, len(s), BLOCK):
                owner.append(i)
                blocks.append(s[at : at + BLOCK])
        phrases = np.zeros((len(texts), len(self.languages)))
        if blocks:
            order = np.argsort([-len(b) for b in blocks], kind="stable")
            lengths = np.array([len(blocks[i]) for i in order])
            grid = np.zeros((BLOCK, len(blocks)), np.uint8)
            for column, i in enumerate(order):
                grid[: len(blocks[i]), column] = blocks[i]
            counts = np.ones((len(self.languages), len(blocks)), np.int32)
            state = np.repeat(self.starts[:, None], len(blocks), axis=1).astype(np.int32)
            for step in range(int(lengths[0])):
                active = int(np.searchsorted(-lengths, -step, "left"))  # blocks longer than ``step``
                symbol = grid[step, :active]
                to = self.table[state[:, :active], symbol]
                ended = to < 0
                counts[:, :active] += ended
                fresh = np.maximum(self.table[self.starts[:, None], symbol], self.starts[:, None])
                state[:, :active] = np.where(ended, fresh, to)
            np.add.at(phrases, np.array(owner)[order], counts.T)
        letter = np.array([bool((s > 0).any()) for s in symbols], bool)
        return phrases * self.bits, letter

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        costs, letter = self.costs(texts)
        best = costs.argmin(axis=1)
        ranked = np.sort(costs, axis=1)
        score = ranked[:, 1] / np.maximum(ranked[:, 0] + ranked[:, 1], 1) if costs.shape[1] > 1 else np.ones(len(texts))
        return [self.languages[b] if l else UNKNOWN for b, l in zip(best, letter)], np.where(letter, score, 0.0)


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def language_samples(docs: DataFrame, usable: Column, lang_col: str, documents: int, characters: int) -> tuple[tuple[str, str], ...]:
    """For each language the start of its sample documents put together: at most ``characters`` from ``documents`` texts."""
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(usable & F.col(lang_col).isNotNull() & F.col("text").isNotNull()).select("doc_id", F.col(lang_col).alias("lang"))
    chosen = known.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= documents).select("doc_id").distinct()
    rows = (
        docs.join(F.broadcast(chosen), "doc_id").where(F.col(lang_col).isNotNull())
        .select(F.col(lang_col).alias("lang"), "doc_id", F.substring("text", 1, characters).alias("text")).collect()
    )
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        texts[row.lang] = (texts.get(row.lang, "") + " " + row.text)[: characters + 1]
    return tuple((lang, text) for lang, text in sorted(texts.items()) if any(map(str.isalpha, text)))


def identify_languages(
    docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_documents: int = 40, sample_characters: int = 40_000,
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, by its text alone.

    Languages are learned from documents with a ``lang`` for which ``usable`` holds, from a
    sample of ``sample_documents`` texts and ``sample_characters`` characters each. Texts
    without a letter, null or not, are ``und`` with score 0, and so is everything if there is
    no sample. Among equally good languages the first by name wins.
    """
    renamed = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    samples = language_samples(renamed, usable, "lang", sample_documents, sample_characters)
    narrow = renamed.select("doc_id", "text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores = [], []
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < CHUNK:
                    size, end = size + len(texts[end]), end + 1
                found = _parser(samples).predict(texts[at:end]) if samples else ([UNKNOWN] * (end - at), np.zeros(end - at))
                names += found[0]
                scores += found[1].tolist()
                at = end
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return narrow.mapInArrow(identify, f"doc_id {dict(narrow.dtypes)['doc_id']}, lang_pred string, score double")
