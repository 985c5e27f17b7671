"""Fixed phrases: word sequences that occur together far more often than their parts would by chance.

Words become 64-bit ids, and a phrase the ids of its words side by side. Counts are kept in
counting quotient filters: an invertible permutation of the ids spreads phrases evenly, the
leading bits of the result (the quotient) are given by a phrase's place in the filter, and
all other bits (the remainder) are stored. Nothing is lost, so counts are exact and phrases
can be read back. Every task fills filters of its own; as they are sorted by the permuted
ids, those of the same range are merged across tasks.

Most sequences of two to five words are rare. A first pass over the texts counts all of them
in a table of fixed size, where several may share a cell. A cell never counts too low, so
sequences whose cell stays under the limit are rare for certain and don't enter the filters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.llm.shared import Spans, cut_lineage, mixed, raw_texts

#: Longest phrases, in words.
MOST_WORDS = 5
#: Cells of the first pass for each length. Their number bounds what is broadcast (one byte a cell). They screen well
#: while a cell gets fewer sequences than the least count asked for; beyond that, more rare sequences reach the filters.
SCREEN_CELLS = 1 << 23
#: Bytes of text worked on at once, and entries that a task's filters hold before they are handed on.
STRETCH, MOST_ENTRIES = 1 << 20, 1 << 20
_FULL = 255
_BLOCK = 1 << 16

# 0: part of a word, 1: between words, 2: between pieces, which phrases do not cross.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")], _KIND[list(b".,;:!?\n\x0b\x0c\r")] = 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = re.compile(rb"[ \t\n\x0b\x0c\r.,;:!?]")


class Words(NamedTuple):
    """Words of a stretch of text in order; the first ``seen`` were already given in the stretch before."""

    ids: np.ndarray
    joined: np.ndarray  # whether the word and the next one are in the same piece
    parts: np.ndarray  # the word's place in ``langs``
    langs: list[str]
    seen: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text(self, at: int) -> str:
        return self.data[self.starts[at] : self.ends[at]].tobytes().decode("utf-8", "replace")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    """The texts with their languages, in lists of about ``STRETCH`` bytes. Longer texts are cut between words."""
    parts, size = [], 0
    for rows in (batch.slice(at, 100) for batch in batches for at in range(0, batch.num_rows, 100)):
        for lang, text in zip(rows.column("lang").to_pylist(), raw_texts(rows)):
            text, at = text + b"\n", 0
            while at < len(text):
                room = at + STRETCH - size
                end = len(text) if room >= len(text) else _GAP.search(text, room).end()
                parts.append((lang, text[at:end]))
                size, at = size + end - at, end
                if size >= STRETCH:
                    yield parts
                    parts, size = [], 0
    if parts:
        yield parts


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """All words of the texts, ASCII letters in lower case. A word has another id in each language."""
    lang, tail, seen = "", b"", 0
    for parts in _parts(batches):
        parts = [(lang, tail), *parts]
        data = _LOWER[np.frombuffer(b"".join(text for _, text in parts), np.uint8)]
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff((kind == 0).astype(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        gaps = np.cumsum(kind == 2, dtype=np.int32)
        pieces = gaps[starts]
        langs = [name for name, _ in parts]
        part = np.searchsorted(np.cumsum([len(text) for _, text in parts]), starts, "right")
        ids = mixed(Spans(data).hashes(starts, ends) + np.array([xxhash.xxh64_intdigest(name) for name in langs], np.uint64)[part])
        yield Words(ids, pieces[1:] == pieces[:-1], part, langs, seen, data, starts, ends)
        # The last piece may go on in the next stretch: its last words are then needed again.
        seen = min(MOST_WORDS - 1, len(starts) - int(np.searchsorted(pieces, gaps[-1])))
        lang, tail = parts[-1][0], data[starts[-seen] :].tobytes() if seen else b""


def _spread(ids: np.ndarray) -> np.ndarray:
    """One number for each row of ids, which depends on all of them and their order."""
    total = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        total = mixed(total + column)
    return total


def permuted(ids: np.ndarray) -> np.ndarray:
    """Rows of word ids with the first replaced so that its leading bits depend on the whole row."""
    keys = ids.copy()
    keys[:, 0] += _spread(ids[:, 1:])
    return keys


def restored(keys: np.ndarray) -> np.ndarray:
    """The word ids that :func:`permuted` was given."""
    ids = keys.copy()
    ids[:, 0] -= _spread(keys[:, 1:])
    return ids


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys[:, 0], kind="stable")
    ordered = keys[order]
    new = (ordered[1:] != ordered[:-1]).any(axis=1)
    if (new & (ordered[1:, 0] == ordered[:-1, 0])).any():  # different phrases with the same first number
        order = np.lexsort(keys.T[::-1])
        ordered = keys[order]
        new = (ordered[1:] != ordered[:-1]).any(axis=1)
    first = np.flatnonzero(np.concatenate(([True], new)))
    return ordered[first], np.add.reduceat(counts[order], first)


def pack(keys: np.ndarray, counts: np.ndarray, range_bits: int) -> bytes:
    """A counting quotient filter of sorted distinct keys that share their first ``range_bits`` bits.

    It has about as many slots as keys. One bit a slot tells whether any key belongs there,
    one bit a key whether it is its slot's last; then come the remainders and the counts.
    """
    slot_bits = len(keys).bit_length()
    slots = (keys[:, 0] << np.uint64(range_bits)) >> np.uint64(64 - slot_bits)
    used = np.zeros(1 << slot_bits, bool)
    used[slots] = True
    last = np.append(slots[1:] != slots[:-1], True)
    known = range_bits + slot_bits
    rest = keys.copy()
    rest[:, 0] &= np.uint64((1 << (64 - known)) - 1)
    remainders = rest.astype(">u8").view(np.uint8).reshape(len(keys), -1)[:, known // 8 :]
    small = counts.astype(np.min_scalar_type(counts.max()))
    head = np.array([len(keys), small.itemsize], "<u4")
    return b"".join(a.tobytes() for a in (head, np.packbits(used), np.packbits(last), remainders, small))


def unpack(data: bytes, words: int, part: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of ``words`` numbers and the counts of a packed filter; ``part`` is its keys' shared beginning."""
    size, width = (int(n) for n in np.frombuffer(data, "<u4", 2))
    slot_bits = size.bit_length()
    known = range_bits + slot_bits
    at = 8
    used = np.unpackbits(np.frombuffer(data, np.uint8, -(-(1 << slot_bits) // 8), at), count=1 << slot_bits)
    at += -(-(1 << slot_bits) // 8)
    last = np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size)
    at += -(-size // 8)
    bytes_of_key = np.zeros((size, 8 * words), np.uint8)
    stored = 8 * words - known // 8
    bytes_of_key[:, known // 8 :] = np.frombuffer(data, np.uint8, size * stored, at).reshape(size, stored)
    keys = bytes_of_key.view(">u8").astype(np.uint64)
    slots = np.flatnonzero(used)[np.cumsum(last) - last]
    keys[:, 0] |= np.uint64(part << (64 - range_bits)) | (slots.astype(np.uint64) << np.uint64(64 - known))
    return keys, np.frombuffer(data, f"<u{width}", size, at + size * stored).astype(np.int64)


def _phrases(words: Words, screen: np.ndarray | None = None, least: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from two words, the permuted ids of all sequences, and where they start.

    With a screen, only sequences that it does not prove to be rare; a longer one has no rare part.
    """
    starts = np.flatnonzero(words.joined)
    for length in range(2, MOST_WORDS + 1):
        keys = permuted(np.stack([words.ids[starts + i] for i in range(length)], axis=1))
        if screen is not None:
            common = screen[length - 2][_cells(keys, screen.shape[1])] >= least
            starts, keys = starts[common], keys[common]
        new = starts + length > words.seen
        yield keys[new], starts[new]
        # A longer sequence stands where two of this length follow each other.
        starts = starts[:-1][np.diff(starts) == 1]


def _cells(keys: np.ndarray, cells: int) -> np.ndarray:
    return (keys[:, 0] % np.uint64(cells)).astype(np.int64)


def _first_pass(texts: DataFrame, cells: int) -> tuple[int, np.ndarray]:
    """The number of words, and how often each cell was met, up to ``_FULL``; a row of cells for each length."""
    columns = ["block", "n", "cells"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        screen, total = np.zeros((MOST_WORDS - 1, cells), np.uint8), 0
        for words in _words(batches):
            total += len(words.ids) - words.seen
            for row, (keys, _) in zip(screen, _phrases(words)):
                met, counts = np.unique(_cells(keys, cells), return_counts=True)
                row[met] = np.minimum(row[met] + counts, _FULL)
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([total]), pa.array([b""])], columns)
        flat = screen.ravel()
        for at in range(0, len(flat), _BLOCK):
            if flat[at : at + _BLOCK].any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([0]), pa.array([flat[at : at + _BLOCK].tobytes()])], columns)

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, n, total = None, 0, None
        for part in parts:
            done = []
            for at, more, counts in part[columns].itertuples(index=False):
                if at != block:
                    done += [] if block is None else [(block, n, total.astype(np.uint8).tobytes())]
                    block, n, total = at, 0, np.zeros(len(counts), np.int64)
                n, total = n + more, np.minimum(total + np.frombuffer(counts, np.uint8), _FULL)
            yield pd.DataFrame(done, columns=columns)
        if block is not None:
            yield pd.DataFrame([(block, n, total.astype(np.uint8).tobytes())], columns=columns)

    schema = "block long, n long, cells binary"
    blocks = texts.mapInArrow(count, schema).repartition("block").sortWithinPartitions("block").mapInPandas(add, schema)
    words, screen = 0, np.zeros((MOST_WORDS - 1) * cells, np.uint8)
    for row in blocks.toLocalIterator():
        words += row.n
        screen[max(row.block, 0) :][: len(row.cells)] = np.frombuffer(row.cells, np.uint8)
    return words, screen.reshape(MOST_WORDS - 1, cells)


def _second_pass(texts: DataFrame, screen: np.ndarray, least: int, range_bits: int) -> DataFrame:
    """Each task's filters by length and range of keys; the text of each word that may be part of a phrase; and words per language."""
    shared = texts.sparkSession.sparkContext.broadcast(screen)
    columns = {"words": pa.int32(), "part": pa.int64(), "filter": pa.binary(), "lang": pa.string(), "n": pa.int64()}
    columns["names"] = pa.list_(pa.struct([("id", pa.int64()), ("lang", pa.string()), ("word", pa.string())]))
    schema = pa.schema(list(columns.items()))

    def rows(**values: list) -> pa.RecordBatch:
        size = len(next(iter(values.values())))
        return pa.RecordBatch.from_arrays([pa.array(values.get(c, [None] * size), t) for c, t in columns.items()], schema=schema)

    def together(held: list[list[tuple]]) -> list[list[tuple]]:
        return [[merged(np.concatenate([k for k, _ in same]), np.concatenate([c for _, c in same]))] for same in held]

    def filters(held: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        for [(keys, counts)] in held:
            parts = keys[:, 0] >> np.uint64(64 - range_bits)
            names, first = np.unique(parts, return_index=True)
            for name, start, end in zip(names.tolist(), first, [*first[1:], len(keys)]):
                yield rows(words=[keys.shape[1]], part=[name], filter=[pack(keys[start:end], counts[start:end], range_bits)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = lambda: [[(np.zeros((0, n), np.uint64), np.zeros(0, np.int64))] for n in range(1, MOST_WORDS + 1)]
        held, named, totals = empty(), np.zeros(0, np.uint64), {}
        for words in _words(batches):
            for lang, n in zip(words.langs[1:], np.bincount(words.parts, minlength=len(words.langs))[1:].tolist()):
                totals[lang] = totals.get(lang, 0) + n
            found = [words.ids[words.seen :, None]]
            for keys, starts in _phrases(words, shared.value, least):
                if len(found) == 1:
                    used = np.union1d(starts, starts + 1)
                found.append(keys)
            ids, at = np.unique(words.ids[used], return_index=True)
            fresh = ~np.isin(ids, named)
            if fresh.any():
                at = used[at[fresh]]
                texts = zip(ids[fresh].view(np.int64).tolist(), words.parts[at].tolist(), map(words.text, at))
                yield rows(names=[[{"id": i, "lang": words.langs[part], "word": text} for i, part, text in texts]])
                named = np.union1d(named, ids)
            for same, keys in zip(held, found):
                same.append(merged(keys, np.ones(len(keys), np.int64)))
            if sum(len(keys) for same in held for keys, _ in same) > MOST_ENTRIES:
                held = together(held)
                if sum(len(keys) for [(keys, _)] in held) > MOST_ENTRIES // 2:
                    yield from filters(held)
                    held = empty()
        yield from filters(together(held))
        yield rows(lang=list(totals), n=list(totals.values()))

    return texts.mapInArrow(count, "words int, part long, filter binary, lang string, n long, names array<struct<id:long,lang:string,word:string>>")


def _merge_filters(filters: DataFrame, least: int, range_bits: int) -> DataFrame:
    """``ids`` and ``count`` of all phrases, single words included, that occur often enough, from the filters of all tasks."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        words, part = int(group["words"].iloc[0]), int(group["part"].iloc[0])
        keys, counts = zip(*(unpack(data, words, part, range_bits) for data in group["filter"]))
        keys, counts = merged(np.concatenate(keys), np.concatenate(counts))
        often = counts >= least
        return pd.DataFrame({"ids": list(restored(keys[often]).view(np.int64)), "count": counts[often]})

    return filters.groupBy("words", "part").applyInPandas(merge, "ids array<long>, count long")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, absorb_percent: int = 100,
    screen_cells: int = SCREEN_CELLS,
) -> DataFrame:
    """Phrases of two to five words found at least ``min_count`` times in a language, with their score.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs; ASCII letters count in lower case. Cut in two, a phrase of count ``a``
    has parts of counts ``l`` and ``r``, which among ``n`` words of the language would meet
    ``l * r / n`` times by chance. ``score`` is 1000 times ``a`` over that, rounded down, for
    the cut where it is lowest, the first of equal ones. A phrase that is part of a longer
    one with at least ``absorb_percent`` of its count is left out.

    Columns: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. A null text has no
    words, a null language is ``und``. Repeated rows count as often as they stand there.
    """
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).where("text <> ''")
    words, screen = _first_pass(texts, screen_cells)
    # A range gets the phrases of about a million words at most, whatever the size of the corpus.
    range_bits = max(1, (words >> 20).bit_length())
    counted = cut_lineage(_second_pass(texts, screen, min(min_count, _FULL), range_bits))
    filters = counted.where("filter IS NOT NULL").select("words", "part", "filter")
    frequent = cut_lineage(_merge_filters(filters, min_count, range_bits))
    totals = counted.where("n IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    names = counted.where("names IS NOT NULL").select(F.inline("names")).groupBy("id").agg(F.min("lang").alias("lang"), F.min("word").alias("word"))

    phrases = frequent.where(F.size("ids") > 1)
    shorter = phrases.where(F.size("ids") > 2).select(
        F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), F.col("count").alias("longer")
    )
    # A longer phrase that absorbs this one has a part one word longer than this one that does so too.
    absorbed = shorter.groupBy("ids").agg(F.max("longer").alias("longer"))
    kept = phrases.join(absorbed, "ids", "left").where(f"longer IS NULL OR 100 * longer < {absorb_percent} * count").select("ids", F.col("count").alias("a"))

    word = kept.select("ids", F.posexplode("ids").alias("position", "id")).join(names, "id")
    spelled = word.groupBy("ids").agg(
        F.min("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    part = lambda side, name: frequent.select(F.col("ids").alias(side), F.col("count").alias(name))
    cuts = kept.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("cut")).select(
        "*", F.expr("slice(ids, 1, cut)").alias("left"), F.expr("slice(ids, cut + 1, size(ids) - cut)").alias("right")
    )
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    rated = (
        cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").join(spelled, "ids").join(totals, "lang")
        .select("ids", "lang", "phrase", "a", "l", "r", "n", "cut", (exact("a") * exact("n") * 1000).alias("seen"), (exact("l") * exact("r")).alias("chance"))
        .withColumn("score", F.expr("seen div chance"))
    )
    lowest = rated.groupBy("ids").agg(F.min(F.struct("score", "cut", "lang", "phrase", "a", "l", "r", "n")).alias("best"))
    return lowest.select(*[f"best.{c}" for c in ("lang", "phrase", "a", "l", "r", "n", "score")])


def top_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's ``most`` phrases of the highest score, with their ``rank``: ties by count, then phrase.

    Phrases are first ranked in many shares of a language, so that no task gets all of one.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shared = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = shared.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    return best.drop("share").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
