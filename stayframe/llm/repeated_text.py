"""Removal of text that repeats, character for character, anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at another place.
Deciding this needs to know which starts in the corpus begin with the same ``length``
bytes. As in prefix-free parsing, triggers that depend on content alone cut all texts into
phrases, equal phrases are stored once, and only what the dictionary of phrases can't
decide is ordered more finely:

1. The trigger of a start is the place with the least rolling hash in the string that
   begins there. Neighbouring starts share a trigger and form a phrase, and equal strings
   have their triggers at the same offset.
2. A trigger whose context occurs once settles its phrase: nothing repeats. So does a
   phrase that occurs more than once, whole: everything repeats.
3. Of the other phrases one copy each is cut into blocks of 16 starts, then single
   starts; each time only those go on whose common part occurs elsewhere.

Starts are put in classes of equal strings instead of a sorted suffix array: only equality
matters here, and classes can be counted in partial sums, however frequent a string is.
All steps are grouped counts and joins; no task sees more than its share of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.shared import Spans, join_counted, mixed, stored

STEP = 16
#: Starts of a long text that are parsed at once; a phrase across two such parts is cut there.
PART = 1 << 23
KEY = ["doc_id", "text_hash"]


def phrases(spans: Spans, size: int, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a text of ``size`` bytes: first and last start, trigger, hash of the trigger's context, hash of the whole."""
    context = length // 2
    places = np.arange(size - context + 1)
    hashes = spans.hashes(places, places + context)
    # The place in the low bits makes the leftmost of equal hashes the least.
    low = np.uint64(len(places).bit_length())
    ranked = (hashes >> low << low) | places.astype(np.uint64)
    window, starts = length - context + 1, size - length + 1
    # Sliding minimum: the end of one stretch of ``window`` places and the beginning of the next.
    padded = np.full(-(-len(ranked) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    stretches = padded.reshape(-1, window)
    onward = np.minimum.accumulate(stretches, axis=1).ravel()
    backward = np.minimum.accumulate(stretches[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[:starts], onward[window - 1 : window - 1 + starts])
    triggers = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], triggers[1:] != triggers[:-1])))
    last = np.concatenate((first[1:], [starts])) - 1
    trigger = triggers[first]
    whole = mixed(spans.hashes(first, last + length) + (trigger - first).astype(np.uint64))
    return first, last, trigger, hashes[trigger], whole


def blocks(spans: Spans, length: int, first: np.ndarray, last: np.ndarray, trigger: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases cut into blocks of ``STEP`` starts, counted from the trigger: first and last start, hash of what all their strings share."""
    low, high = (trigger - last) // STEP, (trigger - first) // STEP
    counts = high - low + 1
    block = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    first, last, end = np.repeat(first, counts), np.repeat(last, counts), np.repeat(trigger, counts) - STEP * block
    shared = spans.hashes(end, end - STEP + 1 + length)
    return np.maximum(first, end - STEP + 1), np.minimum(last, end), mixed(shared + block.astype(np.uint64))


def _exploding(names: list[str], find: Callable[..., tuple[np.ndarray, ...]]) -> Callable:
    """An Arrow function that applies ``find`` to each text and its lists, and returns a row for each result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(i) for i in range(3, batch.num_columns)]
            for at in range(0, batch.num_rows, 512):
                rows, columns = [], []
                for row in range(at, min(at + 512, batch.num_rows)):
                    data = np.frombuffer(batch.column("text")[row].as_py(), np.uint8)
                    found = find(data, *(c[row].values.to_numpy() for c in lists))
                    rows.append(np.full(len(found[0]), row))
                    columns.append(found)
                keys = [batch.column(k).take(np.concatenate(rows)) for k in KEY]
                merged = [np.concatenate(c) for c in zip(*columns)]
                yield pa.RecordBatch.from_arrays(
                    keys + [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32)) for c in merged], KEY + names
                )

    return run


def _with_text(docs: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join each document with its one row of ``rows``, the smaller side.

    All joins take the same ``docs``, whose texts Spark then shuffles once and reads again.
    """
    rows = rows.withColumnsRenamed({k: f"{k}_" for k in KEY}).hint("shuffle_hash")
    same = docs["doc_id"].eqNullSafe(rows["doc_id_"]) & (docs["text_hash"] == rows["text_hash_"])
    return docs.join(rows, same, how).drop("doc_id_", "text_hash_")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``first`` and ``last``: stretches of starts whose strings repeat; may overlap."""
    id_type = dict(docs.dtypes)["doc_id"]
    key = f"doc_id {id_type}, text_hash long"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
            sizes = [0]
            for text in batch.column("text"):
                data, size = np.frombuffer(text.as_py(), np.uint8), 0
                for at in range(0, len(data) - length + 1, PART):
                    part = data[at : at + PART + length - 1]
                    first, last, trigger, context, whole = phrases(Spans(part), len(part), length)
                    found.append((first + at, last + at, trigger + at, context, whole))
                    size += len(first)
                sizes.append(size)
            offsets = pa.array(np.cumsum(sizes), pa.int32())
            columns = [np.concatenate(c) for c in zip(*found)]
            values = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32)) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in KEY] + [pa.ListArray.from_arrays(offsets, v) for v in values],
                KEY + ["first", "last", "trigger", "context", "whole"],
            )

    long_enough = docs.where(F.octet_length("text") >= length)
    parsed = stored(long_enough.mapInArrow(
        parse, f"{key}, first array<int>, last array<int>, trigger array<int>, context array<long>, whole array<long>"
    ))
    each = parsed.select(*KEY, F.inline(F.arrays_zip("first", "last", "trigger", "context", "whole")))

    contexts = each.groupBy("context").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    several = contexts.where("n > 1").select("context", "n", (F.col("least") == F.col("most")).alias("alike"))
    shared = stored(join_counted(each, several, ["context"]))
    span = [*KEY, "first", "last"]
    repeated = shared.where("alike").select(span)

    unlike = shared.where("not alike")
    kinds = unlike.groupBy("context", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "first", "last", "trigger")).alias("copy"))
    repeated = repeated.union(join_counted(unlike, kinds.where("n > 1").select("context", "whole", "n"), ["context", "whole"]).select(span))

    # One copy of each phrase that is still open, in blocks, then start by start.
    open_phrases = kinds.select("copy.*").groupBy(*KEY).agg(F.collect_list(F.struct("first", "last", "trigger")).alias("p"))
    texts = _with_text(docs, open_phrases).select(*KEY, "text", "p.first", "p.last", "p.trigger")
    cut = texts.mapInArrow(
        _exploding(["first", "last", "shared"], lambda data, *p: blocks(Spans(data), length, *(x.astype(np.int64) for x in p))),
        f"{key}, first int, last int, shared long",
    )
    frequent = cut.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared")  # of one copy each: no block is very frequent
    open_blocks = cut.join(frequent, "shared").groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("b"))

    def single(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first.tolist(), last.tolist())])
        return starts, Spans(data).hashes(starts, starts + length)

    texts = _with_text(docs, open_blocks).select(*KEY, "text", "b.first", "b.last")
    starts = texts.mapInArrow(_exploding(["first", "string"], single), f"{key}, first int, string long")
    frequent = starts.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return repeated.union(starts.join(frequent, "string").select(*KEY, "first", F.col("first").alias("last")))


def _merged(first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Stretches put together where they touch or overlap."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    breaks = np.flatnonzero(first[1:] > end[:-1]) + 1
    return list(zip(first[np.concatenate(([0], breaks))].tolist(), end[np.concatenate((breaks - 1, [len(end) - 1]))].tolist()))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """What is left of every document once repeated strings of ``length`` bytes are gone.

    Columns: ``doc_id``; ``n_bytes``; ``removed``, the stretches taken out as ``start`` and
    ``end`` in bytes; ``kept``, the other bytes put together (a cut may fall inside a
    character). Strings never cross documents, overlapping occurrences count, and all are
    judged on the input. A null text is empty; a repeated row is an occurrence of its own, so
    that of rows repeated whole nothing long enough is left.
    """
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    # The metadata keeps Spark from dropping this alias in some joins only, whose text shuffles would then differ.
    keyed = docs.select(docs[id_col].alias("doc_id", metadata={"key": True}), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = repeated_spans(keyed, length).groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("r"))
    joined = _with_text(keyed, spans, "left").select("doc_id", "text", F.col("r.first").alias("first"), F.col("r.last").alias("last"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, first, last in zip(*(batch.column(i) for i in (1, 2, 3))):
                text, gone = text.as_py(), []
                if first.is_valid:
                    gone = _merged(first.values.to_numpy(), last.values.to_numpy() + length)
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in gone])
                bounds = [0, *(x for stretch in gone for x in stretch), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return joined.mapInArrow(remove, f"doc_id {dict(keyed.dtypes)['doc_id']}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
