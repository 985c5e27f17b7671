"""Packing of tokenised documents into fixed windows with a controlled mixture of sources.

Training windows should each show the same mixture of sources, whatever order the
documents come in. The documents of a source form one long line of tokens, and every
window takes a piece of each line in proportion to the source's target share. Documents
are cut where a piece ends and go on in the next window. Fractions of tokens that a
source got too much or too little are carried to the following windows.

A token's place in its line over the source's weight tells when its turn comes. Equal
spans of these times make parts small enough for one task each, and all parts run at
once: each holds the target mixture, up to single tokens. Windows are filled to the last
token; the rest of a part is cut into sequences whose lengths are powers of two, which
need no padding either.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayframe.llm.shared import cut_lineage, shared_folder

END_OF_TEXT = 1
CACHED_WORDS = 600_000
#: Sources of no weight come last, not never.
LEAST_WEIGHT = 1e-9

#: White space before and after a space, where a tokenizer's split depends on what precedes the space.
_WIDE_SPACE = re.compile(r"\s \s|\s \Z")


#: How byte-level BPE splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Token ids of whole texts from a byte-level BPE file, remembered word by word.

    Such a tokenizer never joins a word to the space after it, so a text can be cut before
    each single space and frequent words need tokenising once only. Texts with wider
    gaps or special tokens go through the tokenizer whole. As a dictionary it maps a word
    to the ids of a space and that word.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in t): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.words.encode_ordinary(" " + word)
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if _WIDE_SPACE.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.words.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenised(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and the ids, each document closed by the end-of-text id.

    ``task`` and ``before`` place it: the task that read it, and the tokens of its source that this task read earlier.
    """
    narrow = docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"), docs[text_col].alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = np.array([END_OF_TEXT], "<u4").tobytes()
        encoder = tokenizer(vocabulary)
        task, read = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.ids(t or "") + closing for t in part.column("text").to_pylist()]
                counts, before = [len(i) // 4 for i in ids], []
                for source, n in zip(part.column("source").to_pylist(), counts):
                    before.append(read[source])
                    read[source] += n
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("source"), pa.array(counts, pa.int64()), pa.array(map(_narrowed, ids), pa.binary()),
                        pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                    ],
                    ["doc_id", "source", "n_tokens", "ids", "task", "before"],
                )

    return narrow.mapInArrow(encode, f"doc_id {dict(narrow.dtypes)['doc_id']}, source string, n_tokens long, ids binary, task int, before long")


def _narrowed(ids: bytes) -> bytes:
    """Ids below 65536 need half the bytes on their way; a leading byte tells the width."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\x04" + ids


def _times(lengths: np.ndarray, weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """When the first ``places`` tokens of all lines are served, if each line advances by its weight until it ends."""
    ends = lengths / weights
    order = np.argsort(ends, kind="stable")
    ends, lengths, weights = ends[order], lengths[order], weights[order]
    running = weights.sum() - np.cumsum(weights) + weights
    served = np.cumsum(np.diff(ends, prepend=0) * np.maximum(running, weights))
    return np.interp(places, np.concatenate(([0], served)), np.concatenate(([0], ends)))


def quotas(lengths: np.ndarray, weights: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of all sequences, and how many tokens each source has given by the end of each.

    Sources give in proportion to their weights, rounded to whole tokens, and what rounding
    leaves is made up for in the next sequence. Where a source ends, the others fill its place.
    """
    full, rest = divmod(int(lengths.sum()), window)
    sizes = np.array([window] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)
    given, rows = np.zeros(len(lengths), np.int64), []
    for size, time in zip(sizes.tolist(), _times(lengths, weights, np.cumsum(sizes)).tolist()):
        due = np.minimum(weights * time, lengths)
        new = np.clip(np.rint(due).astype(np.int64), given, lengths)
        while missing := size - int((new - given).sum()):
            step = 1 if missing > 0 else -1
            able = np.flatnonzero(new < lengths if step > 0 else new > given)
            new[able[np.argsort(step * (new - due)[able], kind="stable")[: abs(missing)]]] += step
        rows.append(new)
        given = new
    return sizes, np.array(rows, np.int64).reshape(len(sizes), len(lengths))


def serve(queues: dict, weights: dict, window: int) -> Iterator[tuple[object, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset) in the order they are packed.

    ``queues``: for each source its documents with their token counts, in order;
    ``weights``: its share of the mixture, which every sequence follows while the source lasts.
    """
    names = [s for s, q in queues.items() if q]
    lengths = np.array([sum(n for _, n in queues[s]) for s in names], np.int64)
    shares = np.maximum(np.array([weights[s] for s in names], float), LEAST_WEIGHT)
    sizes, given = quotas(lengths, shares, window)
    taken = np.diff(given, axis=0, prepend=0)
    waiting = [iter(queues[s]) for s in names]
    current = [(None, 0, 0)] * len(names)  # document, start, tokens left
    for sequence in range(len(sizes)):
        offset = 0
        for s in np.flatnonzero(taken[sequence]).tolist():
            wanted = int(taken[sequence, s])
            while wanted:
                document, start, left = current[s]
                if not left:
                    (document, left), start = next(waiting[s]), 0
                length = min(left, wanted)
                yield document, start, length, sequence, offset
                current[s] = document, start + length, left - length
                offset, wanted = offset + length, wanted - length


def pack(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    window: int = 2048, mixture: dict[str, float] | None = None, tokens_per_part: int = 8_000_000,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: ``doc_id``; ``source``; ``start`` (tokens of the document before the piece);
    ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` (place in the sequence); ``ids``
    (the piece's token ids as little-endian unsigned 32-bit numbers).

    ``mixture`` gives sources their weights. A source that it doesn't name has the weight
    of its share of all tokens; without ``mixture`` every window is a small copy of the whole.
    All documents are packed whatever the weights, so sources that have more tokens than
    their weight asks for fill the last windows. A null text has only the end-of-text id; a null source is a source of
    its own; repeated rows are packed as often as they come.
    """
    tokens = cut_lineage(tokenised(docs, vocabulary, id_col, text_col, source_col))
    sums = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("n"))
    # Only sources that the mixture names are told apart here; all others have the pace of the whole.
    scale = sum(mixture.values()) if mixture else 1
    named = {s: max(w / scale, LEAST_WEIGHT) for s, w in (mixture or {}).items()}
    known = F.when(F.col("source").isin(*named), F.col("source")) if named else F.lit(None).cast("string")
    totals = {r["known"]: r["n"] for r in sums.groupBy(known.alias("known")).agg(F.sum("n").alias("n")).collect()}
    total = sum(totals.values())
    parts = max(1, -(-total // tokens_per_part))
    lengths = np.array([*totals.values()], float)
    paces = np.array([named[s] if s is not None else n / total for s, n in totals.items()], float)
    bounds = _times(lengths, paces, np.arange(1, parts) * (total / parts))

    # Where each task's tokens begin in their source's line. As a file the table has a known size, so that a small one is broadcast.
    line = Window.partitionBy("source")
    earlier = line.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.sum("n").over(line) / F.lit(max(total, 1))
    if named:
        weight = F.coalesce(F.create_map(*(F.lit(x) for item in named.items() for x in item))[F.coalesce("source", F.lit(""))], weight)
    places = f"{shared_folder(docs.sparkSession)}/places-{uuid.uuid4().hex}"
    sums.select(
        F.col("source").alias("name"), F.col("task").alias("of_task"), weight.alias("weight"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")
    ).write.parquet(places)
    state = docs.sparkSession.read.parquet(places)
    placed = tokens.join(state, (F.col("task") == F.col("of_task")) & F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "n_tokens", "ids", "weight", (F.col("begin") + F.col("before")).alias("place")
    )

    id_type = dict(tokens.dtypes)["doc_id"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document in the part where its turn comes, cut where a part ends."""
        for batch in batches:
            rows, starts, part_of, cut = [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("n_tokens", "ids", "weight", "place"))
            for row, (n, ids, weight, place) in enumerate(zip(*columns)):
                first, last = np.searchsorted(bounds * weight, (place, place + n - 1), side="right").tolist()
                ends = np.clip(np.ceil(bounds[first:last] * weight).astype(np.int64) - place, 0, n).tolist()
                for part, a, b in zip(range(first, last + 1), [0, *ends], [*ends, n]):
                    if a < b:
                        rows.append(row)
                        starts.append(a)
                        part_of.append(part)
                        cut.append(ids[:1] + ids[1 + a * ids[0] : 1 + b * ids[0]])
            taken = batch.select(["doc_id", "source", "n_tokens", "weight"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(starts, pa.int64()), pa.array(part_of, pa.int32()), pa.array(cut, pa.binary())],
                ["doc_id", "source", "n_tokens", "weight", "start", "part", "ids"],
            )

    def fill(documents: pa.Table) -> pa.Table:
        part = documents.column("part")[0].as_py()
        ids = documents.column("ids").to_pylist()
        queues, weights = defaultdict(list), {}
        for row, (source, weight) in enumerate(zip(documents.column("source").to_pylist(), documents.column("weight").to_pylist())):
            queues[source].append((row, (len(ids[row]) - 1) // ids[row][0]))
            weights[source] = weight
        rows, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*serve(queues, weights, window)))
        cut = [
            np.frombuffer(ids[r], f"<u{ids[r][0]}", n, 1 + a * ids[r][0]).astype("<u4").tobytes()
            for r, a, n in zip(rows.tolist(), start.tolist(), length.tolist())
        ]
        return pa.table({
            "doc_id": documents.column("doc_id").take(rows),
            "source": documents.column("source").take(rows),
            "start": start + documents.column("start").to_numpy()[rows],
            "length": length,
            "doc_tokens": documents.column("n_tokens").take(rows),
            "sequence_id": (part << 32) + sequence,
            "offset": offset,
            "ids": pa.array(cut, pa.binary()),
        })

    dealt = placed.mapInArrow(deal, f"doc_id {id_type}, source string, n_tokens long, weight double, start long, part int, ids binary")
    return dealt.groupBy("part").applyInArrow(
        fill, f"doc_id {id_type}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
