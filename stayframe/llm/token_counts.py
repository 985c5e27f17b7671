"""Greedy word-piece token counts by a linear longest-match automaton.

Word-piece tokenising takes the longest vocabulary entry at the start of a word, then the
longest at the start of the rest, and so on. Done naively this reads characters again
and again. Here the vocabulary is a trie with failure links: where the trie has no way on,
the link leads to the state for what is left after the pieces that are settled by now, and
the number of these pieces is known beforehand. Each byte is read once and no piece is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stayframe.llm.packing import byte_symbols
from stayframe.llm.shared import id_and_text, raw_texts

CACHED_WORDS = 500_000


class PieceCounter(dict):
    """Number of pieces of a word; as a dictionary it remembers frequent words.

    ``pieces`` are byte strings. Those that start a word begin with a space, and a word
    is matched with a space before it. Bytes that no piece covers count as one piece each.
    """

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        depth_first_seen = [(0, 0)]  # parent and byte of each state
        whole = set()
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            state = 0
            for byte in piece:
                to = self.next[state].get(byte)
                if to is None:
                    to = self.next[state][byte] = len(self.next)
                    self.next.append({})
                    depth_first_seen.append((state, byte))
                state = to
            whole.add(state)
        # ``fail`` and ``popped``: the state to go on from, and the pieces settled on the way there.
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        level = list(self.next[0].values())
        while level:
            for state in level:
                if state in whole:
                    self.popped[state] = 1
                    continue
                parent, byte = depth_first_seen[state]
                at, popped = self.fail[parent], self.popped[parent]
                while byte not in self.next[at]:
                    at, popped = self.fail[at], popped + self.popped[at]
                self.fail[state], self.popped[state] = self.next[at][byte], popped
            level = [to for state in level for to in self.next[state].values()]

    def count(self, word: bytes) -> int:
        state = total = 0
        for byte in b" " + word:
            while (to := self.next[state].get(byte)) is None:
                total += self.popped[state]
                state = self.fail[state]
            state = to
        while state:
            total += self.popped[state]
            state = self.fail[state]
        return total

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.count(word)
        return found


def vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, special tokens left out."""
    tokenizer, symbols = Tokenizer.from_file(path), byte_symbols()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return [bytes(symbols[c] for c in t) for t in tokenizer.get_vocab(with_added_tokens=False) if t not in special]


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` (runs without white space) and ``n_tokens`` (their word pieces) of every row.

    Null and empty texts have none.
    """
    narrow = id_and_text(docs, id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_path not in _counters:  # one for each Python process
            _counters[vocabulary_path] = PieceCounter(vocabulary(vocabulary_path))
        known = _counters[vocabulary_path]
        for batch in batches:
            words, tokens = np.zeros((2, batch.num_rows), np.int64)
            for row, text in enumerate(raw_texts(batch)):
                found = text.split()
                words[row], tokens[row] = len(found), sum(map(known.__getitem__, found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return narrow.mapInArrow(count, f"doc_id {dict(narrow.dtypes)['doc_id']}, n_words long, n_tokens long")
