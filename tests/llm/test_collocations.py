"""Phrase counts and scores against a plain version, and filters against what went into them. All texts are made up for the tests."""

import random
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, documents, odd_texts

from stayframe.llm import collocations


def plain(texts, least, percent=100):
    """(lang, phrase) to a, l, r, n and score."""
    counts, totals = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    parts = {(lang, *words[i:j]): 0 for lang, *words in found for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)}
    for (lang, *words), a in found.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    parts[lang, *words[i:j]] = max(parts[lang, *words[i:j]], a)
    result = {}
    for (lang, *words), a in found.items():
        if 100 * parts.get((lang, *words), 0) < percent * a or (lang, *words) not in parts:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            result[lang, " ".join(words)] = (a, l, r, totals[lang], score)
    return result


def found(df):
    rows = df.collect()
    result = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in rows}
    assert len(result) == len(rows)
    return result


def prose(seed, words):
    rng = random.Random(seed)
    known = ["New", "york", "the", "of", "état", "a", "United", "states", "co-op", "x\ty", "stop.", "go,", "\n", "in  the"]
    return " ".join(rng.choices(known, weights=range(len(known), 0, -1), k=words))


@pytest.mark.parametrize("stretch,cells,entries", [(1 << 22, 1 << 16, 1 << 20), (50, 16, 30)])
def test_phrases_match_plain_version(spark, monkeypatch, stretch, cells, entries):
    monkeypatch.setattr(collocations, "STRETCH", stretch)
    monkeypatch.setattr(collocations, "MOST_ENTRIES", entries)
    texts = odd_texts() + [prose(1, 900), prose(2, 300), "united states of " * 40]
    docs = documents(spark, texts).replace("en", None, ["lang"]).union(documents(spark, texts[-3:]))
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert found(collocations.collocations(docs, min_count=4, screen_cells=cells)) == plain(rows, 4)
    assert found(collocations.collocations(docs, min_count=9, absorb_percent=60, screen_cells=cells)) == plain(rows, 9, 60)


def test_filters_give_back_what_they_hold():
    rng = np.random.default_rng(5)
    for words, size, bits in [(1, 1, 1), (2, 700, 3), (5, 5000, 9)]:
        ids = rng.integers(0, 1 << 63, (size, words), np.uint64)
        keys, counts = collocations.merged(collocations.permuted(np.concatenate((ids, ids[: size // 2]))), np.ones(size + size // 2, np.int64))
        assert len(keys) == size and counts.sum() == size + size // 2
        parts = keys[:, 0] >> np.uint64(64 - bits)
        back = [collocations.unpack(collocations.pack(keys[parts == p], counts[parts == p], bits), words, int(p), bits) for p in np.unique(parts)]
        assert (np.concatenate([k for k, _ in back]) == keys).all() and (np.concatenate([c for _, c in back]) == counts).all()
        assert {tuple(r) for r in collocations.restored(keys).tolist()} == {tuple(r) for r in ids.tolist()}


def test_phrases_with_equal_first_numbers_stay_apart():
    keys = np.array([[7, 1], [7, 2], [7, 1], [3, 9], [7, 2], [7, 1]], np.uint64)
    distinct, counts = collocations.merged(keys, np.ones(6, np.int64))
    assert distinct.tolist() == [[3, 9], [7, 1], [7, 2]] and counts.tolist() == [1, 3, 2]


def test_best_of_each_language(spark):
    rows = [("en", f"p {i}", i % 7, i % 3) for i in range(300)] + [("fr", "q", 1, 1)]
    best = collocations.top_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 25).collect()
    order = lambda r: (-r[3], -r[2], r[1])
    expected = [(*r, i) for i, r in enumerate(sorted(rows[:300], key=order)[:25], 1)] + [(*rows[-1], 1)]
    assert sorted(tuple(r) for r in best) == sorted(expected)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
