"""Small documents for the text operators' tests, with odd rows among them. All texts are made up for the tests."""

from __future__ import annotations

import random

# The extra columns have names that operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, part string, fingerprint string, shard int, findings string"
EXTRA = (7, "x", "y", 3, "z")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts, sources=("a", "b", None)):
    """Documents numbered from 1 with the given texts; every third has no source."""
    rows = [(i + 1, t, "en", sources[i % len(sources)], None if t is None else len(t), *EXTRA) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 3) -> list:
    rng = random.Random(seed)
    body = sentence(rng, 120)
    return [
        body, body, None, "", " \n\t ", "one", body[:300] + " changed " + body[300:], sentence(rng, 5000),
        "é" * 900, "a" * 1500, "日本語の文章 です", "\x0b\x0c x \r\n y", sentence(rng, 40), None,
    ]
