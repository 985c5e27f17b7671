"""A text quality classifier on learned subword embeddings.

Words, pairs of words and the character three- and four-grams inside words are hashed
into buckets. Each
bucket has a small learned vector; a document is the mean of the vectors of all its
features, and a softmax layer turns that into the probability of good quality. Vectors
and layer are trained together by stochastic gradient descent. As the layer is linear, each
bucket's share in the outcome is one number once training is over, which makes scoring a
table lookup for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.shared import Spans, id_and_text, mixed, raw_texts

BUCKET_BITS = 18
CHUNK = 1 << 20  # bytes of text whose features are looked up at once
SPACE = 32


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of some texts, and where each text's features begin and end.

    Case and punctuation count, as they tell good text from bad.
    """
    parts = [b" ".join(t.split()) for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    ends = np.cumsum([1] + [len(p) + 1 for p in parts])
    inside = data != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    x = data.astype(np.uint32)
    three = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] * np.uint32(0x27D4EB2F) + x[3:] * np.uint32(0x165667B1)
    shift = np.uint32(32 - BUCKET_BITS)
    scramble = lambda h: ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift
    at_three = np.flatnonzero(inside[1:-1])
    at_four = np.flatnonzero(inside[1:-2] & inside[2:-1])
    words = Spans(data).hashes(edges[::2], edges[1::2])
    # A pair of words is known by their difference, so that any word after itself is the same feature.
    pairs = mixed(words[1:] - words[:-1])
    short = lambda h: (h >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
    places = np.concatenate((edges[::2], edges[2::2], at_three + 1, at_four + 1))
    buckets = np.concatenate((short(words), short(pairs), scramble(three[at_three]), scramble(four[at_four])))
    owner = np.searchsorted(ends, places, "right")
    counts = np.bincount(owner, minlength=len(ends))[1 : len(ends)]
    return buckets[np.argsort(owner, kind="stable")], np.concatenate(([0], np.cumsum(counts)))


def train(texts: list[bytes], labels: list[int], size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; return each bucket's share in the log-odds of label 1, and their offset."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size))
    layer, offset = np.zeros((size, 2)), np.zeros(2)
    documents = []
    for text in texts:
        buckets, counts = np.unique(features([text])[0], return_counts=True)
        documents.append((buckets, counts / max(1, counts.sum())))
    steps, total = 0, epochs * len(documents)
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            buckets, weights = documents[i]
            held = vectors[buckets]
            mean = weights @ held
            odds = np.exp((z := mean @ layer + offset) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            step = rate * (1 - steps / total)
            vectors[buckets] = held - step * len(buckets) ** 0.5 * weights[:, None] * (layer @ error)
            layer -= step * np.outer(mean, error)
            offset -= 0.1 * step * error
            steps += 1
    side = layer[:, 1] - layer[:, 0]
    return (vectors @ side).astype(np.float32), float(offset[1] - offset[0])


def scores(texts: list[bytes], shares: np.ndarray, offset: float) -> np.ndarray:
    """The probability of label 1 for each text."""
    buckets, bounds = features(texts)
    sums = np.concatenate(([0.0], np.cumsum(shares[buckets], dtype=np.float64)))
    mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    return 1 / (1 + np.exp(-np.clip(mean + offset, -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, label_col: str, sample: int, longest: int) -> pd.DataFrame:
    """Up to ``sample`` labelled documents in an order that their ids' hashes give, of up to ``longest`` characters."""
    chosen = (
        labels.where(usable & F.col(label_col).isNotNull())
        .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    return (
        docs.select("doc_id", "text").where(F.length("text") <= longest)
        .join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", sample: int = 4000, longest: int = 40_000,
) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1, higher for better text) of every row, by its text alone.

    The model learns from labelled documents for which ``usable``, a condition on
    ``labels.doc_id``, holds: at most ``sample`` of them, each of at most ``longest``
    characters, trained on the driver. Null and empty texts get the score of a text without
    features. Without any usable label every score is 0.5.
    """
    narrow = id_and_text(docs, id_col, text_col)
    known = labelled_sample(narrow, labels, usable, label_col, sample, longest)
    shares, offset = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    if len(known):
        shares, offset = train([t.encode() for t in known["text"]], known["label"].tolist())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held, size = [], [], 0
            for text in raw_texts(batch):
                held.append(text)
                size += len(text)
                if size >= CHUNK:
                    found.append(scores(held, shares, offset))
                    held, size = [], 0
            if held:
                found.append(scores(held, shares, offset))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found or [np.zeros(0)]))], ["doc_id", "score"])

    return narrow.mapInArrow(score, f"doc_id {dict(narrow.dtypes)['doc_id']}, score double")
