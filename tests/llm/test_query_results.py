"""What the text queries return for a whole table, against plain versions; and the pipeline's stages."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from stayframe.llm import queries

HOLDOUT = lambda doc_id, folds: zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(folder):
    rows = duckdb.sql(f"SELECT doc_id, coalesce(text, ''), lang FROM '{folder}/documents.parquet'").fetchall()
    return {doc_id: (text, lang) for doc_id, text, lang in rows}


def test_secrets(spark, folder, texts):
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 18),
        "hex": (r"[0-9a-f]+", 0, 0, 16),
    }
    rows = queries.secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = [(m.start(), k, m.end()) for k, (p, flags, g, least) in patterns.items() for m in re.finditer(p, texts[r.doc_id][0], flags) if len(m[g]) >= least]
        spans.sort(key=lambda s: (s[0], list(patterns).index(s[1])))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in patterns)
        listed = [f"{k}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_models_tell_held_out_documents(spark, folder, texts):
    for r in queries.quality_scores(spark, folder).collect():
        assert r.held_out == (HOLDOUT(r.doc_id, 3) == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    learned = {lang for doc_id, (_, lang) in texts.items() if lang is not None and HOLDOUT(doc_id, 5)}
    right = []
    for r in queries.languages(spark, folder).collect():
        text, lang = texts[r.doc_id]
        assert r.held_out == (HOLDOUT(r.doc_id, 5) == 0) and 0 <= r.score <= 1
        assert r.lang_pred in learned if any(map(str.isalpha, text)) else r.lang_pred == "und"
        if r.held_out and lang is not None and len(text) > 200:
            right.append(r.lang_pred == lang)
    assert np.mean(right) > 0.95


def test_packed_sequences_hold_all_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids, at = np.array(tokenizer.encode(texts[doc_id][0], add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)]).tolist()
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_repeats_and_shards(spark, folder, texts):
    raw = {doc_id: text.encode() for doc_id, (text, _) in texts.items()}
    seen = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    for r in queries.texts_without_repeats(spark, folder).collect():
        text = raw[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        assert r.text.replace("�", "") == kept.decode("utf-8", "ignore").replace("�", "")
    slots = defaultdict(list)
    for r in queries.shards(spark, folder).collect():
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw[r.doc_id]) + 16, zlib.crc32(raw[r.doc_id]), "bytes", None)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_pipeline_stages_in_turn(spark, folder, texts):
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == start.columns
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert list(left) == ["quality rules", "near duplicates", "benchmark decontamination", "secret scan"]
    assert texts.keys() > left["quality rules"] > left["near duplicates"] > left["benchmark decontamination"] == left["secret scan"]
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert not docs.where("text rlike 'AKIA[A-Z0-9]{14}'").count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == left["secret scan"]
