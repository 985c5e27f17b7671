"""Each text operator against a plain version of it, on small rows with nulls, copies, ties and very long texts."""

import os
import random
import re
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).parent))
from corpus import EXTRA, SCHEMA, documents, odd_texts, sentence

from stayframe.llm import (
    decontamination, language_id, near_duplicates, packing, quality_model, quality_rules, repeated_text, sharding, token_counts,
)
from stayframe.llm.shared import Spans, join_counted

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated_bytes(texts, length):
    """For each text a mask of the bytes in strings of ``length`` that start at two places or more."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    masks = []
    for t in texts:
        mask = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                mask[i : i + length] = True
        masks.append(mask)
    return masks


def test_repeats_match_plain_search(spark):
    rng = random.Random(1)
    shared = sentence(rng, 30)
    texts = odd_texts() + [sentence(rng, 20) + shared[a : a + n] + sentence(rng, 9) for a, n in ((0, 60), (3, 70), (9, 39), (9, 40), (9, 41), (30, 90), (12, 45))]
    got = {r.doc_id: r for r in repeated_text.remove_repeats(documents(spark, texts), length=40).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (text, mask) in enumerate(zip(raw, repeated_bytes(raw, 40))):
        row = got[i + 1]
        assert bytes(row.kept) == bytes(np.frombuffer(text, np.uint8)[~mask]), texts[i] and texts[i][:60]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(int), [0]))))
        assert [(s.start, s.end) for s in row.removed] == list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def test_long_texts_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART", 100)
    test_repeats_match_plain_search(spark)


def test_hashes_of_spans_in_any_stretch():
    data = np.random.default_rng(3).integers(0, 4, (1 << 21) + 5000).astype(np.uint8)
    data[(1 << 20) + 7 :][:3000] = data[5:3005]
    data[-3000:] = data[5:3005]
    starts = np.array([5, (1 << 20) + 7, len(data) - 3000, 6])
    assert len(set(Spans(data).hashes(starts, starts + 3000).tolist())) == 2
    assert Spans(data).hashes(starts, starts + 3000)[0] == Spans(data[5:3005]).hashes(np.array([0]), np.array([3000]))[0]


def test_join_with_very_frequent_keys(spark):
    many = spark.range(3000).selectExpr("if(id < 1500, 7, id % 1100) AS k", "id AS hot", "id % 2 AS parity").union(spark.createDataFrame([(None, 1, 1)], "k long, hot long, parity long"))
    counts = many.where("k IS NOT NULL").groupBy("k", "parity").count().where("k % 3 = 1").selectExpr("k", "parity", "count AS n", "k * 2 AS twice")
    got = join_counted(many, counts, ["k", "parity"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in many.join(counts, ["k", "parity"]).select("k", "parity", "hot", "twice").collect())


def test_repeated_rows_leave_nothing(spark):
    docs = documents(spark, [sentence(random.Random(2), 100)])
    assert [bytes(r.kept) for r in repeated_text.remove_repeats(docs.union(docs)).collect()] == [b"", b""]


def plain_fingerprint(text):
    words = re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts() + [t and t.upper() for t in odd_texts(5)] + odd_texts(5)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    prints = {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{v:016x}" for k, v in prints.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group


@pytest.mark.parametrize("flips", [1, 3, 6])
def test_links_over_many_shards(spark, flips):
    """Dense balls and scattered values, dealt to many shards, connect as all pairs do."""
    rng = np.random.default_rng(flips)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = [int(c) for c in centres]
    for centre in centres[:4]:
        for _ in range(150):
            values.append(int(centre) ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    values = np.unique(np.array(values, np.uint64))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = near_duplicates.connected(near_duplicates.linked_fingerprints(table, shard_rows=100))
    root = {r.a: r.b for r in found.collect()}
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    for _ in range(len(values)):
        new = np.where(near, label[None, :], len(values)).min(axis=1)
        if (new == label).all():
            break
        label = new
    expected = {frozenset(np.flatnonzero(label == k)) for k in set(label.tolist())}
    groups = {}
    for i, v in enumerate(values.view(np.int64).tolist()):
        groups.setdefault(root.get(v, v), set()).add(i)
    assert {frozenset(g) for g in groups.values()} == expected


def test_one_of_each_group_stays(odd):
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 3, 6, 8} <= ids and not {2, 4, 14} & ids


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rng = random.Random(8)
    one, two, three, four = (sentence(rng, 60) for _ in range(4))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, three), (None, four), (None, four)]
    docs = spark.createDataFrame([(i, t, None, None, None, *EXTRA) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (3, three), (None, four)], key=str)


def test_quality_measures_match_plain_counts(spark):
    rng = random.Random(4)
    line = sentence(rng, 12)
    texts = odd_texts() + [f"{line}\n{line}\n \n{line} ###", "tick tock " * 30, "a b c d e f g h i j a b c d e", "buy $$$ now!!! | home | news | about"]
    for row in quality_rules.assess(documents(spark, texts)).collect():
        text = texts[row.doc_id - 1] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        )
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_lines_are_cleaned_and_ruined_texts_rejected(spark):
    good = "A plain sentence with some words in it, and nothing wrong."
    texts = [f"{good}\n{good[::-1]}\nAll rights reserved.", f"{good}\n" + "home | news | about | contact | imprint | help | search\n" * 2, good, None]
    kept = quality_rules.keep_good(documents(spark, texts))
    assert kept.columns == SCHEMA.replace(",", " ").split()[::2]
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"{good}\n{good[::-1]}", 3: good}
    assert tuple(kept.first())[5:] == EXTRA


def test_line_rules_tell_prose_from_page_furniture(spark):
    prose = [
        "They had a hand in the design in May.", "The catalog in the hall is old.", "A dialog in two acts.", "Put another log in the fire.",
        "There was a sign in the window.", "We share only what we know.", "His share on the exchange fell.", "Bake each cookie for ten minutes.",
        "En condiciones de uso normales dura años.", "Les conditions d'utilisation de l'eau changent.", "Er wollte hier klickende Geräusche hören.",
        "I subscribe to that view.", "In terms of service, the inn is good.", "## Related Work", "### Results", "> > Quoted twice", "* * A nested item",
    ]
    furniture = [
        "All rights reserved.", "Licensed under CC BY-NC 4.0.", "Terms of use", "Sign in", "Home | Log in", "Please sign up to comment.", "Not a member? Sign up now!",
        "Subscribe to our newsletter", "Subscribe", "Share on Facebook", "We use cookies to improve your visit.", "Accept all cookies", "Privacy | Cookies",
        "Alle Rechte vorbehalten.", "Datenschutzerklärung", "TOUS DROITS RÉSERVÉS", "Politique de confidentialité", "Todos los derechos reservados.", "Haga clic aquí",
        "This website uses cookies.", "Click here", "© 2020 Example", "## $$$ win !!!", "* * *",
    ]
    lines = spark.createDataFrame([(x,) for x in prose + furniture], "line string")
    assert [r.line for r in lines.where(quality_rules.good_line(F.col("line"))).collect()] == prose


def test_leaks_found_and_clean_texts_left(spark):
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (9, 25, 40, 40, 3)]
    edited = items[2].split()
    edited[20] = "other"
    texts = [
        sentence(rng, 60) + " " + items[0].upper() + ", " + sentence(rng, 30), items[1], " ".join(edited) + " " + sentence(rng, 9),
        sentence(rng, 300), items[3][: len(items[3]) // 2], items[4], None, "", sentence(rng, 50) + " " + items[1] + " " + items[3],
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (9, None)], "item_id long, text string")
    docs = documents(spark, texts)
    expected = {(1, 0), (2, 1), (3, 2), (9, 1), (9, 3)}
    for size in (2000, 2):
        found = decontamination.find_leaks(docs, benchmark, items_per_pass=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {4, 5, 6, 7, 8}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_no_similar_window_is_missed():
    """Items with their ends cut off or words changed, against a comparison of all windows."""
    rng = random.Random(13)
    items = [sentence(rng, rng.randint(8, 60)) for _ in range(60)] + ["tick tock " * 9]
    index = decontamination.ItemIndex(tuple(items))
    n_found = 0
    for i, item in enumerate(items):
        words = item.split()
        for cut in (0, 0.1, 0.13, 0.15, 0.2):
            text = f"{sentence(rng, 30)} {' '.join(words[: len(words) - round(cut * len(words))])} {sentence(rng, 30)}".split()
            best = 0
            for start in range(len(text) - len(words) + 1):
                mine, theirs = (Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (text[start : start + len(words)], words))
                best = max(best, 2 * (mine & theirs).total() / (mine.total() + theirs.total()))
            found = {m["item"]: m["similarity"] for m in index.matches(decontamination.word_hashes([" ".join(text)])[0], 0.8)}
            assert found == ({i: best} if best >= 0.8 else {})
            n_found += len(found)
    assert n_found > 200


def test_items_without_spaces_are_found():
    item = "次の都市のうち日本の首都はどれですか"
    index = decontamination.ItemIndex((item, "short"))
    texts = [f"これは文章です。{item}。終わり", "これは別の文章です。首都の話ではありません", f"An English text and {item}"]
    assert [[m["similarity"] for m in index.matches(w, 0.8)] for w in decontamination.word_hashes(texts)] == [[1.0], [], [1.0]]


def test_packing_round_trip(spark):
    texts = odd_texts() + ["two  spaces", "a\n b \n c  ", "end <|endoftext|> of", "it's 100% tab\t\tx"] + [sentence(random.Random(i), 50 * i) for i in range(9)]
    docs = documents(spark, texts)
    pieces = packing.pack(docs, VOCABULARY, window=256, tokens_per_part=4000).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id - 1] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(own["length"].sum())
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert size == 256 or size < 256 and size & (size - 1) == 0


def test_mixture_follows_weights():
    queues = {s: [((s, i), 100) for i in range(300)] for s in "ab"}
    pieces = list(packing.serve(queues, {"a": 3.0, "b": 1.0}, 1000))
    early = Counter()
    for document, _, length, sequence, _ in pieces:
        if sequence < 20:
            early[document[0]] += length
    assert 0.7 < early["a"] / early.total() < 0.8


def test_every_window_follows_the_weights():
    """Documents far longer than a window leave room for the other sources too."""
    queues = {"a": [("a", 9000)] * 3, "b": [("b", 50)] * 180, "c": [("c", 7)] * 2}
    pieces = list(packing.serve(queues, {"a": 3.0, "b": 1.0, "c": 0.0}, 1000))
    shares = Counter()
    for document, _, length, sequence, _ in pieces:
        shares[sequence, document] += length
    assert all(abs(shares[i, "a"] - 750) <= 1 and abs(shares[i, "b"] - 250) <= 1 for i in range(36))
    assert shares[36, "a"] + shares[36, "b"] + shares[36, "c"] <= 16 and sum(shares.values()) == 36014


def test_every_packed_window_is_a_copy_of_the_whole(spark):
    """Also where documents are cut between parts and each source comes in one block."""
    rng = random.Random(12)
    rows = [(i, sentence(rng, 900 if i % 9 == 0 else 20), "abc"[i // 30]) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, VOCABULARY, window=256, tokens_per_part=4000).toPandas()
    target = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
    windows = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = windows[windows.sum(axis=1) == 256]
    assert len(full) > 50 and ((full - 256 * target).abs() <= 3).all(axis=None)
    weighted = packing.pack(docs, VOCABULARY, window=256, mixture={"a": 2, "b": 1, "c": 1}, tokens_per_part=4000).toPandas()
    assert weighted["length"].sum() == pieces["length"].sum()
    first = weighted[weighted["sequence_id"] < 9].groupby(["sequence_id", "source"])["length"].sum().unstack()
    assert ((first - [128, 64, 64]).abs() <= 3).all(axis=None)


def test_token_counts_match_greedy_search(odd):
    pieces = set(token_counts.vocabulary(VOCABULARY)) | {bytes([b]) for b in range(256)}
    longest = max(map(len, pieces))

    def greedy(word):
        rest, n = b" " + word, 0
        while rest:
            rest = rest[next(k for k in range(min(longest, len(rest)), 0, -1) if rest[:k] in pieces) :]
            n += 1
        return n

    texts = odd_texts()
    for row in token_counts.count_tokens(odd, VOCABULARY).collect():
        words = (texts[row.doc_id - 1] or "").encode().split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(map(greedy, words)))


@pytest.mark.parametrize("rows_per_range", [500_000, 20])
def test_shards_are_even_and_keep_copies_together(spark, rows_per_range):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(700)]
    texts += texts[:100] + ["the same text again and again"] * 400 + odd_texts()
    rows = sharding.assign_shards(documents(spark, texts), shards=5, rows_per_range=rows_per_range).toPandas()
    assert sorted(rows["doc_id"]) == list(range(1, len(texts) + 1))
    raw = {i + 1: (t or "").encode() for i, t in enumerate(texts)}
    assert all(s == len(raw[i]) + 16 and c == zlib.crc32(raw[i]) for i, s, c in zip(rows["doc_id"], rows["size"], rows["text_crc32"]))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    spread = rows.assign(text=rows["doc_id"].map(raw)).groupby("text")["shard"].nunique()
    assert spread.drop([b"the same text again and again"]).max() == 1


def test_a_pair_of_long_copies_shares_a_shard(spark):
    rng = random.Random(12)
    texts = [sentence(rng, 30) for _ in range(400)] + [sentence(rng, 90) for _ in range(20)] * 2
    rows = sharding.assign_shards(documents(spark, texts), shards=10).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()


def test_quality_model_learns_from_usable_labels_only(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 40) if i % 2 else " ".join(w.upper() + "$$" for w in sentence(rng, 40).split()) for i in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, i % 2 if i < 160 else 1 - i % 2) for i in range(240)], "doc_id long, quality int")
    rows = quality_model.score_quality(docs, labels, F.col("doc_id") <= 160).collect()
    assert len(rows) == 242 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.5) == ((r.doc_id - 1) % 2 == 1) for r in rows if 160 < r.doc_id <= 240)
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_languages_told_apart_by_text_alone(spark):
    rng = random.Random(10)
    syllables = {"xa": "ka lo mi tu re sha".split(), "yb": "ber ung sch ein auf tz".split()}
    make = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, make(lang := ("xa", "yb")[i % 2], 60 if i < 60 else 8 * (i - 59)), lang if i < 60 else None) for i in range(100)]
    rows += [(100, None, "xa"), (101, "123 !", "yb"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") < 60).collect()}
    assert all(found[i].lang_pred == ("xa", "yb")[i % 2] and 0.5 <= found[i].score <= 1 for i in range(100))
    assert all(found[i].lang_pred == "und" for i in (100, 101, 102))


def test_suffix_automaton_knows_exactly_the_substrings():
    text = [0, 1, 0, 0, 1, 2, 1, 0, 1]
    table = language_id.suffix_automaton(text, 3)
    inside = {tuple(text[a:b]) for a in range(9) for b in range(a, 10)}
    for n in range(1, 5):
        for word in np.ndindex(*[3] * n):
            state = 0
            for symbol in word:
                state = table[state, symbol]
                if not state:
                    break
            assert bool(state) == (word in inside)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeated_text.remove_repeats(empty), near_duplicates.near_duplicates(empty), near_duplicates.keep_one_of_each(empty),
        quality_rules.assess(empty), quality_rules.keep_good(empty), decontamination.find_leaks(empty, benchmark),
        packing.pack(empty, VOCABULARY), token_counts.count_tokens(empty, VOCABULARY), sharding.assign_shards(empty),
        quality_model.score_quality(empty, labels, F.lit(True)), language_id.identify_languages(empty, F.lit(True)),
    ):
        assert result.count() == 0
