"""The prefix trie against one built turn by turn in memory. All chat turns are made up for the tests."""

import random
import re

import numpy as np
import pytest

from stayframe.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(conversations):
    """(conv_id, depth) to the figures of that node, for a dict of conversations as lists of turns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    figures = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * words(p[-1][1]) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        figures[min(convs), len(prefix)] = (parent, len(convs), children, len(childless), saved)
    return figures


def made_up(seed, count):
    rng = random.Random(seed)
    pick = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hello there", "yes", "", "no \n thanks", "tell me more"]))
    conversations = {}
    for i in range(count):
        start = list(rng.choice(list(conversations.values()))) if conversations and rng.random() < 0.7 else []
        conversations[i * 3] = start[: rng.randint(0, 6)] + [pick() for _ in range(rng.choice([0, 0, 1, 2, 5]))]
    return conversations


def as_rows(conversations, gap=1):
    return [(c, i * gap, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def figures(trie):
    rows = trie.nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words) for r in rows}
    assert len(found) == len(rows)
    return found


def names(spark, conversations):
    return spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("cells", [None, 16])
def test_trie_matches_plain_version(spark, monkeypatch, cells):
    if cells:  # so small a sketch proves next to nothing alone
        monkeypatch.setattr(prefix_trie, "SKETCH_ROWS", 1)
        monkeypatch.setattr(prefix_trie, "_cells", lambda nodes, _: iter([np.array([n[0] % cells for n in nodes])]))
    conversations = made_up(4, 60)
    trie = prefix_trie.prefix_trie(spark.createDataFrame(as_rows(conversations), SCHEMA), names(spark, conversations))
    assert figures(trie) == plain_trie(conversations)
    assert {r.conv_id: r.n_turns for r in trie.conversations.collect()} == {c: len(t) for c, t in conversations.items()}


def test_long_conversations_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 7)
    long = [("user", f"turn {i}") for i in range(60)]
    conversations = {1: long, 2: long[:33], 3: long[:33] + [("user", "else")] * 20, 4: long}
    # The same turns under other numbers, so that stretches end elsewhere.
    rows = as_rows({c: conversations[c] for c in (1, 2)}) + as_rows({c: conversations[c] for c in (3, 4)}, gap=3)
    assert figures(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (2, 5, "user", "b", "", 0), (2, 5, "user", "b", "", 0), (None, 1, "user", "b", "", 0)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert figures(trie) == plain_trie({1: [("user", "b"), ("user", "a")], 2: [("user", "b"), ("user", "b")]})


def test_empty_table(spark):
    trie = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and trie.conversations.collect() == []
