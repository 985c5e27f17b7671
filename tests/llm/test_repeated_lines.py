"""Line removal against a plain version of it, on small made-up documents with odd rows."""

import sys
from collections import defaultdict
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, documents, odd_texts

from stayframe.llm import repeated_lines

SPACES = " \t\n\x0b\x0c\r"
TEXTS = [
    "All rights reserved.\nfirst text\n  ALL RIGHTS RESERVED. \n",
    "\n\nall rights reserved.\r\nsecond text\nÉtat des lieux, page",
    "état des lieux, page\nshort\nshort\nétat des lieux, page ",
    "short\nUnique line of this text\nUnique line of this text",
    "all rights reserved.",
    "exactly 10\nexactly 9",
    "Exactly 10\nExactly 9\n\n",
]


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain(texts, min_documents=2):
    """For each numbered text its lines and those that stay."""
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    repeated = {k: min(ids) for k, ids in holders.items() if len(k) >= 10 and len(ids) >= min_documents}
    result = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if repeated.get(key(x), i) == i]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_match_plain_search(spark):
    texts = TEXTS + odd_texts() + ["\n".join(f"line number {i % 3000}" for i in range(9000)), "Line Number 17\nend"]
    docs = documents(spark, texts)
    assert rows(repeated_lines.drop_repeated_lines(docs)) == sorted(plain(list(enumerate(texts, 1))))
    assert rows(repeated_lines.drop_repeated_lines(docs, min_documents=3)) == sorted(plain(list(enumerate(texts, 1)), 3))


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, TEXTS)
    once = rows(repeated_lines.drop_repeated_lines(docs))
    assert rows(repeated_lines.drop_repeated_lines(docs.union(docs))) == sorted(once * 2)


def test_rows_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "a shared line\nx"), (None, "a shared line"), (5, "A shared line")], "doc_id long, text string")
    got = {(r.doc_id, r.kept) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == {(None, "x"), (None, ""), (5, "A shared line")}


def test_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
