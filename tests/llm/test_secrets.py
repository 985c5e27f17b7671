"""Secret findings on made-up credentials: none of them opens anything."""

import base64
import json
import sys
import time
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from corpus import documents, odd_texts

from stayframe.llm import secret_scan


def element(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def encoded(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


# Made up for the test: the structure of a private key with zeros for its numbers.
KEY = element(0x30, element(2, b"\0") + element(0x30, element(6, b"\x2a\x03\x04")) + element(4, bytes(range(200))))
TOKEN = ".".join((encoded(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()), encoded(b'{"sub":"nobody"}'), encoded(bytes(20))))


def kinds(text):
    return [(kind, text[a:b]) for kind, a, b in secret_scan.scan(text)]


def test_patterns():
    assert kinds('é Password: "abcdefghijkl" x') == [("assign", 'Password: "abcdefghijkl')]
    assert kinds("token=short secret = token: abcdefghijkl") == []  # the second match takes the word "token"
    assert kinds("AKIAABCDEFGHIJKLMN AKIASHORT") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert kinds("api_key=0123456789abcdef") == [("assign", "api_key=0123456789abcdef"), ("hex", "0123456789abcdef")]
    assert kinds("0123456789abcde") == []


def test_structures():
    assert kinds(f"see {TOKEN} there") == [("signed_token", TOKEN)]
    assert kinds("see eyJub3RoaW5nIjoxfQ.abcdef.abcdef there") == []  # its header names no algorithm
    body = base64.b64encode(KEY).decode()
    assert ("private_key", body) in kinds(f"key {body} end")
    assert ("private_key", KEY.hex()) in kinds(KEY.hex())
    broken = base64.b64encode(KEY[:-1]).decode()
    assert not [k for k, _ in kinds(broken) if k == "private_key"]
    folded = "\n".join(body[i : i + 64] for i in range(0, len(body), 64))
    block = f"-----BEGIN PRIVATE KEY-----\n{folded}\n-----END PRIVATE KEY-----"
    assert ("private_key", block) in kinds(f"a {block} b")


def test_keys_over_line_breaks():
    """Real and escaped breaks, with and without BEGIN and END lines, in the same made-up key."""
    body = base64.b64encode(KEY).decode()
    lines = [body[i : i + 64] for i in range(0, len(body), 64)]
    keys = lambda text: [found for kind, found in kinds(text) if kind == "private_key"]
    for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", '\\n" +\n    "'):
        folded = gap.join(lines)
        block = f"-----BEGIN PRIVATE KEY-----{gap}{folded}{gap}-----END PRIVATE KEY-----"
        assert keys(json.dumps({"id": "x"}) + f' "private_key": "{block}{gap}"') == [block]
        assert keys(f"the key{gap}{folded}{gap}thanks{gap}bye") == [folded]
        assert not keys(f"the key{gap}{gap.join(lines[:-1])}{gap}thanks")
    assert keys(json.dumps({"key": body}).replace("/", "\\/")) == [body.replace("/", "\\/")]
    number = lambda n: n.to_bytes(4, "big")
    # Made up for the test: the outline of an OpenSSH key with zeros for its numbers.
    openssh = b"openssh-key-v1\0" + (number(4) + b"none") * 2 + number(0) + number(1) + number(51) + bytes(51) + number(136) + bytes(136)
    body = base64.b64encode(openssh).decode()
    for wrapped in ("\n".join(body[i : i + 70] for i in range(0, len(body), 70)), "\n".join(KEY.hex()[i : i + 60] for i in range(0, 2 * len(KEY), 60))):
        assert keys(f"see\n{wrapped}\nthanks") == [wrapped]


def test_documents(spark):
    texts = odd_texts() + [f"x {TOKEN} y password=abcdefghijklmn0123456789abcdef z"]
    docs = documents(spark, texts)
    rows = {r.doc_id: [f.kind for f in r.findings] for r in secret_scan.scan_documents(docs).collect()}
    assert len(rows) == len(texts) and rows[len(texts)] == ["signed_token", "assign", "hex"] and not rows[3]
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    by_id = {r.doc_id: r.text for r in masked.collect()}
    assert by_id[len(texts)] == "x [secret] y [secret] z"
    assert all(by_id[i + 1] == t for i, t in enumerate(texts[:-1]) if not secret_scan.scan(t or ""))


def test_time_grows_with_the_text_only():
    """Long runs that begin like a key or token over and over, made up for the test."""
    for run in ("30", "MIIE", "ey", "b3BlbnNzaC1rZXktdjEA", "-----BEGIN PRIVATE KEY-----\n", "a.", base64.b64encode(bytes(range(256))).decode()):
        started = time.process_time()
        secret_scan.scan(run * (1_000_000 // len(run)))
        assert time.process_time() - started < 20, run[:20]
