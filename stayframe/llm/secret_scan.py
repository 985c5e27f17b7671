"""Secrets in documents: patterns first, then structure.

Three patterns report assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond these, whatever looks like base64 or hexadecimal is decoded
and reported only if its content proves what it is: a private key, whose nested lengths
must add up, or a signed token, whose header must name an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
FINDINGS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Three parts joined by dots. Each run of characters is tried from its beginning only, so that long ones take no longer.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_ARMOUR = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]{0,40}KEY-----")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: What may interrupt encoded data: white space, real or escaped, escaped slashes, and the joints of string literals.
_BREAK = re.compile(r"""(?:\\+[nrt]|\\*\s|\\+(?=/)|\\*["'][\s+,.\\]*["'])+""")
_PIECE = re.compile(r"[A-Za-z0-9+/_-]+")
#: How private keys begin in base64 and hexadecimal.
_KEY_START = re.compile(r"(?:M[A-I]|b3BlbnNzaC1r|30)[A-Za-z0-9+/_-]{14}")
_OPENSSH = b"openssh-key-v1\0"
#: The longest key in characters, many times the size of any in use.
_LONGEST_KEY = 1 << 18


def _base64(text: str) -> bytes:
    """Decode either base64 alphabet, with or without padding; empty if it can't be."""
    text = "".join(text.split()).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag and content of each DER element in ``data``, or None if the lengths don't fill it exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            octets = length & 0x7F
            if not 1 <= octets <= 4 or at + octets > len(data):
                return None
            length, at = int.from_bytes(data[at : at + octets], "big"), at + octets
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key: PKCS#8, PKCS#1, SEC 1, an encrypted PKCS#8, or OpenSSH's own format."""
    if data.startswith(_OPENSSH):
        at, lengths = len(_OPENSSH), 0
        while lengths < 3 and at + 4 <= len(data):  # cipher, derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            lengths += 1
        return lengths == 3 and at + 4 <= len(data)
    if data[:1] != b"\x30":
        return False
    outer = _elements(data)
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    integer, octets, sequence = 2, 4, 0x30
    tags = [tag for tag, _ in inner]
    named = lambda content: (parts := _elements(content)) is not None and bool(parts) and parts[0][0] == 6
    if tags[:3] == [integer, sequence, octets]:
        return named(inner[1][1])
    if tags[:2] == [sequence, octets] and len(tags) == 2:
        return named(inner[0][1])
    if tags[:2] == [integer, octets]:
        return inner[0][1] == b"\x01" and len(inner[1][1]) >= 16
    return len(tags) >= 9 and tags[:9] == [integer] * 9


def _stated_size(data: bytes) -> int:
    """The size that a key's first bytes state for the whole; 0 if they are no key's or too few to tell.

    A key begins with a version number or with a list that fits into it, which hardly any other data do.
    """
    number = lambda at: int.from_bytes(data[at : at + 4], "big")
    if data.startswith(_OPENSSH):
        def skip(at: int, fields: int) -> int:
            for _ in range(fields):
                if at + 4 > len(data):
                    return at if at > _LONGEST_KEY else 0
                at += 4 + number(at)
            return at

        at = skip(len(_OPENSSH), 3)  # cipher, derivation and its options
        if at == 0 or at > _LONGEST_KEY:
            return at
        return skip(at + 4, min(number(at), 16) + 1) if at + 4 <= len(data) else 0  # public keys and the private part
    if data[:1] != b"\x30" or len(data) < 6:
        return 0
    octets = data[1] & 0x7F if data[1] & 0x80 else 0
    if octets > 4:
        return 0
    size, at = int.from_bytes(data[2 : 2 + octets], "big") if octets else data[1], 2 + octets
    version, nested = data[at : at + 2] == b"\x02\x01", data[at : at + 1] == b"\x30" and (data[at + 1] & 0x80 or data[at + 1] + 2 < size)
    return at + size if version or nested else 0


def _key_end(text: str, start: int) -> int | None:
    """Where the encoded private key that begins at ``start`` ends, over line breaks; None if there is none.

    The key states its own size, so words that follow it are not taken for a part of it.
    """
    hexadecimal = text.startswith("30", start)
    decode = (lambda t: bytes.fromhex(t) if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", t) else b"") if hexadecimal else _base64
    digits = lambda size: 2 * size if hexadecimal else -(-4 * size // 3)
    pieces, held, at = [], 0, start
    needed = digits(_stated_size(decode(text[start : start + 16])))
    openssh = text.startswith("b3Blbn", start)
    if not (openssh or 0 < needed <= min(len(text) - start, _LONGEST_KEY)):
        return None
    # Read no more than the key still needs; an OpenSSH key tells its size as it is read.
    while held < _LONGEST_KEY and (piece := _PIECE.match(text, at, at + (needed - held if needed > held else max(held, 400)))):
        pieces.append(piece[0])
        held += len(piece[0])
        if openssh:
            whole = "".join(pieces)
            needed = digits(_stated_size(decode(whole[: len(whole) // 4 * 4])))
            if needed > _LONGEST_KEY:
                return None
        if 0 < needed <= held:
            end = piece.end() - (held - needed)
            if not is_private_key(decode("".join(pieces)[:needed])):
                return None
            return end + len(re.match("={0,2}", text[end : end + 2])[0])
        at = piece.end()
        if not _PIECE.match(text, at, at + 1):
            gap = _BREAK.match(text, at)
            if not gap:
                return None
            at = gap.end()
    return None


def _armoured(text: str) -> Iterator[tuple[int, int]]:
    """Places of private keys between a BEGIN line and the next END line."""
    begin = None
    for line in _ARMOUR.finditer(text):
        if line[1] == "BEGIN":
            begin = line
        elif begin:
            if is_private_key(_base64(_BREAK.sub("", text[begin.end() : line.start()]))):
                yield begin.start(), line.end()
            begin = None


def _signed(text: str) -> Iterator[tuple[int, int]]:
    """Places of signed tokens, which begin like an encoded JSON object."""
    for run in _DOTTED.finditer(text):
        start = run[0].find("ey", 0, run[0].index("."))
        if start >= 0 and is_signed_token(run[0][start:]):
            yield run.start() + start, run.end()


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot decodes to a JSON object that names an algorithm."""
    try:
        header = json.loads(_base64(text.partition(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def scan(text: str) -> list[tuple[str, int, int]]:
    """All findings in a text as kind, start and end (exclusive) in characters, by start, then kind.

    Findings of one kind don't overlap; findings of different kinds may.
    """
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "ey" in text and "." in text:
        found += [("signed_token", *span) for span in _signed(text)]
    keys = []
    if "-----BEGIN " in text:
        keys = list(_armoured(text))
    at = 0
    while m := _KEY_START.search(text, at):
        # Keys are in order: the last one before this place is the only one that it can lie in.
        before = bisect_right(keys, m.start(), key=lambda span: span[0]) - 1
        inside = keys[before][1] if before >= 0 and m.start() < keys[before][1] else None
        end = inside or _key_end(text, m.start())
        if end and not inside:
            keys.insert(before + 1, (m.start(), end))
        at = end or m.start() + 2
    for m in _ENCODED.finditer(text):
        before = bisect_right(keys, m.start(), key=lambda span: span[0]) - 1
        if before >= 0 and m.start() < keys[before][1]:
            continue
        hexadecimal = re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", m[0])
        if is_private_key(_base64(m[0])) or hexadecimal and is_private_key(bytes.fromhex(m[0])):
            keys.insert(before + 1, m.span())
    found += [("private_key", *span) for span in keys]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def findings(text: Column) -> Column:
    """A column with all findings in each text; none for a null text."""

    @F.pandas_udf(FINDINGS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scan(t or "")] for t in texts], dtype=object)

    return find(text)


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``findings`` of every row, an empty list where there are none."""
    return docs.select(docs[id_col].alias("doc_id"), findings(docs[text_col]).alias("findings"))


def masked(text: str, mask: str) -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mask``."""
    out, at, last = [], 0, 0
    for _, start, end in scan(text):
        if start >= last:
            out += [text[at:start] if start > at else "", mask]
        last = at = max(last, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; other text, nulls and columns stay as they are."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else masked(t, mask) for t in texts], dtype=object)

    return docs.withColumn(text_col, clean(docs[text_col]))
