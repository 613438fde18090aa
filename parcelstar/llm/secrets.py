"""Find secrets in texts: labelled values, access keys, long hex runs and structurally confirmed keys and tokens.

Three patterns need no confirmation.  Everything else that looks like base64
or hex is decoded, and reported only when what it decodes to has the structure
of a secret: a private key whose nested DER lengths all fit, an OpenSSH private
key whose length-prefixed fields all fit, or a signed token whose header names
an algorithm.  Values that hold another encoded secret are decoded twice.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelstar.llm.texts import keyed_texts, slices

KINDS = ("assign", "access", "hex", "private_key", "openssh_key", "signed_token")
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Every access key, hex run and encoded candidate lies within one of these runs.
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# What may stand between the lines of a block: a line break, real or escaped, with indentation and quote marks.
GAP = r"""[\x20\t"'\\]*(?:\\[rn]|[\r\n])(?:\\+[rn]|[\x20\t\r\n"'>|\\]|\+(?=[\x20\t]*[\r\n]))*"""
BETWEEN = re.compile(GAP)
BASE64 = re.compile(rf"[A-Za-z0-9+/]+(?:{GAP}[A-Za-z0-9+/]+)*")
PART = re.compile(r"[A-Za-z0-9_-]+")
TOKEN = re.compile(r"([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
ANY_HEX = re.compile(rf"[0-9a-fA-F]+(?:{GAP}[0-9a-fA-F]+)*")
ARMOUR_END = re.compile(rb"=*\s*-----END [^-]*-----\s*")

SEQUENCE, INTEGER, OCTETS, OID = 0x30, 0x02, 0x04, 0x06
JSON = json.JSONDecoder()
OPENSSH = b"openssh-key-v1\0"
# How a signed token, and a DER sequence, an OpenSSH key, PEM armour and a signed token in hex and base64, begin.
START = re.compile(
    r"(?=(?P<token>e[wy])|(?P<hex>30|6[fF]70656[eE]|2[dD]2[dD]2[dD]2[dD]|6579)|(?P<base64>M[A-P]|b3Bl|LS0t|ZXlK))"
)


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``; None if its length does not parse."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return data[at], start, start + size


def _children(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    found = []
    while start < end:
        child = _element(data, start)
        if child is None or child[2] > end:
            return None
        found.append(child)
        start = child[2]
    return found


def private_key_length(data: bytes, at: int = 0) -> int:
    """Bytes of the DER private key (PKCS#1, PKCS#8, encrypted PKCS#8 or SEC1) at ``at``; 0 if there is none."""
    top = _element(data, at)
    if top is None or top[0] != SEQUENCE or top[2] > len(data):
        return 0
    parts = _children(data, top[1], top[2])
    if not parts:
        return 0
    tags = [tag for tag, _, _ in parts]
    version = data[parts[0][1] : parts[0][2]] if tags[0] == INTEGER else None
    named = next((p for p in parts[:2] if p[0] == SEQUENCE), None)
    inner = _children(data, named[1], named[2]) if named else None
    rsa = version == b"\0" and len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    elliptic = version == b"\1" and tags[1:2] == [OCTETS]
    wrapped = version in (b"\0", b"\1") and tags[1:3] == [SEQUENCE, OCTETS] and inner and inner[0][0] == OID
    encrypted = tags == [SEQUENCE, OCTETS] and inner and inner[0][0] == OID
    return top[2] - at if rsa or elliptic or wrapped or encrypted else 0


def openssh_key_length(data: bytes, start: int = 0) -> int:
    """Bytes of the OpenSSH private key at ``start``: cipher, derivation, options, keys, private part."""
    if not data.startswith(OPENSSH, start):
        return 0
    at = start + len(OPENSSH)

    def field(at: int) -> int:
        size = int.from_bytes(data[at : at + 4], "big")
        return at + 4 + size if at + 4 + size <= len(data) else 0

    for _ in range(3):
        at = at and field(at)
    if not at or not 1 <= int.from_bytes(data[at : at + 4], "big") <= 16:
        return 0
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    for _ in range(keys + 1):
        at = at and field(at)
    return at and at - start


def _decoded(text: str) -> bytes:
    """As much of ``text`` as decodes from base64, either alphabet."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[:-1] if len(text) % 4 == 1 else text
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def is_signed_token(header: str, body: str, signature: str) -> bool:
    """Whether three dotted parts are a signed token: a JSON header that names an algorithm, a body, a signature."""
    try:
        head = json.loads(_decoded(header))
    except ValueError:
        return False
    named = isinstance(head, dict) and isinstance(head.get("alg"), str)
    return named and bool(_decoded(body)) and (bool(signature) or head["alg"].lower() == "none")


class Block:
    """The letters of an encoded block without what stands between its lines, decoded once for each alignment."""

    def __init__(self, text: str, start: int, base64: bool):
        self.end = (BASE64 if base64 else ANY_HEX).match(text, start).end()
        self.base64, self.unit = base64, 4 if base64 else 2
        gaps = [m.span() for m in BETWEEN.finditer(text, start, self.end)]
        self.places = [start, *(b for _, b in gaps)]  # where each line starts in the text
        ends = [*(a for a, _ in gaps), self.end]
        self.before = list(accumulate((b - a for a, b in zip(self.places, ends)), initial=0))  # letters before each line
        self.letters = "".join(text[a:b] for a, b in zip(self.places, ends))
        self.data: dict[int, bytes] = {}
        self.inner: dict[int, list[tuple[str, int, int]]] = {}

    def secret(self, start: int, nested: bool) -> tuple[str, int]:
        """Kind and end, in the text, of the secret that starts at ``start`` in the text; end 0 if there is none."""
        line = bisect_right(self.places, start) - 1
        first = self.before[line] + start - self.places[line]
        if first >= self.before[line + 1]:  # between two lines
            return "", 0
        shift = first % self.unit
        if shift not in self.data:
            letters = self.letters[shift:]
            self.data[shift] = _decoded(letters) if self.base64 else bytes.fromhex(letters[: len(letters) // 2 * 2])
        kind, size = self._structure(shift, first // self.unit * (3 if self.base64 else 1), nested)
        if not size:
            return "", 0
        last = first + (-(-size * 4 // 3) if self.base64 else 2 * size) - 1
        line = bisect_right(self.before, last) - 1
        return kind, self.places[line] + last - self.before[line] + 1

    def _structure(self, shift: int, at: int, nested: bool) -> tuple[str, int]:
        """Kind and size of the secret at ``at`` in the decoded letters; size 0 if there is none."""
        data = self.data[shift]
        if size := private_key_length(data, at):
            return "private_key", size
        if size := openssh_key_length(data, at):
            return "openssh_key", size
        if nested and data.startswith((b"-----BEGIN", b"ey"), at):
            text = data.decode("latin-1") if shift not in self.inner else ""
            inner = self.inner.setdefault(shift, list(encoded_secrets(text, nested=False)) if text else [])
            following = bisect_left(inner, at, key=lambda s: s[1])
            if following < len(inner):
                kind, start, end = inner[following]
                if start == at:
                    return kind, end - at
                if data.startswith(b"-----BEGIN", at) and data.find(b"-----BEGIN", at + 1, start) < 0:
                    armour = ARMOUR_END.match(data, end)
                    return kind, (armour.end() if armour else end) - at
        return "", 0


class Header:
    """A run of letters that may end in a signed token's header, decoded once for each alignment."""

    def __init__(self, text: str, start: int):
        self.start, self.end = start, PART.match(text, start).end()
        self.letters = text[start : self.end] if text.startswith(".", self.end) else ""
        self.data: dict[int, str] = {}

    def opens(self, start: int) -> bool:
        """Whether what is left of the run from ``start`` on decodes to one JSON value."""
        first = start - self.start
        shift = first % 4
        if shift not in self.data:
            self.data[shift] = _decoded(self.letters[shift:]).decode("latin-1")
        try:
            return not self.data[shift][JSON.raw_decode(self.data[shift], first // 4 * 3)[1] :].strip()
        except (ValueError, RecursionError):
            return False


def encoded_secrets(text: str, nested: bool = True) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each encoded candidate in ``text`` that decodes to the structure of a secret."""
    done = 0
    blocks: dict[str, Block] = {}
    header: Header | None = None
    for run in RUN.finditer(text):
        for found in START.finditer(text, run.start(), run.end()):
            start, form = found.start(), found.lastgroup
            if start < done:
                continue
            if form == "token":
                if header is None or start >= header.end:
                    header = Header(text, start)
                if header.opens(start) and (token := TOKEN.match(text, start)) and is_signed_token(*token.groups()):
                    done = token.end()
                    yield "signed_token", start, done
                continue
            if form not in blocks or start >= blocks[form].end:
                blocks[form] = Block(text, start, form == "base64")
            kind, end = blocks[form].secret(start, nested)
            if end:
                done = end
                while form == "base64" and text.startswith("=", done):
                    done += 1
                yield kind, start, done


def secrets_of(text: str) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in code points, by start, then in the order of ``KINDS``."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    for run in RUN.finditer(text):
        if "AKIA" in run[0]:
            found += (("access", m.start(), m.end()) for m in ACCESS.finditer(text, run.start(), run.end()))
        found += (("hex", m.start(), m.end()) for m in HEX.finditer(text, run.start(), run.end()))
    found += encoded_secrets(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every text: ``id_col`` and ``secrets``, an array of (kind, start, end).

    Positions are code points, the end is exclusive.  Each input row gives one
    row, repeated rows and ids too; a NULL or empty text has no secrets; other
    columns are ignored.  Whole texts are scanned, whatever their length.
    """
    rows = keyed_texts(df, id_col, text_col)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([secrets_of(text) for text in batch.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "secrets"])

    out = rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, secrets {SPAN}")
    return out.withColumnRenamed("id", id_col)
