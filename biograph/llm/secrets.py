"""Finding credentials in texts.

Three kinds go by their looks: values assigned to names like ``password``,
access key ids and long hexadecimal strings.  Others are reported only if their
structure confirms them: base64 and hexadecimal runs are decoded, and must hold
a private key whose nested lengths add up, or another text with a secret in it;
dotted tokens must start with a header that names a signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)"
                      r"[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Kinds in the order in which spans that start together are given.
BY_LOOKS = ("assign", "access", "hex")
BY_STRUCTURE = ("private_key", "ssh_key", "signed_token", "encoded_secret")
KINDS = BY_LOOKS + BY_STRUCTURE

# Encoded keys run over lines, in quoted strings over escaped line ends.
LINE_END = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
BASE64_RUN = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/\\]))[A-Za-z0-9+/]{40,}"
                        rf"(?:{LINE_END}[A-Za-z0-9+/]+)*={{0,2}}")
BASE64_PART = re.compile(rf"{LINE_END}|([A-Za-z0-9+/=]+)")
HEX_RUN = re.compile(r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{2}){40,}")
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

# Encodings inside encodings that are opened.
MAX_DEPTH = 3

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH_MAGIC = b"openssh-key-v1\0"


def _der_value(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the content of the DER value at ``at``, or None if
    it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        digits = size & 0x7F
        size, start = int.from_bytes(data[start:start + digits], "big"), start + digits
        if not 1 <= digits <= 4:
            return None
    return (tag, start, start + size) if start + size <= end else None


def _der_values(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The values that fill the stretch exactly; none if they don't."""
    values = []
    while at < end:
        value = _der_value(data, at, end)
        if value is None:
            return []
        values.append(value)
        at = value[2]
    return values


def private_key_size(data: bytes) -> int:
    """Length of the DER private key (RSA, DSA, elliptic curve or with a named
    algorithm) that ``data`` starts with, or 0."""
    outer = _der_value(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE:
        return 0
    values = _der_values(data, *outer[1:])
    tags = [tag for tag, _, _ in values]
    if len(tags) < 2 or tags[0] != INTEGER or values[0][2] - values[0][1] != 1:
        return 0
    version = data[values[0][1]]
    if version == 0 and tags in ([INTEGER] * 9, [INTEGER] * 6):
        return outer[2]
    if version == 1 and tags[1] == OCTETS and set(tags[2:]) <= {0xA0, 0xA1}:
        return outer[2]
    if version <= 1 and tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = _der_values(data, *values[1][1:])
        if algorithm and algorithm[0][0] == OBJECT_ID:
            return outer[2]
    return 0


def openssh_key_size(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` starts with, or 0."""
    if not data.startswith(OPENSSH_MAGIC):
        return 0
    at = len(OPENSSH_MAGIC)

    def skip(fields: int) -> bool:
        nonlocal at
        for _ in range(fields):
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            if at > len(data):
                return False
        return True

    if not skip(3):  # cipher, key derivation and its options
        return 0
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    return at if 1 <= keys <= 16 and skip(keys + 1) else 0


def _confirmed(data: bytes, depth: int) -> tuple[str, int] | None:
    """Kind and length of the secret that decoded bytes start with or are."""
    for kind, size in (("private_key", private_key_size(data)), ("ssh_key", openssh_key_size(data))):
        if size:
            return kind, size
    if depth < MAX_DEPTH and data.isascii():
        text = data.decode("ascii")
        if next(structured_spans(text, depth + 1), None) or any(_spans_by_looks(text, confirmed=True)):
            return "encoded_secret", len(data)
    return None


def _is_signed_header(part: str, payload: str) -> bool:
    def fields(encoded: str) -> object:
        return json.loads(base64.urlsafe_b64decode(encoded + "=" * (-len(encoded) % 4)))

    try:
        header = fields(part)
        return (isinstance(header, dict) and isinstance(header.get("alg"), str)
                and header["alg"] != "none" and ("enc" in header or isinstance(fields(payload), dict)))
    except (ValueError, RecursionError):  # not base64, not UTF-8 or not JSON
        return False


def _decoded_run(parts: list[re.Match], depth: int) -> tuple[int, str] | None:
    """(end, kind) of the secret that base64 letters over several lines hold."""
    letters = "".join(p[1] for p in parts).rstrip("=")
    found = _confirmed(base64.b64decode(letters[:len(letters) - (len(letters) % 4 == 1)] + "=="), depth)
    if not found:
        return None
    left = -(-found[1] * 4 // 3)
    for p in parts:  # the last one needed holds the secret's last byte
        if left <= len(p[1]):
            padding = len(p[1]) - left - len(p[1][left:].lstrip("="))
            return p.start() + left + padding, found[0]
        left -= len(p[1])
    return None


def structured_spans(text: str, depth: int = 0) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of every secret that its structure confirms."""
    run = BASE64_RUN.search(text)
    while run:
        parts = [p for p in BASE64_PART.finditer(text, *run.span()) if p[1]]
        # The next line may be no part of it.
        found = _decoded_run(parts, depth) or len(parts) > 1 and _decoded_run(parts[:1], depth)
        if found:
            yield run.start(), *found
        run = BASE64_RUN.search(text, found[0] if found else run.end())
    for m in HEX_RUN.finditer(text):
        found = _confirmed(binascii.unhexlify(m[0]), depth)
        if found:
            yield m.start(), m.start() + 2 * found[1], found[0]
    for m in DOTTED.finditer(text):
        if _is_signed_header(m[1], m[2]):
            yield *m.span(), "signed_token"


def _spans_by_looks(text: str, confirmed: bool = False) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that go by their looks; those that
    hardly occur by chance in decoded bytes only, if ``confirmed``."""
    for m in ASSIGNED.finditer(text):
        if len(m[1]) >= 8:
            yield *m.span(), "assign"
    for m in ACCESS_ID.finditer(text):
        yield *m.span(), "access"
    if not confirmed:
        for m in HEX.finditer(text):
            yield *m.span(), "hex"


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in the text, in order."""
    spans = [*_spans_by_looks(text), *structured_spans(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``documents`` with the column ``into``: an array of (kind, start, end) of
    every secret in the text, by start, then by kind in the order of ``KINDS``.
    Positions count code points; the end is exclusive.  Spans may overlap.

    Null and empty texts hold none; repeated rows are searched each on their
    own; a column named ``into`` is replaced."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t.as_py() or "")]
                         for t in texts], kind)

    return documents.withColumn(into, spans(text))
