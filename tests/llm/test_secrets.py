"""Secret scans.  All credentials and keys here are made up for the test: their
encodings are built from small numbers and zeros."""

import base64
import hashlib
import json
import re

import pytest

from biograph.llm import jobs
from biograph.llm.secrets import find_secrets, secret_spans


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def number(value, size=1):
    return der(2, value.to_bytes(size, "big"))


RSA = der(0x30, number(0), *[number(i + 2, 40) for i in range(8)])
NAMED = der(0x30, number(0), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(32))))
CURVE = der(0x30, number(1), der(4, bytes(32)), der(0xA0, der(6, b"\x2a\x86\x48")))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2b\x65\x70")), der(3, bytes(33)))


def field(data):
    return len(data).to_bytes(4, "big") + data


SSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") \
    + (1).to_bytes(4, "big") + field(bytes(51)) + field(bytes(136))


def b64(data):
    return base64.b64encode(data).decode()


def token(header, payload):
    return ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=")
                    for p in (header, payload)) + ".c2lnbmVk"


def lines(text, end="\n"):
    return end.join(text[i:i + 64] for i in range(0, len(text), 64))


@pytest.mark.parametrize("data, kind", [(RSA, "private_key"), (NAMED, "private_key"),
                                        (CURVE, "private_key"), (SSH, "ssh_key")])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\\n", "\n    "])
def test_keys_are_found_in_every_layout(data, kind, end):
    body = lines(b64(data), end)
    text = f"é -----BEGIN KEY-----{end}{body}{end}-----END KEY----- and so on"
    start = text.index(b64(data)[:40])
    assert secret_spans(text) == [(start, start + len(body), kind)]
    bare = f"see {body}\nwords on the next line"
    assert secret_spans(bare) == [(4, 4 + len(body), kind)]
    assert (2, 2 + 2 * len(data), kind) in secret_spans("x " + data.hex().upper())


def test_structure_that_does_not_add_up_is_no_key():
    for data in (RSA[:-1], RSA[:8] + b"\x7f" + RSA[9:], PUBLIC, SSH[:-1], bytes(90), RSA[1:]):
        assert secret_spans(f"see {b64(data)} there") == []


def test_signed_tokens_need_a_header_that_names_an_algorithm():
    good = token({"alg": "HS256", "typ": "JWT"}, {"sub": "1"})
    assert secret_spans(f"a {good}, b") == [(2, 2 + len(good), "signed_token")]
    for bad in (token({"typ": "JWT", "kid": "12"}, {}), token({"alg": "none", "t": "JWT"}, {}),
                token(["alg", "HS256"], {}), "eyJhbGciOiJIUzI1NiJ9x.e30.c2ln", "e" + good[3:]):
        assert secret_spans(f"a {bad} b") == []


def test_encodings_inside_encodings():
    outer = b64(f"key: {lines(b64(RSA))}\n".encode())
    assert secret_spans(f"data: {outer}\ntype: other") == [(6, 6 + len(outer), "encoded_secret")]
    assert secret_spans("data: " + b64(b"nothing but plain words in this text, " * 3)) == []


BASE = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
TEXTS = [
    None, "", "password = 'abcdefgh'", "PassWord:short token=longer_value.1", "api_key=\"x\" apikey: 12345678",
    "AKIA" + "B" * 12, "AKIA" + "B" * 11, "AKIAAKIA0123456789 AKIA", "ab" * 16, "ab" * 15 + "c", "é" * 9 + "0f" * 20,
    "token = token = abcdefghij", "ſecret=abcdefgh toKen: abcdefgh", "secret==abcdefgh", "secret: : abcdefgh",
    "word " * 50_000 + "secret=" + "a1" * 20_000, "😀 passwd\t=abcdefgh passwd  =  \"\"abcdefgh",
]


def test_spans_by_looks_equal_their_plain_patterns(spark):
    rows = [(i // 2, t, "kept") for i, t in enumerate(TEXTS + TEXTS[2:4] * 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = find_secrets(df).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        expected = [(m.start(), kind, m.end()) for kind, (pattern, keep) in BASE.items()
                    for m in re.finditer(pattern, r.text or "") if keep(m)]
        order = list(BASE).index
        expected.sort(key=lambda s: (s[0], order(s[1])))
        assert [(s.start, s.kind, s.end) for s in r.secrets if s.kind in BASE] == expected
        assert r.kind == "kept"
    assert find_secrets(df.limit(0)).count() == 0


def test_digests_of_a_folder(spark, tmp_path):
    key = b64(NAMED)
    texts = [None, "plain", f"secret: abcdefgh {'0a' * 16}", f"é {key} AKIA{'7' * 12}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    key_end = 2 + len(key)
    expected = [(0, 0, 0, "", ""), (0, 0, 0, "", ""), (1, 0, 1, *["assign:0:16,hex:17:49"] * 2),
                (0, 1, 0, f"access:{key_end + 1}:{key_end + 17}",
                 f"private_key:2:{key_end},access:{key_end + 1}:{key_end + 17}")]
    rows = jobs.find_document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (*counts, hashlib.sha256(base.encode()).hexdigest(), spans) for *counts, base, spans in expected]
