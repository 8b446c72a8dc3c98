"""Byte-level BPE against the tiktoken library."""

import os
import random

import numpy as np
import pytest
import tiktoken

from biograph.llm import byte_bpe
from biograph.llm.byte_bpe import decode, decode_ids, encode, encode_text
from biograph.llm.vocabulary import SPLIT_PATTERN, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(PATH),
                             special_tokens={})


def test_random_texts_match_the_library_and_come_back(library):
    rng = random.Random(2)
    letters = "aaabeeinrst  THE'sll\n\t0123.,-ßéπ語😀"
    for n in [0, 1, 2, 5, 30, 200, 3000] * 40:
        text = "".join(rng.choices(letters, k=n))
        ids = encode_text(text, PATH)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert decode_ids(ids, PATH) == text.encode()


@pytest.mark.parametrize("text", ["a" * 50_000, "ab" * 20_000, " " * 10_000, "<|endoftext|>"])
def test_long_pieces_and_special_tokens_as_text(library, text):
    assert np.frombuffer(encode_text(text, PATH), "<u4").tolist() == library.encode_ordinary(text)


def test_tables_with_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "some words", 7), (3, "some words", 7)],
                               "doc_id long, text string, token_ids int")
    rows = decode(encode(df)).collect()
    assert [bytes(r.decoded) for r in rows] == [b"", b"", b"some words", b"some words"]
    assert encode(df.limit(0)).count() == 0


def test_an_encoder_keeps_short_pieces_up_to_a_number(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 50)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PAIRS", 20)
    encoder = byte_bpe.PieceEncoder(read_ranks(PATH))
    rng = random.Random(7)
    for n in [5, 60, 500] * 60:
        encoder["".join(rng.choices("abcdefgh", k=n))]
        assert len(encoder) <= 50 and len(encoder.fits) <= 20
        assert max(map(len, encoder)) <= byte_bpe.REMEMBERED_LETTERS
