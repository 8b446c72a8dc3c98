"""Packing against the token ids of each document."""

import os

import numpy as np
import tokenizers

from biograph.llm.packing import pack_documents

LONG = "many words here, " * 4000


def test_every_id_lies_in_one_piece_and_windows_are_full(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["tree", "of", "Größe", "42", "\n"], int(n)))
             for n in rng.integers(1, 1500, 200)]
    rows = list(enumerate([None, "", "", LONG, LONG, " " * 1_000_000 + "x", *texts]))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")
    pieces = pack_documents(df.coalesce(2)).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    by_doc, by_window = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_window.setdefault(p.sequence_id, []).append(p)
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        got, at = [], 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            got += np.frombuffer(p.token_ids, "<u4").tolist()
            at += p.length
        assert got == ids
    filled = []
    for window in by_window.values():
        at = 0
        for p in sorted(window, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        filled.append(at)
    assert max(filled) <= 1024
    assert sum(n < 1024 for n in filled) <= 2  # one for each of the two partitions


def test_no_rows_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id string, text string")).count() == 0
