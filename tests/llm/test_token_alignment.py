"""Token alignment against the tokenizers' libraries and a walk over bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from biograph.llm import jobs, token_alignment
from biograph.llm.token_alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
rng = random.Random(6)
LETTERS = "   \n\t aabehtT語é😀'sl.,0-"
TEXTS = [None, "", " ", "a", "one▁two", "▁", "<|endoftext|> </s> <0x41>", "\x00 nul", "same text", "same text",
         " " * 50_000 + "x", "ab" * 50_000, "lines of words\n\n" * 5000,
         *["".join(rng.choices(LETTERS, k=rng.randrange(80))) for _ in range(300)]]


def plain_alignments():
    """(a tokens, b tokens) of each text as lists of (id, start, end)."""
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(
        b for b in range(256) if b not in shown)}

    def spans(ids, data_of):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + len(data_of(i))))
        return out, b"".join(map(data_of, ids))

    def a_bytes(i):
        return bytes(letters[c] for c in byte_level.id_to_token(i))

    def b_bytes(i):
        piece = pieces.IdToPiece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.IsByte(i) else piece.replace("▁", " ").encode()

    for text in TEXTS:
        a, a_data = spans(byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes)
        b, b_data = spans(pieces.encode(text or ""), b_bytes)
        same = text and a_data == b_data == (" " + text).encode()
        yield (a, b) if same else ([], [])


def test_overlaps_and_groups(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, alignment string")
    got = {r.doc_id: r.alignment for r in align_tokens(df).collect()}
    assert len(got) == len(TEXTS) and align_tokens(df.limit(0)).count() == 0
    for (i, text, _), (a, b) in zip(rows, plain_alignments()):
        ids = [[], []]
        for group in got[i].groups.split(";") if got[i].groups else []:
            for side, part in zip(ids, group.split("|")):
                side += map(int, part.split(","))
        assert ids == [[t[0] for t in a], [t[0] for t in b]], text
        if len(a) < 2000:
            overlaps = [(m, n) for m, x in enumerate(a) for n, y in enumerate(b)
                        if x[1] < y[2] and y[1] < x[2]]
            assert list(zip(got[i].overlap_a, got[i].overlap_b)) == overlaps
    assert sum(bool(g.groups) for g in got.values()) > 300


def test_digests_and_counts_of_a_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHARACTERS_AT_ONCE", 3000)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    expected, links = {}, {}
    for doc, (a, b) in enumerate(plain_alignments()):
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        sides = []
        for tokens in (a, b):
            groups, at = [], 0
            for cut in cuts:
                start = at
                while at < len(tokens) and tokens[at][2] <= cut:
                    at += 1
                groups.append(",".join(str(t[0]) for t in tokens[start:at]))
            sides.append(groups)
        text = ";".join(map("|".join, zip(*sides)))
        ends = {t[2]: t[0] for t in b}
        links[doc] = [(t[0], ends[t[2]]) for t in a if t[2] in ends]
        expected[doc] = (len(a), len(b), len(cuts), hashlib.sha256(text.encode()).hexdigest() if a else "")
    counts, highest = Counter(p for pairs in links.values() for p in pairs), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = jobs.align_document_tokens(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == expected[r.doc_id]
        pairs = links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs))
