"""The corpus pipeline over documents made up for the test."""

import random

import numpy as np
import tiktoken

import corpus_pipeline
from biograph.llm.vocabulary import default_file, read_tokenizer


def test_bad_and_repeated_documents_go_and_the_rest_is_packed(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(500)]

    def text(n=80):
        return " ".join(rng.choices(words, k=n))

    clean = [(i, text()) for i in range(0, 300)]
    toxic = [(i, f"{text(20)} you zorbling snudface {text(20)}") for i in range(300, 360)]
    passage = "\n".join(text(9) for _ in range(4))
    repeats = [(i, f"{text()}\n{passage}\n{text()}") for i in (400, 401)]
    copies = [(500 + i, clean[i][1]) for i in range(20)]  # all their lines go, and one '' stays
    copies += [(550 + i, clean[i][1].upper()) for i in range(20)]
    odd = [(600, None), (601, "")]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in clean + toxic + repeats + copies + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(300 <= i < 360)) for i, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    ids = {}
    for p in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: p.start):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
    tokenizer: tiktoken.Encoding = read_tokenizer(default_file("byte_bpe_50k.json"))
    texts = {i: tokenizer.decode(x[:-1]) for i, x in ids.items()}
    before, after = repeats[1][1].split(f"\n{passage}\n")
    assert texts == {**dict(clean), 400: repeats[0][1], 401: f"{before}\n{after}", 500: ""}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(60))
                     for _ in range(5))
    rows = [(1, a), (2, a), (2, b),  # an id on two texts, one of them a copy
            (3, c), (3, c), (4, c),  # repeated rows of the smallest id
            (None, d), (None, d), (None, e), (5, e), (None, None), (None, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, row int").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(1, a, 7), (2, b, 7), (3, c, 7), (None, d, 7), (5, e, 7), (None, None, 7)], key=repr)
