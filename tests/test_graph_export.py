"""Exported TSV files, read again by header name."""

import csv

from biograph.plans import jobs
from biograph.plans.graph_load import load_graph_from_files
from biograph.sources import graph_export
from tests.conftest import spark_rows


def test_fields_that_need_quotes_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph_export, "LINES_PER_FILE", 3)
    names = ["plain", "", " padded ", 'a "b"', '"quoted"', '"', "tab\there", "two\nlines", "é\u0085x", "cr\rx"]
    nodes = spark.createDataFrame([(f"N{i}", n, "Gene") for i, n in enumerate(names)], "id string, name string, label string")
    edges = spark.createDataFrame([("N1", "GiG", "N2")], "source string, metaedge string, target string")
    folders = graph_export.write_graph_lines(spark, graph_export.graph_lines(nodes, edges), str(tmp_path / "out"))
    rows, files = [], sorted((tmp_path / "out" / "nodes").glob("data/*/part-*"))
    for file in files:
        with open(file, encoding="utf-8", newline="") as lines:
            rows += [tuple(r.values()) for r in csv.DictReader(lines, delimiter="\t")]
            lines.seek(0)
            assert lines.readline() == "id\tname\tkind\n"
    assert len(files) == 4
    assert sorted(rows) == sorted((f"N{i}", n, "Gene") for i, n in enumerate(names))
    assert spark_rows(spark.read.text(folders["edges"])) == [("N1\tGiG\tN2",), ("source\tmetaedge\ttarget",)]


def test_a_graph_comes_back_from_its_files(spark, data_root, tmp_path):
    store = jobs.graph_store(spark, f"{data_root}/sf0.001")
    lines = graph_export.graph_lines(store.nodes(), store.edges())
    folders = graph_export.write_graph_lines(spark, lines, str(tmp_path / "out"))
    again = load_graph_from_files(spark, folders["nodes"], folders["edges"], str(tmp_path / "store"))
    assert spark_rows(again.edges()) == spark_rows(store.edges())
    # 'Other' stands for all kinds without a label of their own.
    assert spark_rows(again.nodes()) == spark_rows(store.nodes())
