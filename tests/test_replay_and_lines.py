"""What candidate lines and replayed edges leave in their stores."""

from biograph.operators.edges import TRIPLE
from biograph.plans import jobs
from biograph.plans.graph_load import IncrementalGraphStore
from biograph.sources.export import candidate_lines, write_candidate_lines
from biograph.sources.store import VersionedTable


def test_candidate_lines_are_kept_by_disease_in_rank_order(spark, tmp_path):
    # Ids and names made up for the test.
    rows = [(f"Disease::{d}", f"Compound::{i}", " padded " if i == 3 else "", i)
            for d in ("a", "b") for i in range(1, 40)]
    candidates = spark.createDataFrame(
        rows, "disease_id string, compound_id string, compound_name string, rank long")
    root = str(tmp_path / "lines")
    write_candidate_lines(spark, candidate_lines(candidates), root)
    version = write_candidate_lines(
        spark, candidate_lines(candidates.where("disease_id = 'Disease::b'")), root)
    table = VersionedTable(spark, root)
    assert table.latest() == version
    folders = sorted(f for f in (tmp_path / "lines" / "data" / version).iterdir() if f.is_dir())
    assert len(folders) == 1  # the other disease's lines went with the last run
    lines = [line for f in sorted(folders[0].glob("part-*")) for line in f.read_text().splitlines()]
    assert lines == [f"- Compound::{i}: {' padded ' if i == 3 else ''}" for i in range(1, 40)]


def test_replay_completes_the_graph_and_repeats_without_change(spark, data_root):
    folder = f"{data_root}/sf0.001"
    recovered = jobs.replay_rejected_edges(spark, folder)
    assert recovered.count() > 0
    assert recovered.where("ready_round <= delivered_round").count() == 0
    store = IncrementalGraphStore(spark, jobs._store(spark, folder, "incremental"))
    whole = jobs.load_graph(spark, folder).select(*TRIPLE)

    def is_whole():
        edges = store.all_edges()
        return edges.exceptAll(whole).count() == whole.exceptAll(edges).count() == 0

    assert is_whole() and recovered.join(store.edges(), TRIPLE, "left_semi").count() == 0
    again = jobs.replay_rejected_edges(spark, folder)
    assert is_whole() and again.count() == recovered.count()
