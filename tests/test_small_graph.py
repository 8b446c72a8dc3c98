"""A small hand-made graph with ties, duplicates, dangling ids, wrong kinds and
an isolated disease, checked row by row."""

import pytest

from biograph.operators import degrees as deg
from biograph.operators import nodes as nod
from biograph.operators import profiles as prof
from biograph.operators.edges import graph_edges

NODES = [
    ("Disease::D1", "asthma", "Disease"),
    ("Disease::D2", "migraine", "Disease"),
    ("Disease::D3", "orphan", "Disease"),
    ("Compound::C1", "Zeta", "Compound"),
    ("Compound::C2", "Stale", "Compound"),
    ("Compound::C3", "Gamma", "Compound"),
    ("Compound::C4", "Delta", "Compound"),
    ("Compound::C5", "Zeta", "Compound"),
    ("Compound::C6", "Omega", "Compound"),
    ("Gene::G1", "GA", "Gene"),
    ("Gene::G2", "GB", "Gene"),
    ("Gene::G3", "GC", "Gene"),
    ("Anatomy::A1", "lung", "Anatomy"),
    ("Anatomy::A2", "brain", "Anatomy"),
    ("Pathway::P1", "signalling", "Pathway"),
    ("Compound::C2", "Alpha", "Compound"),  # a later row renames C2
]

EDGES = [
    ("Disease::D1", "DlA", "Anatomy::A1"),
    ("Disease::D2", "DlA", "Anatomy::A2"),
    ("Anatomy::A1", "AuG", "Gene::G1"),
    ("Anatomy::A1", "AdG", "Gene::G2"),
    ("Anatomy::A2", "AdG", "Gene::G1"),
    ("Compound::C1", "CdG", "Gene::G1"),
    ("Compound::C1", "CuG", "Gene::G2"),
    ("Compound::C1", "CbG", "Gene::G1"),
    ("Compound::C2", "CuG", "Gene::G2"),
    ("Compound::C2", "CuG", "Gene::G1"),
    ("Compound::C3", "CdG", "Gene::G1"),
    ("Compound::C4", "CuG", "Gene::G1"),
    ("Compound::C5", "CdG", "Gene::G1"),
    ("Compound::C3", "CpD", "Disease::D1"),
    ("Compound::C6", "CtD", "Disease::D1"),
    ("Compound::C3", "CtD", "Disease::D1"),
    ("Compound::C3", "CpD", "Disease::D1"),
    ("Compound::C2", "CpD", "Disease::D2"),
    ("Compound::C9", "CdG", "Gene::G1"),    # C9 is not a node
    ("Compound::C9", "CbG", "Gene::G2"),
    ("Compound::C9", "CbG", "Gene::G3"),
    ("Compound::C9", "CtD", "Disease::D2"),
    ("Disease::D1", "DuG", "Gene::G2"),
    ("Disease::D1", "DaG", "Gene::G1"),
    ("Disease::D1", "DaG", "Gene::G2"),
    ("Disease::D1", "DdG", "Gene::G9"),     # G9 is not a node
    ("Disease::D2", "DaG", "Pathway::P1"),  # wrong kind, still listed
    ("Gene::G3", "GpPW", "Pathway::P1"),
    ("Compound::C4", "CtD", "Disease::D9"),  # D9 is not a node
]


@pytest.fixture(scope="module")
def tables(spark):
    nodes = spark.createDataFrame(
        [(i, n, k, 1, 1000000, pos + 2) for pos, (i, n, k) in enumerate(NODES)],
        "id string, name string, kind string, release int, file_id bigint, line_no bigint")
    edges = spark.createDataFrame(
        [(s, m, t, 1, 1000001, pos + 2) for pos, (s, m, t) in enumerate(EDGES)],
        "source string, metaedge string, target string, release int, file_id bigint, "
        "line_no bigint")
    gn = nod.graph_nodes(nodes)
    ge = graph_edges(edges, nod.node_ids(nodes))
    return nodes, edges, gn, ge


def short(x):
    return x.split("::")[1] if isinstance(x, str) and "::" in x else x


def test_graph_load_counts(tables):
    _, _, gn, ge = tables
    assert gn.count() == 15
    assert ge.count() == 22


def test_duplicate_compound_row(spark, tables):
    nodes = tables[0]
    assert [(r.label, short(r.id), r.n) for r in nod.check_unique_ids(nodes).collect()] == [
        ("Compound", "C2", 2)]


def test_summaries(tables):
    nodes, edges, _, _ = tables
    rows = {short(r.disease_id): (r.name, r.drugs, r.genes, r.anatomies) for r in
            prof.disease_summaries(prof.disease_profiles(nodes, edges)).collect()}
    assert rows == {
        "D1": ("asthma", "Gamma, Omega, Gamma", "GB, GA, GB", "lung"),
        "D2": ("migraine", "Alpha", "signalling", "brain"),
        "D3": ("orphan", "(none)", "(none)", "(none)"),
    }


def test_lookup_unknown_disease_gives_no_row(tables):
    nodes, edges, _, _ = tables
    profiles = prof.disease_profiles(nodes, edges)
    assert prof.lookup_profile(profiles, "Disease::D9").count() == 0
    assert prof.lookup_profile(profiles, None).count() == 0
    assert prof.lookup_profile(profiles, "Disease::D1").count() == 1


def test_compound_degrees_and_top_k(tables):
    _, edges, _, _ = tables
    rows = sorted((short(r.compound_id), r.gene_count, r.disease_count)
                  for r in deg.compound_degrees(edges).collect())
    assert rows == sorted([("C9", 3, 1), ("C1", 2, 0), ("C2", 2, 1), ("C3", 1, 1), ("C4", 1, 1),
                           ("C5", 1, 0), ("C6", 0, 1)])
    top = [(r.rank, short(r.compound_id)) for r in
           deg.top_compounds_by_genes(edges).orderBy("rank").collect()]
    assert top == [(1, "C9"), (2, "C1"), (3, "C2"), (4, "C3"), (5, "C4")]


def test_drug_counts(tables):
    _, edges, _, _ = tables
    assert sorted((short(r.disease_id), r.drug_count)
                  for r in deg.drugs_per_disease(edges).collect()) == [
        ("D1", 2), ("D2", 2), ("D9", 1)]
    assert [(r.drug_count, r.disease_count) for r in
            deg.top_drug_count_groups(edges).orderBy("rank").collect()] == [(2, 2), (1, 1)]


def test_names_fall_back_to_id(tables):
    nodes, edges, _, _ = tables
    rows = [(r.compound_name, r.gene_count) for r in
            deg.top_compound_names(edges, nodes).orderBy("rank").collect()]
    assert rows == [("Compound::C9", 3), ("Zeta", 2), ("Alpha", 2), ("Gamma", 1), ("Delta", 1)]
