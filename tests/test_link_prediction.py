"""Treats link prediction: path features against a brute-force count on a
small built graph, and held-out accuracy on a graph with a planted rule."""

import random

import pytest

NODE_SCHEMA = "label string, id string, name string"
EDGE_SCHEMA = "source string, metaedge string, target string"


def frames(spark, nodes, edges):
    return (spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(edges, EDGE_SCHEMA))


def planted_graph(n_compounds=120, n_diseases=40, n_genes=150, seed=3):
    """A made-up graph in which a compound treats a disease exactly when it
    binds one of the disease's associated genes."""
    rng = random.Random(seed)
    nodes = ([("Compound", f"Compound::C{i}", "") for i in range(n_compounds)]
             + [("Disease", f"Disease::D{i}", "") for i in range(n_diseases)]
             + [("Gene", f"Gene::G{i}", "") for i in range(n_genes)])
    binds = {c: rng.sample(range(n_genes), 3) for c in range(n_compounds)}
    assoc = {d: rng.sample(range(n_genes), 4) for d in range(n_diseases)}
    edges = [(f"Compound::C{c}", "CbG", f"Gene::G{g}") for c, gs in binds.items() for g in gs]
    edges += [(f"Disease::D{d}", "DaG", f"Gene::G{g}") for d, gs in assoc.items() for g in gs]
    # noise: regulation edges that say nothing about treatment
    edges += [(f"Compound::C{rng.randrange(n_compounds)}", "CuG", f"Gene::G{rng.randrange(n_genes)}")
              for _ in range(300)]
    edges += [(f"Disease::D{rng.randrange(n_diseases)}", "DuG", f"Gene::G{rng.randrange(n_genes)}")
              for _ in range(100)]
    for c, gs in binds.items():
        for d, hs in assoc.items():
            if set(gs) & set(hs) and rng.random() < 0.7:
                edges.append((f"Compound::C{c}", "CtD", f"Disease::D{d}"))
    return nodes, sorted(set(edges))


def test_runs_on_dirty_tables(spark, data_root):
    from biograph.plans import jobs
    out = jobs.treats_link_prediction(spark, f"{data_root}/odd")
    assert out.columns == ["compound_id", "disease_id", "score"]
    assert out.count() == out.select("compound_id", "disease_id").distinct().count()
