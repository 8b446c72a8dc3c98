"""Entry points: each job reads the delivered tables of a data folder and
returns the result DataFrame.  Jobs that store tables keep them under the
session's checkpoint folder, in a store specific to the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.operators import algorithms as alg
from biograph.operators import backtest
from biograph.operators import degrees as deg
from biograph.operators import density
from biograph.operators import edges as edg
from biograph.operators import embeddings as emb
from biograph.operators import enrichment as enr
from biograph.operators import lines as lin
from biograph.operators import link_prediction as lp
from biograph.operators import nodes as nod
from biograph.operators import paths as pth
from biograph.operators import profile_history as hist
from biograph.operators import profiles as prof
from biograph.operators import relevance
from biograph.operators import signatures as sig
from biograph.operators import similarity as sim
from biograph.operators.id_repairs import unknown_id_repairs as unknown_ids
from biograph.plans.graph_load import (
    GraphStore,
    IncrementalGraphStore,
    graph_as_of_release as load_as_of_release,
    load_graph as load_graph_into,
    load_graph_from_tsv as load_tsv_into,
)
from biograph.plans.profile_store import ProfileStore
from biograph.session import cut_lineage, store_for
from biograph.sources import export, graph_export
from biograph.sources import tsv
from biograph.sources.store import VersionedTable, file_states
from biograph.sources.tables import read_table

STORE_TAG = "v2"


def _nodes(spark, data_dir):
    return read_table(spark, data_dir, "kg_nodes")


def _edges(spark, data_dir):
    return read_table(spark, data_dir, "kg_edges")


def _store(spark, data_dir, name):
    return store_for(spark, data_dir, f"{name}-{STORE_TAG}")


def _inputs(spark, data_dir):
    return file_states(spark, *[f"{data_dir.rstrip('/')}/{t}.parquet" for t in ("kg_nodes", "kg_edges")])


def graph_store(spark: SparkSession, data_dir: str) -> GraphStore:
    """The loaded graph of a data folder, loading it on first use and whenever
    the delivered files have changed."""
    store, inputs = GraphStore(spark, _store(spark, data_dir, "graph")), _inputs(spark, data_dir)
    if store.inputs() != inputs:
        store = load_graph_into(spark, _nodes(spark, data_dir), _edges(spark, data_dir),
                                store.root, inputs)
    return store


def profile_store(spark: SparkSession, data_dir: str) -> ProfileStore:
    """The stored disease profiles of a data folder, building them on first use
    and whenever the delivered files have changed."""
    store, inputs = ProfileStore(spark, _store(spark, data_dir, "profiles")), _inputs(spark, data_dir)
    if store.table.inputs() != inputs:
        store.build(_nodes(spark, data_dir), _edges(spark, data_dir), inputs)
    return store


# -- line selections ----------------------------------------------------------

def nodes_of_kind(spark, data_dir, kind="Compound"):
    return lin.nodes_of_kind(_nodes(spark, data_dir), kind)


def normalize_labels(spark, data_dir):
    return lin.normalize_labels(_nodes(spark, data_dir))


def edges_of_type(spark, data_dir, types=("CuG", "CdG")):
    return lin.edges_of_type(_edges(spark, data_dir), types)


def compound_edges(spark, data_dir, prefix="Compound::"):
    return lin.compound_edges(_edges(spark, data_dir), prefix)


def tag_edges(spark, data_dir):
    return lin.tag_edges(_edges(spark, data_dir))


def orient_edges(spark, data_dir):
    return lin.orient_edges(_edges(spark, data_dir))


def sign_edges(spark, data_dir):
    return lin.sign_edges(_edges(spark, data_dir))


# -- nodes --------------------------------------------------------------------

def latest_nodes(spark, data_dir):
    return nod.latest_nodes(_nodes(spark, data_dir))


def check_unique_ids(spark, data_dir):
    return nod.check_unique_ids(_nodes(spark, data_dir))


def node_versions(spark, data_dir):
    return nod.node_versions(_nodes(spark, data_dir))


def upsert_nodes(spark, data_dir, split=6):
    nodes = _nodes(spark, data_dir)
    stored = nod.graph_nodes(nodes.where(F.col("release") <= split))
    merged = nod.upsert_nodes(stored, nodes.where(F.col("release") > split))
    table = VersionedTable(spark, _store(spark, data_dir, f"upsert-nodes-split={split}"))
    table.write(merged)
    return table.read().select("label", "id", "name")


def name_search(spark, data_dir, term="fib"):
    return nod.name_search(nod.graph_nodes(_nodes(spark, data_dir)), term)


# -- edges and graph loads ----------------------------------------------------

def drop_dangling_edges(spark, data_dir):
    return edg.drop_dangling_edges(_edges(spark, data_dir), _nodes(spark, data_dir))


def quarantine_bad_edges(spark, data_dir):
    bad = edg.quarantine_bad_edges(_edges(spark, data_dir), _nodes(spark, data_dir))
    table = VersionedTable(spark, _store(spark, data_dir, "quarantine"))
    table.write(bad)
    return table.read()


def load_graph(spark, data_dir):
    store = load_graph_into(spark, _nodes(spark, data_dir), _edges(spark, data_dir),
                            _store(spark, data_dir, "graph"), _inputs(spark, data_dir))
    return store.edges()


def load_graph_from_tsv(spark, data_dir):
    store = load_tsv_into(spark, read_table(spark, data_dir, "node_lines"),
                          read_table(spark, data_dir, "edge_lines"),
                          _store(spark, data_dir, "tsv-load"))
    return store.edges()


def graph_as_of_release(spark, data_dir, release=6):
    store = load_as_of_release(spark, _nodes(spark, data_dir), _edges(spark, data_dir), release,
                               _store(spark, data_dir, "as-of"))
    return store.edges()


def merge_edges(spark, data_dir, split=6):
    nodes, edges = _nodes(spark, data_dir), _edges(spark, data_dir)
    early_ids = nod.node_ids(nodes.where(F.col("release") <= split))
    stored = edg.graph_edges(edges.where(F.col("release") <= split), early_ids)
    merged_nodes = nod.upsert_nodes(nod.graph_nodes(nodes.where(F.col("release") <= split)),
                                    nodes.where(F.col("release") > split))
    merged = edg.merge_edges(stored, edges.where(F.col("release") > split),
                             nod.node_ids(merged_nodes))
    table = VersionedTable(spark, _store(spark, data_dir, f"merge-edges-split={split}"))
    table.write(merged)
    return table.read().select(*edg.TRIPLE)


def incremental_graph_load(spark, data_dir):
    store = IncrementalGraphStore(spark, _store(spark, data_dir, "incremental"))
    store.apply_pending(_nodes(spark, data_dir), _edges(spark, data_dir))
    return store.edges().select(*edg.TRIPLE, "first_round")


def replay_rejected_edges(spark, data_dir):
    """Edges that the load round by round dropped because a node came later; they
    are stored beside that load's own edges."""
    nodes, edges = _nodes(spark, data_dir), _edges(spark, data_dir)
    store = IncrementalGraphStore(spark, _store(spark, data_dir, "incremental"))
    store.apply_pending(nodes, edges)
    return store.store_recovered(edg.late_valid_edges(edges, nodes))


def unknown_id_repairs(spark, data_dir):
    return unknown_ids(_nodes(spark, data_dir), _edges(spark, data_dir),
                       read_table(spark, data_dir, "lookup_requests"))


def graph_tsv_export(spark, data_dir):
    lines = graph_export.graph_lines(*_graph(spark, data_dir))
    graph_export.write_graph_lines(spark, lines, _store(spark, data_dir, "graph-tsv"))
    return lines


def metaedge_endpoint_check(spark, data_dir):
    return edg.metaedge_endpoint_check(graph_store(spark, data_dir).edges(),
                                       _nodes(spark, data_dir),
                                       read_table(spark, data_dir, "metaedge_types"))


def duplicate_edge_report(spark, data_dir):
    return edg.duplicate_edge_report(_edges(spark, data_dir))


def late_rows_report(spark, data_dir):
    return edg.late_rows_report(_edges(spark, data_dir))


def release_changes(spark, data_dir):
    return edg.release_changes(_nodes(spark, data_dir), _edges(spark, data_dir))


def graph_summary(spark, data_dir):
    store = graph_store(spark, data_dir)
    return edg.graph_summary(store.nodes(), store.edges())


def node_degrees(spark, data_dir):
    return edg.node_degrees(graph_store(spark, data_dir).edges())


# -- counts over raw edges ----------------------------------------------------

def compound_degrees(spark, data_dir):
    return deg.compound_degrees(_edges(spark, data_dir))


def drugs_per_disease(spark, data_dir):
    return deg.drugs_per_disease(_edges(spark, data_dir))


def drug_count_histogram(spark, data_dir):
    return deg.drug_count_histogram(_edges(spark, data_dir))


def gene_compound_counts(spark, data_dir):
    return deg.gene_compound_counts(_edges(spark, data_dir))


def top_compounds_by_genes(spark, data_dir, k=5):
    return deg.top_compounds_by_genes(_edges(spark, data_dir), k)


def top_drug_count_groups(spark, data_dir, k=5):
    return deg.top_drug_count_groups(_edges(spark, data_dir), k)


def top_compound_names(spark, data_dir, k=5):
    return deg.top_compound_names(_edges(spark, data_dir), _nodes(spark, data_dir), k)


def resolve_compound_names(spark, data_dir):
    edges, nodes = _edges(spark, data_dir), _nodes(spark, data_dir)
    return deg.resolve_compound_names(deg.compound_degrees(edges), nodes)


def approx_compound_degrees(spark, data_dir):
    return deg.approx_compound_degrees(_edges(spark, data_dir))


def approx_degree_quantiles(spark, data_dir):
    return deg.approx_degree_quantiles(_edges(spark, data_dir))


def approx_top_genes(spark, data_dir):
    return deg.approx_top_genes(_edges(spark, data_dir))


def degree_report_export(spark, data_dir, k=5):
    edges, nodes = _edges(spark, data_dir), _nodes(spark, data_dir)
    top = cut_lineage(deg.top_compounds_by_genes(edges, k))
    report = export.degree_report_lines(top, deg.top_drug_count_groups(edges, k),
                                        deg.name_top_compounds(top, nodes))
    table = VersionedTable(spark, _store(spark, data_dir, "degree-report"))
    table.write(report)
    export.write_report(spark, table.read(), _store(spark, data_dir, "degree-report-text"))
    return table.read().select("section", "rank", "line")


# -- paths and candidates -----------------------------------------------------

def _graph(spark, data_dir):
    store = graph_store(spark, data_dir)
    return store.nodes(), store.edges()


def expand_hop(spark, data_dir, from_label="Anatomy", types=("AuG", "AdG"), to_label="Gene"):
    gn, ge = _graph(spark, data_dir)
    return pth.expand_hop(gn, ge, from_label, types, to_label)


def match_paths(spark, data_dir, disease_id="Disease::DZ:0000001"):
    gn, ge = _graph(spark, data_dir)
    return pth.match_paths(gn, ge, disease_id)


def opposing_paths(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return pth.opposing_paths(gn, ge)


def repurposing_candidates(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return pth.repurposing_candidates(gn, ge)


def candidate_counts(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return pth.candidate_counts(gn, ge)


def compound_candidate_reach(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return pth.compound_candidate_reach(gn, ge)


def candidate_evidence(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return pth.candidate_evidence(gn, ge)


def candidate_ranking(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return pth.candidate_ranking(gn, ge)


def signature_reversal(spark, data_dir):
    return sig.signature_reversal(*_graph(spark, data_dir))


def candidate_report_export(spark, data_dir):
    lines = cut_lineage(export.candidate_lines(pth.repurposing_candidates(*_graph(spark, data_dir))))
    export.write_candidate_lines(spark, lines, _store(spark, data_dir, "candidate-lines"))
    return lines


def answer_candidate_requests(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    requests = read_table(spark, data_dir, "lookup_requests")
    asked = prof.candidate_requests(requests).select("disease_id")
    return prof.answer_candidate_requests(requests, pth.repurposing_candidates(gn, ge, asked))


# -- profiles -----------------------------------------------------------------

def first_seen_neighbors(spark, data_dir):
    return prof.first_seen_neighbors(_edges(spark, data_dir))


def attach_neighbors(spark, data_dir):
    return prof.attach_neighbors(_edges(spark, data_dir), _nodes(spark, data_dir))


def build_disease_profiles(spark, data_dir):
    store = ProfileStore(spark, _store(spark, data_dir, "profiles"))
    store.build(_nodes(spark, data_dir), _edges(spark, data_dir), _inputs(spark, data_dir))
    return store.profiles()


def lookup_profile(spark, data_dir, disease_id="Disease::DZ:0000001"):
    return profile_store(spark, data_dir).lookup(disease_id)


def disease_summaries(spark, data_dir):
    return prof.disease_summaries(profile_store(spark, data_dir).profiles())


def disease_gene_counts(spark, data_dir):
    return prof.disease_gene_counts(profile_store(spark, data_dir).profiles())


def answer_profile_requests(spark, data_dir):
    summaries = prof.disease_summaries(profile_store(spark, data_dir).profiles())
    return prof.answer_profile_requests(read_table(spark, data_dir, "lookup_requests"), summaries)


def requested_disease_counts(spark, data_dir):
    return prof.requested_disease_counts(read_table(spark, data_dir, "lookup_requests"),
                                         _nodes(spark, data_dir))


def profile_changes(spark, data_dir):
    return hist.profile_changes(_nodes(spark, data_dir), _edges(spark, data_dir))


def disease_gene_enrichment(spark, data_dir):
    return enr.disease_gene_enrichment(*_graph(spark, data_dir))


def compound_profiles(spark, data_dir):
    return prof.compound_profiles(_nodes(spark, data_dir), _edges(spark, data_dir))


# -- TSV scans ----------------------------------------------------------------

def scan_nodes_tsv(spark, data_dir):
    staged = VersionedTable(spark, _store(spark, data_dir, "staged-node-lines"))
    staged.write(tsv.scan_nodes_tsv(read_table(spark, data_dir, "node_lines")))
    return staged.read()


def scan_edges_tsv(spark, data_dir):
    staged = VersionedTable(spark, _store(spark, data_dir, "staged-edge-lines"))
    staged.write(tsv.scan_edges_tsv(read_table(spark, data_dir, "edge_lines")))
    return staged.read()


def scan_edges_strict(spark, data_dir):
    return tsv.scan_edges_strict(read_table(spark, data_dir, "edge_lines"))


def scan_nodes_positional(spark, data_dir):
    return tsv.scan_nodes_positional(read_table(spark, data_dir, "node_lines"))


# -- similarity and whole-graph algorithms -------------------------------------

def compound_similarity(spark, data_dir, min_jaccard=0.5):
    genes = lin.tag_edges(_edges(spark, data_dir)).where(F.col("tag") == "G")
    return sim.jaccard_pairs(genes, "source", "target", min_jaccard, "compound_a", "compound_b")


def approx_compound_similarity(spark, data_dir, min_jaccard=0.5):
    genes = lin.tag_edges(_edges(spark, data_dir)).where(F.col("tag") == "G")
    return sim.minhash_pairs(genes, "source", "target", min_jaccard,
                             left="compound_a", right="compound_b")


def disease_similarity(spark, data_dir, min_jaccard=0.3):
    profiles = profile_store(spark, data_dir).profiles()
    genes = profiles.select("disease_id", F.explode("genes.id").alias("gene_id"))
    return sim.jaccard_pairs(genes, "disease_id", "gene_id", min_jaccard,
                             "disease_a", "disease_b")


def connected_components(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return alg.connected_components(gn, ge)


def k_hop_neighborhood(spark, data_dir, source="Disease::DZ:0000001", k=2):
    gn, ge = _graph(spark, data_dir)
    return alg.k_hop_neighborhood(gn, ge, source, k)


def pagerank(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return alg.pagerank(gn, ge)


def clustering_coefficients(spark, data_dir):
    return density.clustering_coefficients(*_graph(spark, data_dir))


def node_embeddings(spark, data_dir):
    return emb.node_embeddings(*_graph(spark, data_dir))


def candidate_backtest(spark, data_dir):
    return backtest.candidate_backtest(_nodes(spark, data_dir), _edges(spark, data_dir))


def nearest_nodes(spark, data_dir):
    return relevance.nearest_nodes(*_graph(spark, data_dir))


def core_numbers(spark, data_dir):
    return density.core_numbers(*_graph(spark, data_dir))


def treats_path_features(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return lp.path_features(gn, ge)


def treats_link_prediction(spark, data_dir):
    gn, ge = _graph(spark, data_dir)
    return lp.treats_link_prediction(gn, ge)


# Reference SQL (DuckDB) for the exact similarity joins: every pair sharing a
# gene, scored directly.
COMPOUND_SIMILARITY_SQL = """
WITH g AS (SELECT DISTINCT source AS k, target AS t FROM kg_edges
           WHERE starts_with(source, 'Compound::') AND target IS NOT NULL
             AND metaedge IN ('CbG', 'CuG', 'CdG')),
s AS (SELECT k, count(*) AS n FROM g GROUP BY k),
p AS (SELECT a.k AS compound_a, b.k AS compound_b, count(*) AS shared
      FROM g a JOIN g b ON a.t = b.t AND a.k < b.k GROUP BY a.k, b.k)
SELECT p.compound_a, p.compound_b, p.shared,
       p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM p JOIN s sa ON sa.k = p.compound_a JOIN s sb ON sb.k = p.compound_b
WHERE p.shared / (sa.n + sb.n - p.shared) >= 0.5
"""


def _disease_similarity_sql() -> str:
    return f"""
WITH profiles AS ({prof.BUILD_DISEASE_PROFILES_SQL}),
g AS (SELECT DISTINCT disease_id AS k, unnest(list_transform(genes, lambda x: x.id)) AS t
      FROM profiles),
s AS (SELECT k, count(*) AS n FROM g GROUP BY k),
p AS (SELECT a.k AS disease_a, b.k AS disease_b, count(*) AS shared
      FROM g a JOIN g b ON a.t = b.t AND a.k < b.k GROUP BY a.k, b.k)
SELECT p.disease_a, p.disease_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM p JOIN s sa ON sa.k = p.disease_a JOIN s sb ON sb.k = p.disease_b
WHERE p.shared / (sa.n + sb.n - p.shared) >= 0.3
"""


DISEASE_SIMILARITY_SQL = _disease_similarity_sql()
