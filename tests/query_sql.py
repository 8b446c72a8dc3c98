"""Pairs of (job, reference SQL) for every query whose rows SQL can state."""

from biograph.operators import backtest
from biograph.operators import degrees as deg
from biograph.operators import edges as edg
from biograph.operators import id_repairs
from biograph.operators import lines as lin
from biograph.operators import nodes as nod
from biograph.operators import profile_history as hist
from biograph.operators import profiles as prof
from biograph.operators import signatures as sig
from biograph.plans import jobs
from biograph.sources import export, graph_export, tsv

QUERIES = {
    "candidate_backtest": (jobs.candidate_backtest, backtest.CANDIDATE_BACKTEST_SQL),
    "scan_edges_strict": (jobs.scan_edges_strict, tsv.SCAN_EDGES_STRICT_SQL),
    "scan_nodes_positional": (jobs.scan_nodes_positional, tsv.SCAN_NODES_POSITIONAL_SQL),
    "upsert_nodes": (jobs.upsert_nodes, nod.UPSERT_NODES_SQL),
    "merge_edges": (jobs.merge_edges, edg.MERGE_EDGES_SQL),
    "load_graph": (jobs.load_graph, edg.LOAD_GRAPH_SQL),
    "incremental_graph_load": (jobs.incremental_graph_load, edg.INCREMENTAL_GRAPH_LOAD_SQL),
    "graph_as_of_release": (jobs.graph_as_of_release, edg.GRAPH_AS_OF_RELEASE_SQL),
    "check_unique_ids": (jobs.check_unique_ids, nod.CHECK_UNIQUE_IDS_SQL),
    "normalize_labels": (jobs.normalize_labels, lin.NORMALIZE_LABELS_SQL),
    "nodes_of_kind": (jobs.nodes_of_kind, lin.NODES_OF_KIND_SQL),
    "edges_of_type": (jobs.edges_of_type, lin.EDGES_OF_TYPE_SQL),
    "compound_edges": (jobs.compound_edges, lin.COMPOUND_EDGES_SQL),
    "tag_edges": (jobs.tag_edges, lin.TAG_EDGES_SQL),
    "orient_edges": (jobs.orient_edges, lin.ORIENT_EDGES_SQL),
    "sign_edges": (jobs.sign_edges, lin.SIGN_EDGES_SQL),
    "latest_nodes": (jobs.latest_nodes, nod.LATEST_NODES_SQL),
    "node_versions": (jobs.node_versions, nod.NODE_VERSIONS_SQL),
    "name_search": (jobs.name_search, nod.NAME_SEARCH_SQL),
    "drop_dangling_edges": (jobs.drop_dangling_edges, edg.DROP_DANGLING_EDGES_SQL),
    "quarantine_bad_edges": (jobs.quarantine_bad_edges, edg.QUARANTINE_BAD_EDGES_SQL),
    "metaedge_endpoint_check": (jobs.metaedge_endpoint_check, edg.METAEDGE_ENDPOINT_CHECK_SQL),
    "duplicate_edge_report": (jobs.duplicate_edge_report, edg.DUPLICATE_EDGE_REPORT_SQL),
    "late_rows_report": (jobs.late_rows_report, edg.LATE_ROWS_REPORT_SQL),
    "release_changes": (jobs.release_changes, edg.RELEASE_CHANGES_SQL),
    "graph_summary": (jobs.graph_summary, edg.GRAPH_SUMMARY_SQL),
    "node_degrees": (jobs.node_degrees, edg.NODE_DEGREES_SQL),
    "attach_neighbors": (jobs.attach_neighbors, prof.ATTACH_NEIGHBORS_SQL),
    "first_seen_neighbors": (jobs.first_seen_neighbors, prof.FIRST_SEEN_NEIGHBORS_SQL),
    "signature_reversal": (jobs.signature_reversal, sig.SIGNATURE_REVERSAL_SQL),
    "candidate_report_export": (jobs.candidate_report_export, export.CANDIDATE_REPORT_SQL),
    "graph_tsv_export": (jobs.graph_tsv_export, graph_export.GRAPH_TSV_EXPORT_SQL),
    "unknown_id_repairs": (jobs.unknown_id_repairs, id_repairs.UNKNOWN_ID_REPAIRS_SQL),
    "replay_rejected_edges": (jobs.replay_rejected_edges, edg.REPLAY_REJECTED_EDGES_SQL),
    "compound_degrees": (jobs.compound_degrees, deg.COMPOUND_DEGREES_SQL),
    "drugs_per_disease": (jobs.drugs_per_disease, deg.DRUGS_PER_DISEASE_SQL),
    "drug_count_histogram": (jobs.drug_count_histogram, deg.DRUG_COUNT_HISTOGRAM_SQL),
    "gene_compound_counts": (jobs.gene_compound_counts, deg.GENE_COMPOUND_COUNTS_SQL),
    "resolve_compound_names": (jobs.resolve_compound_names, deg.RESOLVE_COMPOUND_NAMES_SQL),
    "top_compounds_by_genes": (jobs.top_compounds_by_genes, deg.TOP_COMPOUNDS_BY_GENES_SQL),
    "top_drug_count_groups": (jobs.top_drug_count_groups, deg.TOP_DRUG_COUNT_GROUPS_SQL),
    "top_compound_names": (jobs.top_compound_names, deg.TOP_COMPOUND_NAMES_SQL),
    "degree_report_export": (jobs.degree_report_export, export.DEGREE_REPORT_EXPORT_SQL),
    "build_disease_profiles": (jobs.build_disease_profiles, prof.BUILD_DISEASE_PROFILES_SQL),
    "lookup_profile": (jobs.lookup_profile, prof.LOOKUP_PROFILE_SQL),
    "disease_summaries": (jobs.disease_summaries, prof.DISEASE_SUMMARIES_SQL),
    "disease_gene_counts": (jobs.disease_gene_counts, prof.DISEASE_GENE_COUNTS_SQL),
    "answer_profile_requests": (jobs.answer_profile_requests, prof.ANSWER_PROFILE_REQUESTS_SQL),
    "requested_disease_counts": (jobs.requested_disease_counts,
                                 prof.REQUESTED_DISEASE_COUNTS_SQL),
    "profile_changes": (jobs.profile_changes, hist.PROFILE_CHANGES_SQL),
    "compound_profiles": (jobs.compound_profiles, prof.COMPOUND_PROFILES_SQL),
    "compound_similarity": (jobs.compound_similarity, jobs.COMPOUND_SIMILARITY_SQL),
    "disease_similarity": (jobs.disease_similarity, jobs.DISEASE_SIMILARITY_SQL),
}
