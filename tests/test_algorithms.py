"""Graph algorithms and approximate counts against brute-force versions."""

import math
from collections import defaultdict, deque

import numpy as np
import pytest

from biograph.operators import algorithms as alg
from biograph.operators import degrees as deg
from biograph.operators import nodes as nod
from biograph.operators.edges import graph_edges
from biograph.sources.tables import read_table


@pytest.fixture(scope="module")
def graph(spark, data_root):
    d = f"{data_root}/sf0.001"
    nodes, edges = read_table(spark, d, "kg_nodes"), read_table(spark, d, "kg_edges")
    gn = nod.graph_nodes(nodes)
    ge = graph_edges(edges, nod.node_ids(nodes))
    ids = sorted({r.id for r in gn.select("id").collect()})
    triples = [tuple(r) for r in ge.collect()]
    return gn, ge, ids, triples, edges


def test_connected_components_match_union_find(graph):
    gn, ge, ids, triples, _ = graph
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, _, t in triples:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    expected = {i: min(m) for m in members.values() for i in m}
    got = {r.id: r.component for r in alg.connected_components(gn, ge).collect()}
    assert got == expected


def test_connected_components_long_chain(spark):
    # A path whose smallest id sits at one end needs many label hops.
    n = 40
    ids = [f"v{i:03d}" for i in range(n)]
    gn = spark.createDataFrame([("Other", i, "") for i in ids] + [("Other", "z", "")],
                               "label string, id string, name string")
    ge = spark.createDataFrame([(ids[i + 1], "x", ids[i]) for i in range(n - 1)],
                               "source string, metaedge string, target string")
    got = {r.id: r.component for r in alg.connected_components(gn, ge).collect()}
    assert got == {**{i: "v000" for i in ids}, "z": "z"}


def test_k_hop_matches_bfs(graph):
    gn, ge, ids, triples, _ = graph
    adj = defaultdict(set)
    for s, _, t in triples:
        if s != t:
            adj[s].add(t)
            adj[t].add(s)
    source = "Disease::DZ:0000001"
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        if dist[u] == 2:
            continue
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r.id: r.hops for r in alg.k_hop_neighborhood(gn, ge, source, 2).collect()}
    assert got == dist
    assert alg.k_hop_neighborhood(gn, ge, "Disease::nope", 2).count() == 0


def test_pagerank_matches_power_iteration(graph):
    gn, ge, ids, triples, _ = graph
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _, _ in triples:
        out[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n + 0.85 * rank[out == 0].sum() / n)
        for s, _, t in triples:
            new[index[t]] += 0.85 * rank[index[s]] / out[index[s]]
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.id: r.rank for r in alg.pagerank(gn, ge).collect()}
    assert set(got) == set(ids)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    assert max(abs(got[v] - rank[index[v]]) / rank[index[v]] for v in ids) < 1e-3


def test_approximate_degrees_within_error(graph):
    edges = graph[4]
    exact = {r.compound_id: (r.gene_count, r.disease_count)
             for r in deg.compound_degrees(edges).collect()}
    approx = {r.compound_id: (r.gene_count, r.disease_count)
              for r in deg.approx_compound_degrees(edges).collect()}
    assert set(exact) == set(approx)
    for k, (g, d) in exact.items():
        ag, ad = approx[k]
        assert (ag == 0) == (g == 0) and (ad == 0) == (d == 0)
        assert abs(ag - g) <= 0.05 * g and abs(ad - d) <= 0.05 * d


def test_approximate_quantiles_within_rank_error(graph):
    edges = graph[4]
    values = sorted(r.gene_count for r in deg.compound_degrees(edges).collect())
    n = len(values)
    got = {r.p: r.value for r in deg.approx_degree_quantiles(edges).collect()}
    for p, v in got.items():
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
    assert got[0.5] <= got[0.9] <= got[0.99]


def test_heavy_hitter_genes(graph):
    edges = graph[4]
    lines = {(r.file_id, r.line_no, r.target) for r in edges.select(
        "file_id", "line_no", "target").collect()}
    n = len({(f, ln) for f, ln, _ in lines})
    per = defaultdict(int)
    for _, _, t in lines:
        if t is not None and t.startswith("Gene::"):
            per[t] += 1
    got = {r.gene_id: r.lines for r in deg.approx_top_genes(edges).collect()}
    for t, c in per.items():
        if c >= 0.01 * n:
            assert t in got and abs(got[t] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert t not in got


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "u string, v string")


def test_vertex_with_two_parents_joins_both_sides(spark):
    links = _links(spark, [("a", "d"), ("c", "d"), ("c", "e"), ("b", "e")])
    got = {r.id: r.component for r in alg.component_labels(links).collect()}
    assert got == dict.fromkeys("abcde", "a")


def test_component_labels_match_union_find_on_sparse_graphs(spark):
    rng = np.random.default_rng(5)
    pairs, parent = [], {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for g in range(50):
        names = [f"g{g:02d}-{k:03d}" for k in rng.permutation(30)]
        for _ in range(rng.integers(5, 40)):
            a, b = (names[i] for i in rng.integers(0, 30, 2))
            pairs.append((a, b))
            if a != b:
                parent.setdefault(a, a), parent.setdefault(b, b)
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    got = {r.id: r.component for r in alg.component_labels(_links(spark, pairs)).collect()}
    assert got == {x: find(x) for x in parent}


def test_component_labels_raise_when_rounds_run_out(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(40)]
    with pytest.raises(RuntimeError):
        alg.component_labels(_links(spark, chain), max_rounds=1)
