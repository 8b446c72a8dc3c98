"""Whole-graph algorithms as iterative DataFrame jobs: connected components,
k-hop neighbourhoods and PageRank.

Each iteration is a join plus a grouped aggregate; the state between
iterations is checkpointed to the shared checkpoint folder (PageRank: every
few rounds, cached in between), which keeps plans short and lets a job
survive lost executors.  The only values brought to the
driver are per-iteration scalars (a change count, a rank mass).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.operators.joins import join_unique
from biograph.session import cut_lineage


def _undirected(graph_edge_table: DataFrame) -> DataFrame:
    """Distinct unordered vertex pairs (u < v) of the graph edges."""
    e = graph_edge_table.where(F.col("source") != F.col("target"))
    return e.select(F.least("source", "target").alias("u"),
                    F.greatest("source", "target").alias("v")).distinct()


def _is_stars(pairs: DataFrame) -> bool:
    """True when every pair (u, v), v < u, is the only pair of its ``u`` and
    points at a vertex that points nowhere.  The steps keep each component
    connected, so a star's centre is then its component's smallest id."""
    points = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    targets = pairs.select(F.col("v").alias("u"), F.lit(1).alias("hit")).distinct()
    loose = points.join(targets, "u", "left").where((F.col("n") > 1) | F.col("hit").isNotNull())
    return loose.limit(1).count() == 0


def _large_star(pairs: DataFrame) -> DataFrame:
    sym = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"),
                                                          F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    out = join_unique(sym, low, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    # pairs are (u, v) with v < u: each node with its smaller neighbours
    low = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_unique(pairs, low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    hub = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = moved.unionByName(hub).where(F.col("a") != F.col("b"))
    return out.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def component_labels(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component) for every vertex of the links (u, v) that has a link to
    another vertex: component is the smallest id reachable from it.  Ids may be
    of any ordered type; directions, repeats, self links and nulls don't matter.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    components in MapReduce and beyond", SoCC 2014) converge in a logarithmic
    number of rounds to stars pointing at each component's smallest id.  Raises
    if ``max_rounds`` rounds don't suffice."""
    pairs = cut_lineage(links.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    rounds = 0
    while not _is_stars(pairs):
        if rounds == max_rounds:
            raise RuntimeError(f"components are not complete after {max_rounds} rounds")
        pairs = cut_lineage(_small_star(_large_star(pairs)))
        rounds += 1
    centres = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(centres)


def connected_components(graph_node_table: DataFrame, graph_edge_table: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """(id, component): component is the smallest id (code-point order) of the
    vertex's undirected component; isolated vertices are their own."""
    vertices = graph_node_table.select("id").distinct()
    links = graph_edge_table.select(F.col("source").alias("u"), F.col("target").alias("v"))
    out = vertices.join(component_labels(links, max_rounds), "id", "left")
    return out.select("id", F.coalesce("component", "id").alias("component"))


def k_hop_neighborhood(graph_node_table: DataFrame, graph_edge_table: DataFrame,
                       source: str = "Disease::DZ:0000001", k: int = 2) -> DataFrame:
    """(id, hops) for every vertex within ``k`` undirected hops of ``source``."""
    links = graph_edge_table.select("source", "target")
    visited = cut_lineage(graph_node_table.where(F.col("id") == F.lit(source)).select(
        "id", F.lit(0).cast("bigint").alias("hops")).distinct())
    frontier = visited.select("id")
    for hop in range(1, k + 1):
        out = links.join(frontier, links["source"] == frontier["id"], "left_semi").select("target")
        back = links.join(frontier, links["target"] == frontier["id"], "left_semi").select("source")
        reached = out.union(back).toDF("id").distinct()
        fresh = cut_lineage(reached.join(visited, "id", "left_anti").select(
            "id", F.lit(hop).cast("bigint").alias("hops")))
        visited = visited.unionByName(fresh)
        frontier = fresh.select("id")
    return visited


def pagerank(graph_node_table: DataFrame, graph_edge_table: DataFrame, damping: float = 0.85,
             tol: float = 1e-5, max_iter: int = 200, checkpoint_every: int = 5) -> DataFrame:
    """(id, rank): PageRank with uniform teleport and dangling mass spread
    evenly; each distinct graph edge is one link.  Iterates until no rank
    changes by more than ``tol`` relative, so ranks are within about
    tol * damping / (1 - damping) of the fixed point.  Raises if ``max_iter``
    rounds don't suffice.

    The edges are partitioned by source once, and the ranks alike, so a round
    only shuffles the summed contributions."""
    vertices = graph_node_table.select("id").distinct()
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    links = graph_edge_table.select(F.col("source").alias("src"), F.col("target").alias("dst"))
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    parts = int(graph_node_table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = cut_lineage(links.join(outdeg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))).repartition(parts, "src") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    state = cut_lineage(vertices.join(outdeg.withColumnRenamed("src", "id"), "id", "left")
                        .select("id", F.coalesce("deg", F.lit(0)).alias("deg"),
                                F.lit(1.0 / n).alias("rank")))
    dangling = state.where(F.col("deg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    cached = None
    for i in range(max_iter):
        contrib = weighted.join(state.select(F.col("id").alias("src"), "rank"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = state.join(contrib, "id", "left").select(
            "id", "deg", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"))
        # Every few rounds the ranks go to the checkpoint folder; in between
        # they are cached, so a lost executor recomputes at most a few rounds.
        if (i + 1) % checkpoint_every == 0:
            new = cut_lineage(new)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new if new.is_cached else None
        state = new.select("id", "deg", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    weighted.unpersist()
    if cached is not None:
        state = cut_lineage(state)
        cached.unpersist()
    return state.select("id", "rank")
