"""Edge-list operators: the building blocks of one label-propagation round.

All graphs of a table are handled at once: every operator keeps the
``graph_id`` column and groups and joins by it, so ids of different graphs
never meet.  Edges are undirected; a node exists only if an edge names it.

The round rule (the "CCF-Iterate" step of Kardes et al., ICNC 2014):
for a node k with neighbour bag N(k) and smallest neighbour m, if m < k then
k emits (k, m) and (v, m) for every v in N(k) after removing one copy of m,
and the convergence counter grows by |N(k)| - 1.  The distinct emitted pairs
are the next round's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.skew import join_groups

G = "graph_id"


def clean_edges(edge_pairs: DataFrame) -> DataFrame:
    """Rows with both endpoints present: ``graph_id, src, dst``."""
    return (edge_pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select(F.col(G).cast("long").alias(G),
                    F.col("src").cast("long").alias("src"),
                    F.col("dst").cast("long").alias("dst")))


def symmetrize(edges: DataFrame) -> DataFrame:
    """Each edge in both directions, duplicates kept: ``graph_id, node, neighbor``.

    One scan and no shuffle: each input row yields its two directed copies.
    """
    both = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("neighbor")),
                   F.struct(F.col("dst").alias("node"), F.col("src").alias("neighbor")))
    return edges.select(G, F.inline(both))


def in_shares(edges: DataFrame) -> DataFrame:
    """The same edges, dealt out so that no task has more than a share of bounded size.

    A task that counts pairs before a shuffle keeps most of its rows in memory,
    since few pairs are repeated, and a packed input file has very many rows.
    """
    return edges.hint("rebalance", *(F.col(c) for c in (G, "src", "dst")))


def node_stats(sym: DataFrame) -> DataFrame:
    """Per node: smallest neighbour ``m`` and bag size ``degree``.

    A plain aggregate, so Spark combines map-side before the shuffle and a
    hub node costs one partial row per input partition.
    """
    return sym.groupBy(G, "node").agg(F.min("neighbor").alias("m"),
                                      F.count(F.lit(1)).alias("degree"))


def min_neighbors(edges: DataFrame) -> DataFrame:
    """Active nodes: smallest neighbour below the node's own id."""
    stats = node_stats(symmetrize(edges))
    return (stats.where(F.col("m") < F.col("node"))
            .select(G, "node", F.col("m").alias("min_neighbor"), "degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Per node the ascending neighbour bag, repeats kept, and its size.

    Neighbours are first counted per (node, neighbour) so repeated edges
    collapse map-side; only distinct neighbours with a count reach the
    per-node list.
    """
    counted = (symmetrize(in_shares(edges)).groupBy(G, "node", "neighbor")
               .agg(F.count(F.lit(1)).alias("copies")))
    grouped = counted.groupBy(G, "node").agg(
        F.sort_array(F.collect_list(F.struct("neighbor", "copies"))).alias("pairs"),
        F.sum("copies").alias("degree"))
    expanded = F.flatten(F.transform(
        "pairs", lambda p: F.array_repeat(p["neighbor"], p["copies"].cast("int"))))
    return grouped.select(G, "node", expanded.alias("neighbors"),
                          F.col("degree").cast("long").alias("degree"))


def round_weights(edges: DataFrame) -> DataFrame:
    """One round's emitted pairs, aggregated: ``graph_id, src, dst, copies, heads``.

    ``copies`` is the multiplicity of the pair in the emitted bag and
    ``heads`` the number of active nodes that emitted it as their (k, m)
    pair.  Summed over a graph, ``copies - heads`` is the round's counter
    (sum over active nodes of degree - 1) and the row count is the number of
    distinct pairs: both come from this one table.

    The bag is never built.  Every symmetrised row of an active node emits
    (v, m) with weight 1; each active node itself emits (k, m) with weight 1
    and head 1, and (m, m) with weight -1, which removes one copy of m from
    its neighbour bag.  One aggregate then yields exact multiplicities.
    """
    sym = symmetrize(edges)
    active = node_stats(sym).where(F.col("m") < F.col("node")).select(G, "node", "m")

    def pair(src: str, w: int, h: int):
        return F.struct(F.col(src).alias("src"), F.col("m").alias("dst"), F.lit(w).alias("w"), F.lit(h).alias("h"))

    from_edges = join_groups(sym, active, [G, "node"]).select(G, pair("neighbor", 1, 0).alias("p"))
    from_nodes = active.select(G, F.explode(F.array(pair("node", 1, 1), pair("m", -1, 0))).alias("p"))
    return (from_edges.unionByName(from_nodes).select(G, "p.*").groupBy(G, "src", "dst")
            .agg(F.sum("w").cast("long").alias("copies"), F.sum("h").cast("long").alias("heads"))
            .where(F.col("copies") > 0))


def one_round_pairs(edges: DataFrame) -> DataFrame:
    """The emitted bag of one round, before deduplication."""
    return (round_weights(edges).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(G, "src", "dst"))


def dedup_pairs(edges: DataFrame) -> DataFrame:
    """The distinct pairs after one round: the next round's edges."""
    return round_weights(edges).select(G, "src", "dst")


def group_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair once, with its number of copies, by moving all pairs first and grouping them afterwards.

    Nothing is combined before the shuffle, unlike with ``distinct``, so every copy is moved.
    """
    key = [G, "src", "dst"]
    return pairs.repartition(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))


def new_pair_count(edges: DataFrame) -> DataFrame:
    """The convergence counter of one round for every graph with an edge.

    Graphs without an active node get 0: the per-graph sums are joined to
    the (small) list of graphs present.
    """
    graphs = edges.select(G).distinct()
    sym = symmetrize(edges)
    active = node_stats(sym).where(F.col("m") < F.col("node"))
    sums = active.groupBy(G).agg(F.sum(F.col("degree") - 1).cast("long").alias("new_pairs"))
    return (graphs.join(sums, G, "left")
            .select(G, F.coalesce("new_pairs", F.lit(0)).cast("long").alias("new_pairs")))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """One row per unordered pair {src, dst} with the number of stored copies."""
    return (in_shares(edges).select(G, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .groupBy(G, "a", "b").agg(F.count(F.lit(1)).alias("copies")))


def degrees(edges: DataFrame) -> DataFrame:
    """Per node: bag degree and number of distinct neighbours other than itself.

    Copies of an edge are counted before it is turned into its two ends.
    """
    def end(node: str):
        return F.struct(F.col(node).alias("node"), "copies", (F.col("a") != F.col("b")).cast("long").alias("other"))

    ends = canonical_edges(edges).select(G, F.inline(F.array(end("a"), end("b"))))
    return ends.groupBy(G, "node").agg(F.sum("copies").alias("degree"), F.sum("other").alias("distinct_neighbors"))
