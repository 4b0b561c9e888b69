"""Queries over the stored edge sets (``edge_pairs``) of every graph.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Every graph of the table is processed at once, keyed by
``graph_id``; node ids of different graphs never meet.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.functions.parsing import seconds_between
from linkgraph.operators import graph as g
from linkgraph.operators.components import ccf_trace, connected_components
from linkgraph.operators.generate import requested_graphs
from linkgraph.operators.growth import bridges
from linkgraph.operators.indexing import position_in_group
from linkgraph.operators.skew import join_groups
from linkgraph.operators.topk import top_k_per_group
from linkgraph.plans.run_logs import logged_counters
from linkgraph.plans.text_graphs import edge_text_ingest
from linkgraph.session import saved, saved_in_shares, scratch_dir
from linkgraph.sources.run_log import parse_run_log, read_log_files, write_run_logs
from linkgraph.sources.tables import read_table

G = g.G


def stored_edges(spark: SparkSession, root: str) -> DataFrame:
    """Rows of ``edge_pairs`` with both ends present."""
    return g.clean_edges(read_table(spark, root, "edge_pairs"))


def symmetrized_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each stored edge in both directions, repeats kept."""
    return g.symmetrize(stored_edges(spark, root))


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per node the ascending neighbour bag and its size."""
    return g.adjacency(stored_edges(spark, root))


def min_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Active nodes of a round, with their smallest neighbour and degree."""
    return g.min_neighbors(stored_edges(spark, root))


def one_round_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The bag of pairs one label-propagation round emits, before dedup."""
    return g.one_round_pairs(stored_edges(spark, root))


def new_pair_count(spark: SparkSession, root: str) -> DataFrame:
    """The round's convergence counter per graph."""
    return g.new_pair_count(stored_edges(spark, root))


def dedup_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs after one round: the next round's edges."""
    return g.dedup_pairs(stored_edges(spark, root))


def graph_components(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Component label (smallest id) of every node but the component's smallest."""
    return connected_components(spark, stored_edges(spark, root), state_dir=state_dir)


def component_labels_with_roots(spark: SparkSession, root: str) -> DataFrame:
    """Component label of every node, each component's smallest node included."""
    return connected_components(spark, stored_edges(spark, root), include_roots=True)


def convergence_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per graph and round: the new-pair counter and the distinct pair count."""
    return ccf_trace(spark, stored_edges(spark, root)).select(G, "round", "new_pairs", "pairs")


def component_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per graph and round, how many nodes got another label: where the tail of a run goes.

    A node's label is the smallest one that the round's pairs give it, or its own id.
    """
    return ccf_trace(spark, stored_edges(spark, root), changes=True).select(G, "round", "changed")


def profile_log(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Run-log rows of a profiled component run: a start row, then six steps per round.

    Columns ``graph_id, loop_counter, command, length, accum, end_of_command``.
    ``length`` is the step's row count (symmetrised rows, nodes, pairs before
    dedup, distinct pairs), 0 on start rows; ``accum`` is the round's counter on
    it_reduce and ded_reduce.  Clock readings come from the driver as each step
    finished.
    """
    trace = ccf_trace(spark, edges, profile=True, timed=True)
    zero = F.lit(0).cast("long")
    start_rows = trace.where("round = 1").select(
        G, F.lit(0).alias("loop_counter"), F.lit("start").alias("command"), zero.alias("length"), zero.alias("accum"),
        F.col("started").alias("end_of_command"))
    def step(name: str, length: str, accum, clock: str):
        return F.struct(F.lit(name).alias("command"), F.col(length).alias("length"),
                        accum.alias("accum"), F.col(clock).alias("t"))

    steps = F.array(
        step("it_map", "sym_rows", zero, "map_end"),
        step("it_groupby", "nodes", zero, "group_end"),
        step("it_reduce", "emitted", F.col("new_pairs"), "reduce_end"),
        step("ded_map", "emitted", zero, "dedup_map_end"),
        step("ded_groupby", "pairs", zero, "dedup_group_end"),
        step("ded_reduce", "pairs", F.col("new_pairs"), "dedup_reduce_end"))
    step_rows = trace.select(G, F.col("round").alias("loop_counter"), F.inline(steps)).select(
        G, "loop_counter", "command", F.col("length").cast("long"), F.col("accum").cast("long"),
        F.col("t").alias("end_of_command"))
    return start_rows.unionByName(step_rows)


def step_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count after each named step of every round, as profiled runs log."""
    return profile_log(spark, stored_edges(spark, root)).where("command != 'start'")


def edges_per_component(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored edge rows (repeats counted) of each component of ``labels``."""
    # Edge rows are first counted per source node (map-side combined), so the
    # join to labels is one row per node on both sides.
    per_src = edges.groupBy(G, F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("rows"))
    return per_src.join(labels, [G, "node"]).groupBy(G, "component").agg(F.sum("rows").alias("edges"))


def component_sizes_of(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Per component: node count and stored edge rows (repeats counted)."""
    labels = connected_components(spark, edges, include_roots=True)
    nodes = labels.groupBy(G, "component").agg(F.count(F.lit(1)).alias("nodes"))
    # Every component has at least one edge, a self-loop if nothing else.
    return nodes.join(edges_per_component(edges, labels), [G, "component"]).select(G, "component", "nodes", "edges")


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every component of every graph with its node and edge counts."""
    return component_sizes_of(spark, stored_edges(spark, root))


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many components of each size every graph has."""
    sizes = component_sizes(spark, root)
    return sizes.groupBy(G, "nodes").agg(F.count(F.lit(1)).alias("components"))


def largest_components(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest components of each graph (ties: smaller component id first)."""
    sizes = component_sizes(spark, root)
    top = top_k_per_group(sizes, [G], [F.col("nodes").desc(), F.col("component")], k)
    return top.select(G, "rank", "component", "nodes", "edges")


def top_degree_nodes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k nodes of highest degree in each graph (ties: smaller id first)."""
    edges = stored_edges(spark, root)
    top = top_k_per_group(g.degrees(edges), [G], [F.col("degree").desc(), F.col("node")], k)
    return saved_in_shares(top.select(G, "rank", "node", "degree", "distinct_neighbors"), "top-nodes", edges.count())


def graph_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog graph: size and dirt of its stored edges against the request."""
    raw = read_table(spark, root, "edge_pairs")
    catalog = read_table(spark, root, "graph_catalog")
    has_both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    rows = raw.groupBy(G).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~has_both, 1)).alias("null_rows"),
        F.count(F.when(has_both, 1)).alias("edges"),
        F.count(F.when(has_both & (F.col("src") == F.col("dst")), 1)).alias("self_loops"))
    edges = g.clean_edges(raw)
    ordered = (g.in_shares(edges).groupBy(G, "src", "dst").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(G).agg(F.count(F.lit(1)).alias("distinct_ordered")))
    unordered = g.canonical_edges(edges).groupBy(G).agg(F.count(F.lit(1)).alias("distinct_edges"))
    deg = g.degrees(edges).groupBy(G).agg(F.count(F.lit(1)).alias("nodes"),
                                           F.max("degree").alias("max_degree"))
    out = (catalog.select(G, F.col("edges_per_node").cast("int").alias("requested"))
           .join(rows, G, "left").join(ordered, G, "left").join(unordered, G, "left").join(deg, G, "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return saved_in_shares(out.select(
        F.col(G).cast("long"), z("rows").alias("rows"), z("null_rows").alias("null_rows"),
        z("edges").alias("edges"), z("distinct_edges").alias("distinct_edges"),
        z("self_loops").alias("self_loops"),
        (z("edges") - z("distinct_ordered")).alias("repeated"),
        z("nodes").alias("nodes"), F.col("max_degree").cast("long").alias("max_degree"),
        F.when(z("nodes") > 0, z("edges").cast("double") / z("nodes")).alias("density"),
        "requested"), "graph-profile", edges.count())


def bipartite_component_sides(spark: SparkSession, root: str) -> DataFrame:
    """For bipartite graphs: even- and odd-id node counts of each component."""
    catalog = read_table(spark, root, "graph_catalog")
    bip = catalog.where(F.col("kind") == "bipartite").select(F.col(G).cast("long"))
    edges = stored_edges(spark, root).join(bip, G, "left_semi")
    labels = connected_components(spark, edges, include_roots=True)
    sides = labels.groupBy(G, "component").agg(
        F.count(F.when(F.pmod("node", F.lit(2)) == 0, 1)).alias("even_nodes"),
        F.count(F.when(F.pmod("node", F.lit(2)) == 1, 1)).alias("odd_nodes"))
    return sides.join(edges_per_component(edges, labels), [G, "component"]).select(
        G, "component", "even_nodes", "odd_nodes", "edges")


def canonical_edges(spark: SparkSession, root: str) -> DataFrame:
    """One row per unordered stored pair with the number of stored copies."""
    return g.canonical_edges(stored_edges(spark, root))


def approx_distinct_nodes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct node ids per graph (relative error ~rsd)."""
    ids = endpoint_ids(spark, root)
    return ids.groupBy(G).agg(F.approx_count_distinct("id", rsd).cast("long").alias("nodes_est"))


def endpoint_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null endpoint id of ``edge_pairs``, one row per endpoint."""
    raw = read_table(spark, root, "edge_pairs")
    return raw.select(G, F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())


def approx_degree_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of node degree per graph."""
    edges = stored_edges(spark, root)
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)
    return saved_in_shares(g.degrees(edges).groupBy(G).agg(q.alias("q")).select(
        G, F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99")), "degree-quantiles", edges.count())


def heavy_hitter_nodes(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Node ids named by at least ``share`` of all stored edge rows, across graphs.

    Counted exactly with a map-side combined aggregate; a self-loop counts once.
    """
    edges = stored_edges(spark, root)
    rows = edges.count()
    counts = (edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"))
              .groupBy("node").agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(share * rows))
            .select("node", (F.col("n") / F.lit(float(max(rows, 1)))).alias("share")))


def bridge_edges(spark: SparkSession, root: str) -> DataFrame:
    """Stored edges that alone tie two parts of a component together, with the sizes of both."""
    return bridges(spark, stored_edges(spark, root))


MAX_NODES = 2 ** 31 - 1


def node_numbers(edges: DataFrame) -> DataFrame:
    """``graph_id, node, number``: the nodes of each graph from 1 without gaps, in the order of their ids.

    Ids are put into ranges over all tasks; each range is numbered by itself
    from the number of nodes before it.
    """
    ids = edges.select(G, F.explode(F.array("src", "dst")).alias("node")).distinct()
    ranges = saved(ids.repartitionByRange(G, "node").withColumn("range", F.spark_partition_id().cast("long")), "node-ranges")
    numbered = position_in_group(ranges, [G], ["node"], F.col("range"), "number")
    too_many = F.raise_error(F.concat(F.lit("too many nodes for 32-bit numbers in graph "), F.col(G).cast("string")))
    return numbered.select(G, "node", F.when(F.col("number") > MAX_NODES, too_many.cast("int"))
                           .otherwise(F.col("number").cast("int")).alias("number"))


def with_numbers(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """Edge rows with the numbers of their ends in place of the ids."""
    for end in ("src", "dst"):
        edges = join_groups(edges, numbers.withColumnsRenamed({"node": end, "number": f"{end}_number"}), [G, end])
    return edges.select(G, F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))


def renumbered_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every stored edge with its graph's nodes numbered from 1, for readers that are limited to 32-bit ids."""
    edges = stored_edges(spark, root)
    return with_numbers(edges, saved(node_numbers(edges), "node-numbers"))


def catalog_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges of every catalog graph from its own storage: stored pairs or text lines."""
    catalog = read_table(spark, root, "graph_catalog").select(F.col(G).cast("long"), "storage_format")
    pairs = stored_edges(spark, root).join(catalog.where(F.col("storage_format") == "tsv"), G, "left_semi")
    text = (edge_text_ingest(spark, root).select(G, "src", "dst")
            .join(catalog.where(F.col("storage_format") == "text"), G, "left_semi"))
    return pairs.unionByName(text)


def catalog_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_catalog").select(F.col(G).cast("long"), "name")


def timed_graph_runs(spark: SparkSession, root: str) -> DataFrame:
    """:func:`graph_runs` with the clock before and after each round."""
    return ccf_trace(spark, catalog_edges(spark, root), timed=True).join(catalog_names(spark, root), G)


def graph_runs(spark: SparkSession, root: str) -> DataFrame:
    """The round trace of every catalog graph that has edges, as one run log."""
    return timed_graph_runs(spark, root).select(G, "name", "round", "new_pairs", "pairs")


ALGORITHM = "dataframe"


def trace_log(trace: DataFrame, name: str = "name") -> DataFrame:
    """Run-log rows of a timed trace: per graph a start row, then one deduplicated round after the other."""
    zero = F.lit(0).cast("long")

    def row(number: Column, command: str, time: str, accum: Column, length: Column) -> Column:
        return F.struct(number.cast("int").alias("loop_counter"), F.lit(command).alias("command"),
                        F.col(time).alias("end_of_command"), accum.alias("accum"), length.alias("length"))

    start = row(F.lit(0), "start", "started", zero, zero)
    end = row(F.col("round"), "ded_reduce", "finished", F.col("new_pairs"), F.col("pairs"))
    return trace.select(G, F.col(name).alias("filename"), F.lit(ALGORITHM).alias("algo_type"),
                        F.inline(F.when(F.col("round") == 1, F.array(start, end)).otherwise(F.array(end))))


def write_study(log: DataFrame, out_dir: str, study: str) -> None:
    """Append the runs of all graphs to the run logs under ``out_dir`` as one file of this study."""
    write_run_logs(log.withColumn("study", F.lit(study)), out_dir, "study", G)


def named_profile_log(spark: SparkSession, root: str, edges: DataFrame) -> DataFrame:
    """:func:`profile_log` with the fields that written run logs have."""
    names = F.coalesce("name", F.col(G).cast("string")).alias("filename")
    return profile_log(spark, edges).join(catalog_names(spark, root), G, "left").select(
        G, names, F.lit(ALGORITHM).alias("algo_type"), "loop_counter", "command", "end_of_command", "accum", "length")


def profiled_run_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile every catalog graph, write a CSV run log for each, and return what the files say.

    One row per logged step, with the seconds since the step before.
    """
    out_dir = out_dir or scratch_dir(spark, "run-logs")
    write_run_logs(named_profile_log(spark, root, catalog_edges(spark, root)), out_dir, G, G)
    log, _ = parse_run_log(read_log_files(spark, out_dir))
    before = F.lag("end_of_command").over(Window.partitionBy("log_file", "run_no").orderBy("seq"))
    return log.select(F.regexp_extract("log_file", "/log=(-?[0-9]+)/", 1).cast("long").alias(G), "seq", "filename", "loop_counter",
                      "command", "accum", "length", seconds_between(before, F.col("end_of_command")).alias("seconds"))


def graph_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested random graphs with the ``reason`` for rejecting them, null where they can be made."""
    nodes, density = F.col("nodes").cast("long"), F.col("edges_per_node").cast("int")
    reason = (F.when(nodes.isNull() | density.isNull(), "missing_size").when(nodes < 2, "too_few_nodes")
              .when(density < 1, "no_edges"))
    return read_table(spark, root, "graph_requests").select(
        F.col("request_id").cast("long"), nodes.alias("nodes"), density.alias("edges_per_node"), reason.alias("reason"))


def timed_random_runs(spark: SparkSession, root: str) -> DataFrame:
    """:func:`random_graph_runs` with the clock before and after each round."""
    requests = graph_requests(spark, root).where(F.col("reason").isNull()).drop("reason")
    trace = ccf_trace(spark, saved(requested_graphs(requests), "requested-graphs"), timed=True)
    return trace.join(requests.withColumnRenamed("request_id", G), G)


def random_graph_runs(spark: SparkSession, root: str) -> DataFrame:
    """The round trace of a generated uniform graph for every request that can be made."""
    return timed_random_runs(spark, root).select(
        F.col(G).alias("request_id"), "nodes", "edges_per_node", (F.col("nodes") * F.col("edges_per_node")).alias("edges"),
        "round", "new_pairs", "pairs")


def trace_check_of(measured: DataFrame, logged: DataFrame) -> DataFrame:
    """Measured rounds (``name, round, new_pairs, pairs``) beside all logged runs of the same graph and round."""
    runs = logged.select("filename", "loop_counter", F.col("new_pairs").alias("logged_new"),
                         F.col("pairs").alias("logged_pairs"), F.lit(True).alias("logged"))
    now = measured.select(F.col("name").alias("filename"), F.col("round").alias("loop_counter"), "new_pairs", "pairs")
    return now.join(runs, ["filename", "loop_counter"], "full_outer").groupBy("filename", "loop_counter").agg(
        F.max("new_pairs").alias("new_pairs"), F.max("pairs").alias("pairs"), F.count("logged").alias("logged_runs"),
        F.count_if(F.col("new_pairs") == F.col("logged_new")).alias("same_new_pairs"),
        F.count_if(F.col("pairs") == F.col("logged_pairs")).alias("same_pairs"),
        F.count_distinct("logged_new").alias("distinct_new_pairs"))


def logged_trace_check(spark: SparkSession, root: str) -> DataFrame:
    """Run every stored graph again and check that its logged runs counted the same pairs in each round."""
    return trace_check_of(graph_runs(spark, root), logged_counters(spark, root))


def component_run_timing(spark: SparkSession, root: str) -> DataFrame:
    """Wall time of each round of the labelling run over all stored graphs.

    Columns ``round, step, nodes, links, started, finished, seconds``: the nodes
    still at work and the links left for the next round, timed by the driver
    around the round's write.  The first round's step is ``join``, as it only
    joins what each task sees; later ones are ``star`` steps.
    """
    timings: list = []
    connected_components(spark, stored_edges(spark, root), timings=timings)
    df = spark.createDataFrame(timings, "round int, nodes long, links long, started timestamp, finished timestamp")
    return df.select("round", F.when(F.col("round") == 1, "join").otherwise("star").alias("step"), "nodes", "links",
                     "started", "finished", ((F.unix_micros("finished") - F.unix_micros("started")) / 1e6).alias("seconds"))


DEDUP_METHODS = {"distinct": DataFrame.distinct, "group_by": g.group_pairs}


def dedup_method_comparison(spark: SparkSession, root: str, repeats: int = 2) -> DataFrame:
    """Run time of deduplicating one round's emitted pairs by ``distinct`` against by grouping.

    ``distinct`` drops copies before and after the shuffle; grouping moves every
    pair.  Both run over the same emitted bag of every stored graph (written
    once first), each executed to a no-op sink ``repeats`` times; one row per
    method and repeat with the pair counts and seconds.
    """
    bag = saved(g.one_round_pairs(stored_edges(spark, root)), "emitted-pairs")
    input_pairs, rows = bag.count(), []
    for repeat in range(1, repeats + 1):
        for name, method in DEDUP_METHODS.items():
            # Counted by the run itself; another run for the count would move all pairs again.
            seen = Observation()
            out = method(bag).observe(seen, F.count(F.lit(1)).alias("pairs"))
            start = time.perf_counter()
            out.write.format("noop").mode("overwrite").save()
            seconds = time.perf_counter() - start
            rows.append((name, repeat, input_pairs, seen.get["pairs"], seconds))
    return spark.createDataFrame(rows, "method string, repeat int, input_pairs long, output_pairs long, seconds double")


# Reference SQL (DuckDB dialect, tables as views of the same names) that
# states what each query returns, used to test the Spark plans.

SYMMETRIZED_EDGES_SQL = """
SELECT graph_id, src AS node, dst AS neighbor FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
UNION ALL
SELECT graph_id, dst AS node, src AS neighbor FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
"""

ADJACENCY_LISTS_SQL = f"""
WITH s AS ({SYMMETRIZED_EDGES_SQL})
SELECT graph_id, node, list_sort(list(neighbor)) AS neighbors, count(*) AS degree FROM s GROUP BY graph_id, node
"""

MIN_NEIGHBORS_SQL = f"""
WITH s AS ({SYMMETRIZED_EDGES_SQL})
SELECT graph_id, node, min(neighbor) AS min_neighbor, count(*) AS degree
FROM s GROUP BY graph_id, node HAVING min(neighbor) < node
"""

ONE_ROUND_PAIRS_SQL = f"""
WITH s AS ({SYMMETRIZED_EDGES_SQL}),
w AS (SELECT *, min(neighbor) OVER (PARTITION BY graph_id, node) AS m,
             row_number() OVER (PARTITION BY graph_id, node ORDER BY neighbor) AS rn FROM s)
SELECT graph_id, CASE WHEN rn = 1 THEN node ELSE neighbor END AS src, m AS dst FROM w WHERE m < node
"""

NEW_PAIR_COUNT_SQL = f"""
WITH s AS ({SYMMETRIZED_EDGES_SQL}),
a AS (SELECT graph_id, node, min(neighbor) AS m, count(*) AS d FROM s GROUP BY graph_id, node)
SELECT graph_id, coalesce(sum(d - 1) FILTER (WHERE m < node), 0) AS new_pairs FROM a GROUP BY graph_id
"""

DEDUP_PAIRS_SQL = f"""
SELECT DISTINCT graph_id, src, dst FROM ({ONE_ROUND_PAIRS_SQL})
"""

CANONICAL_EDGES_SQL = """
SELECT graph_id, least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS copies
FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
"""

TOP_DEGREE_NODES_SQL = f"""
WITH s AS ({SYMMETRIZED_EDGES_SQL}),
d AS (SELECT graph_id, node, count(*) AS degree,
             count(DISTINCT neighbor) FILTER (WHERE neighbor <> node) AS distinct_neighbors
      FROM s GROUP BY graph_id, node),
r AS (SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, node) AS rank FROM d)
SELECT graph_id, rank, node, degree, distinct_neighbors FROM r WHERE rank <= 20
"""

GRAPH_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL),
s AS ({SYMMETRIZED_EDGES_SQL}),
deg AS (SELECT graph_id, node, count(*) AS d FROM s GROUP BY graph_id, node),
r AS (SELECT graph_id, count(*) AS n_rows,
             count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_rows FROM edge_pairs GROUP BY graph_id),
x AS (SELECT graph_id, count(*) AS edges,
             count(DISTINCT [least(src, dst), greatest(src, dst)]) AS distinct_edges,
             count(*) FILTER (WHERE src = dst) AS self_loops,
             count(*) - count(DISTINCT [src, dst]) AS repeated FROM e GROUP BY graph_id),
n AS (SELECT graph_id, count(*) AS nodes, max(d) AS max_degree FROM deg GROUP BY graph_id)
SELECT c.graph_id, coalesce(n_rows, 0) AS "rows", coalesce(null_rows, 0) AS null_rows,
       coalesce(edges, 0) AS edges, coalesce(distinct_edges, 0) AS distinct_edges,
       coalesce(self_loops, 0) AS self_loops, coalesce(repeated, 0) AS repeated,
       coalesce(nodes, 0) AS nodes, max_degree,
       CASE WHEN coalesce(nodes, 0) > 0 THEN edges / nodes END AS density,
       c.edges_per_node AS requested
FROM graph_catalog c LEFT JOIN r USING (graph_id) LEFT JOIN x USING (graph_id) LEFT JOIN n USING (graph_id)
"""

HEAVY_HITTER_NODES_SQL = """
WITH e AS (SELECT src, dst FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL),
t AS (SELECT count(*) AS n FROM e),
c AS (SELECT node, count(*) AS k FROM (SELECT src AS node FROM e UNION ALL SELECT dst FROM e WHERE dst <> src)
      GROUP BY node)
SELECT node, k / n AS share FROM c, t WHERE k >= 0.01 * n
"""
