"""Batch jobs that write the library's tables.

Each job reads the raw tables of a data folder, runs the matching query and
writes its result (and any quarantine) under an output folder, partitioned
the way later reads filter it.  They return small reports as DataFrames.  An
output folder that exists already is an error; nothing is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.components import ccf_trace
from linkgraph.plans import event_logs, graphs, run_logs, text_graphs
from linkgraph.session import join_path, saved


def ingest_text_edges(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the text files' edges partitioned by graph and their quarantined lines.

    Returns the quarantine count per reason.
    """
    edges, quarantine = text_graphs.parsed_text_edges(spark, root)
    edges.write.partitionBy("graph_id").parquet(join_path(out_dir, "edges"))
    quarantine.write.parquet(join_path(out_dir, "quarantine"))
    return spark.read.parquet(join_path(out_dir, "quarantine")).groupBy("reason").count()


def ingest_edge_pairs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the clean stored edges partitioned by graph; return dropped rows per graph."""
    text_graphs.edge_pairs_ingest(spark, root).write.partitionBy("graph_id").parquet(
        join_path(out_dir, "edges"))
    return text_graphs.dropped_edge_rows(spark, root)


def write_components(spark: SparkSession, root: str, out_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write component labels partitioned by graph (resumable through ``state_dir``)."""
    labels = graphs.graph_components(spark, root, state_dir=state_dir)
    labels.write.partitionBy("graph_id").parquet(join_path(out_dir, "labels"))
    return spark.read.parquet(join_path(out_dir, "labels"))


def write_canonical_edges(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the canonical undirected edge set partitioned by graph."""
    graphs.canonical_edges(spark, root).write.partitionBy("graph_id").parquet(
        join_path(out_dir, "canonical_edges"))
    return spark.read.parquet(join_path(out_dir, "canonical_edges"))


def write_renumbered_edges(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the edges with 32-bit node numbers, and the table that translates them back; return that table."""
    edges = graphs.stored_edges(spark, root)
    numbers = join_path(out_dir, "node_numbers")
    graphs.node_numbers(edges).write.partitionBy("graph_id").parquet(numbers)
    table = spark.read.parquet(numbers).withColumn("graph_id", F.col("graph_id").cast("long"))
    graphs.with_numbers(edges, table).write.partitionBy("graph_id").parquet(join_path(out_dir, "edges"))
    return table


def ingest_run_logs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the typed run log and its quarantined lines; return the quarantine."""
    run_logs.run_log_ingest(spark, root).write.parquet(join_path(out_dir, "run_log"))
    run_logs.run_log_quarantine(spark, root).write.parquet(join_path(out_dir, "quarantine"))
    return spark.read.parquet(join_path(out_dir, "quarantine"))


def build_event_database(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the five event tables partitioned by input file; return the jobs table."""
    return event_logs.write_event_database(spark, root, out_dir)["jobs"]


def append_convergence_trace(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Trace the stored edge sets, append the trace to the run logs, and return it."""
    trace = ccf_trace(spark, graphs.stored_edges(spark, root), timed=True).join(graphs.catalog_names(spark, root), "graph_id", "left")
    trace = saved(trace.withColumn("name", F.coalesce("name", F.col("graph_id").cast("string"))), "trace")
    graphs.write_study(graphs.trace_log(trace), out_dir, "convergence_trace")
    return trace.select("graph_id", "round", "new_pairs", "pairs")


def append_graph_runs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Trace all catalog graphs, append the traces to the run logs, and return them."""
    runs = saved(graphs.timed_graph_runs(spark, root), "graph-runs")
    graphs.write_study(graphs.trace_log(runs), out_dir, "graph_runs")
    return runs.select("graph_id", "name", "round", "new_pairs", "pairs")


def append_step_profile(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Profile a component run over the stored graphs, append it to the run logs, and return it."""
    log = saved(graphs.named_profile_log(spark, root, graphs.stored_edges(spark, root)), "step-profile")
    graphs.write_study(log, out_dir, "step_profile")
    return log


def append_random_graph_runs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Append the traces of the requested random graphs to the run logs; return the rejected requests with their reason."""
    named = graphs.timed_random_runs(spark, root).withColumn("name", F.concat_ws("_", F.lit("random"), "nodes", "edges_per_node"))
    graphs.write_study(graphs.trace_log(named), out_dir, "random_graph_runs")
    return graphs.graph_requests(spark, root).where(F.col("reason").isNotNull())


def rerun_logged_graphs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the stored graphs again, append their traces and step profiles, and check them against the logged runs."""
    runs = append_graph_runs(spark, root, out_dir)
    append_step_profile(spark, root, out_dir)
    return graphs.trace_check_of(runs, run_logs.logged_counters(spark, root))
