"""What is written to run logs and to the scratch folder, read back."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import ccf_trace
from linkgraph.plans import event_logs, graphs, jobs
from linkgraph.session import checkpoint_root, find_paths
from linkgraph.sources.run_log import parse_run_log, read_log_files


@pytest.fixture()
def few_graphs(tmp_dir):
    """Three made-up graphs, one of them with a name that the log layout has no room for."""
    edges = [(1, 1, 2), (1, 2, 3), (1, 3, 4), (1, None, 4), (2, 9, 9), (3, 5, 6), (3, 6, 5)]
    names = {1: "ring,4/a.txt", 2: "loop.txt", 3: ' "pair".txt'}
    pd.DataFrame(edges, columns=["graph_id", "src", "dst"]).astype("Int64").to_parquet(os.path.join(tmp_dir, "edge_pairs.parquet"))
    pd.DataFrame([(g, n, "tsv", f"in/{g}") for g, n in names.items()], columns=["graph_id", "name", "storage_format", "path"]).to_parquet(
        os.path.join(tmp_dir, "graph_catalog.parquet"))
    pd.DataFrame([("in/x/part-0", 1, "# made up")], columns=["file_path", "line_no", "value"]).to_parquet(
        os.path.join(tmp_dir, "edge_lines.parquet"))
    return tmp_dir


def written(spark, folder):
    log, quarantine = parse_run_log(read_log_files(spark, folder))
    assert quarantine.count() == 0
    return log


def test_profiles_are_read_back_whole(spark, few_graphs):
    rows = graphs.profiled_run_logs(spark, few_graphs).orderBy("graph_id", "seq").collect()
    want = {(r.graph_id, r.loop_counter, r.command): (r.length, r.accum) for r in graphs.step_profile(spark, few_graphs).collect()}
    got = {(r.graph_id, r.loop_counter, r.command): (r.length, r.accum) for r in rows if r.command != "start"}
    assert got == want
    steps = [r.command for r in rows if r.graph_id == 1]
    assert steps == ["start", *["it_map", "it_groupby", "it_reduce", "ded_map", "ded_groupby", "ded_reduce"] * (len(steps) // 6)]
    assert all(r.seconds is None if r.command == "start" else r.seconds >= 0 for r in rows)
    assert {r.filename for r in rows} == {"ring_4_a.txt", "loop.txt", ' "pair".txt'}
    assert {(r.loop_counter, r.accum, r.length) for r in rows if r.command == "start"} == {(0, 0, 0)}


def test_traces_are_appended_and_read_back(spark, few_graphs):
    out = os.path.join(few_graphs, "logs")
    trace = jobs.append_convergence_trace(spark, few_graphs, out).collect()
    runs = jobs.append_graph_runs(spark, few_graphs, out).collect()
    stored = [(1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 9, 9), (3, 5, 6), (3, 6, 5)]
    assert sorted((r.graph_id, r["round"], r.new_pairs, r.pairs) for r in runs) == sorted(ccf_trace(stored))
    jobs.append_step_profile(spark, few_graphs, out)
    log = written(spark, out)
    per_study = log.where("command = 'ded_reduce'").groupBy(F.regexp_extract("log_file", "log=([a-z_]+)", 1).alias("study")).agg(
        F.sort_array(F.collect_list(F.struct("loop_counter", "accum", "length"))).alias("rows")).collect()
    want = sorted((r["round"], r.new_pairs, r.pairs) for r in trace)
    assert sorted((r["round"], r.new_pairs, r.pairs) for r in runs) == want
    assert {r.study: sorted(map(tuple, r.rows)) for r in per_study} == dict.fromkeys(("convergence_trace", "graph_runs", "step_profile"), want)
    assert log.groupBy("log_file", "run_no").agg(F.count_distinct("filename").alias("n")).where("n > 1").isEmpty()
    jobs.append_graph_runs(spark, few_graphs, out)
    assert written(spark, out).count() == log.count() + log.where("log_file like '%log=graph_runs%'").count()


def test_scratch_folders_hold_no_credentials(spark, tmp_dir):
    # A made-up credential in a job's properties, and in a line that was cut short.
    start = {"Event": "SparkListenerJobStart", "Job ID": 1, "Submission Time": 5, "Stage IDs": [], "Stage Infos": [],
             "Properties": {"spark.lab.auth.token": "made-up-credential", "spark.x": "kept"}}
    lines = [json.dumps(start), json.dumps({"Event": "SparkListenerJobEnd", "Job ID": 1, "Completion Time": 9}), json.dumps(start)[:-20]]
    pd.DataFrame([("log", n, v) for n, v in enumerate(lines, 1)], columns=["log_path", "line_no", "value"]).to_parquet(
        os.path.join(tmp_dir, "listener_events.parquet"))
    root = checkpoint_root(spark)

    def folders():
        return set(find_paths(spark, root + "/*"))

    before = folders()
    assert event_logs.event_type_counts(spark, tmp_dir).count() == 3
    assert event_logs.event_log_quarantine(spark, tmp_dir).count() == 1
    assert folders() == before
    assert [(r.key, r.value) for r in event_logs.job_properties(spark, tmp_dir).collect()] == [("spark.x", "kept")]
    event_logs.write_event_database(spark, tmp_dir, os.path.join(tmp_dir, "database"))
    new = folders() - before
    assert len(new) == 4
    texts = [row[0] for path in [*new, os.path.join(tmp_dir, "database", "jobs"), os.path.join(tmp_dir, "database", "quarantine")]
             for row in spark.read.parquet(path).select(F.to_json(F.struct("*"))).collect()]
    assert len(texts) > 4 and not any("made-up" in text for text in texts)
