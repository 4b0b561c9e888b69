"""Reports on jobs, variants and repeated runs against plain-Python answers."""

import hashlib
import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from brute import ccf_trace
from linkgraph.plans import event_logs, graphs
from linkgraph.streaming import job_monitor


@pytest.fixture(scope="module")
def logs(small):
    """Readable events of every log, by type."""
    frame = pd.read_parquet(os.path.join(small, "listener_events.parquet"))
    out = defaultdict(list)
    for row in frame.itertuples():
        try:
            event = json.loads(row.value)
        except ValueError:
            continue
        if isinstance(event, dict) and isinstance(event.get("Event"), str):
            out[event["Event"].removeprefix("SparkListener")].append((row.log_path, event))
    return out


def test_core_utilisation(spark, small, logs):
    spans = defaultdict(list)
    for log, e in logs["TaskEnd"]:
        spans[log].append((e["Task Info"]["Launch Time"], e["Task Info"]["Finish Time"]))
    cores = defaultdict(int)
    for log, e in logs["ExecutorAdded"]:
        cores[log] += e["Executor Info"]["Total Cores"]
    rows = event_logs.core_utilisation(spark, small).collect()
    assert {r.log_path for r in rows} == set(spans)
    for r in rows:
        own = spans[r.log_path]
        busy = sum(b - a for a, b in own) / 1000
        assert r.tasks == len(own) and r.cores == cores[r.log_path]
        assert r.peak_tasks == max(sum(a <= t < b for a, b in own) for t, _ in own)
        assert r.task_s == pytest.approx(busy)
        assert r.busy_share == pytest.approx(busy / r.cores / r.span_s)


def test_peak_overlap_counts_across_blocks_of_time(spark):
    spans = [("a", 0, 10), ("a", 5, 20), ("a", 10, 30), ("a", 12, 13), ("a", 40, 40), ("b", 3, 3), ("c", 7, 1)]
    df = spark.createDataFrame(spans, "log string, start_ms long, end_ms long")
    got = {r.log: r.peak for r in event_logs.peak_overlap(df, "log", block_ms=4).collect()}
    assert got == {"a": 3}


def monitor_answer(logs):
    ends = {(log, e["Job ID"]): e for log, e in logs["JobEnd"]}
    closed = {log for log, _ in logs["ApplicationEnd"]}
    done = {(log, e["Stage Info"]["Stage ID"]) for log, e in logs["StageCompleted"] if not e["Stage Info"].get("Failure Reason")}
    tasks = defaultdict(int)
    for log, e in logs["TaskEnd"]:
        tasks[log, e["Stage ID"]] += not (e["Task Info"]["Failed"] or e["Task Info"]["Killed"])
    want = {}
    for log, e in logs["JobStart"]:
        job, stages = e["Job ID"], set(e["Stage IDs"])
        end = ends.get((log, job))
        state = ("succeeded" if end["Job Result"]["Result"] == "JobSucceeded" else "failed") if end else (
            "abandoned" if log in closed else "running")
        want[log, job] = (state, len(stages), sum((log, s) in done for s in stages), sum(tasks[log, s] for s in stages))
    return want


def test_job_monitor_over_several_batches_and_a_restart(spark, small, logs, tmp_dir):
    frame = pd.read_parquet(os.path.join(small, "listener_events.parquet"))
    folder, out = os.path.join(tmp_dir, "events"), os.path.join(tmp_dir, "monitor")
    os.makedirs(folder)
    for part in range(3):
        frame.iloc[part::3].to_parquet(os.path.join(folder, f"{part}.parquet"), index=False)
        if part:
            job_monitor.run_monitor(spark, folder, out, files_per_batch=1)
    rows = job_monitor.current_jobs(spark, out).collect()
    got = {(r.log_path, r.job_id): (r.state, r.planned_stages, r.done_stages, r.done_tasks) for r in rows}
    assert got == monitor_answer(logs) and len(rows) == len(got)


def test_variant_times_beside_the_baseline(spark, small):
    jobs = {(r.log_path, r.job_id): r.filename for r in event_logs.job_inputs(spark, small).collect()}
    groups, times = defaultdict(list), {}
    for r in event_logs.variant_labels(spark, small).collect():
        groups[r.log_path, jobs[r.log_path, r.job_id], r.variant].append((r.job_id, r.duration_s))
    for key, members in groups.items():
        for position, (_, seconds) in enumerate(sorted(members), 1):
            times[(*key, position)] = seconds
    rows = event_logs.variant_relative_times(spark, small).collect()
    got = {(r.log_path, r.filename, r.variant, r.position): (r.duration_s, r.ratio) for r in rows if r.level == "job"}
    assert got and {k: v[0] for k, v in got.items()} == times
    for (log, name, _, position), (seconds, ratio) in got.items():
        base = times.get((log, name, "sorted", position))
        assert ratio == (pytest.approx(seconds / base) if base else None)
    assert {r.level for r in rows} == {"job", "stage", "task"}


def test_random_graph_runs_follow_the_requests(spark, small):
    requests = pd.read_parquet(os.path.join(small, "graph_requests.parquet")).dropna()
    edges = []
    for r in requests.astype(int).itertuples():
        if r.nodes < 2 or r.edges_per_node < 1:
            continue
        for i in range(r.nodes * r.edges_per_node):
            digest = hashlib.md5(f"{r.request_id}:{i}".encode()).hexdigest()
            src = 1 + int(digest[:15], 16) % r.nodes
            edges.append((r.request_id, src, 1 + (src + int(digest[15:30], 16) % (r.nodes - 1)) % r.nodes))
    got = graphs.random_graph_runs(spark, small).select("request_id", "round", "new_pairs", "pairs")
    assert sorted(map(tuple, got.collect())) == sorted(ccf_trace(edges))


def test_trace_check_counts_agreeing_runs(spark):
    measured = spark.createDataFrame([("g", 1, 5, 9), ("g", 2, 0, 4)], "name string, round int, new_pairs long, pairs long")
    logged = spark.createDataFrame([("g", 1, 5, 9), ("g", 1, 5, 8), ("g", 1, None, 9), ("h", 1, 3, None)],
                                   "filename string, loop_counter int, new_pairs long, pairs long")
    assert sorted(map(tuple, graphs.trace_check_of(measured, logged).collect())) == [
        ("g", 1, 5, 9, 3, 2, 2, 1), ("g", 2, 0, 4, 0, 0, 0, 0), ("h", 1, None, None, 1, 0, 0, 1)]
