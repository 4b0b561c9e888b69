"""Queries that bring job events and run logs together, on small made-up logs."""

import json
import os

import pandas as pd
import pytest

from linkgraph.plans import event_logs, run_logs

FIRST = pd.Timestamp("2022-03-01 10:00:00")


def millis(seconds: float) -> int:
    return int((FIRST.value // 10**6) + seconds * 1000)


def write(folder: str, name: str, rows: list, columns: list) -> None:
    pd.DataFrame(rows, columns=columns).to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


@pytest.fixture()
def made_up(tmp_dir):
    """One made-up application with a job per time, each reading a file, and a made-up run log."""
    starts = [0, 60, 5400, 7260, 7261]
    files = ["a", "b", "b", "b", "b"]
    events = [("ApplicationStart", {"App ID": "app-x", "Timestamp": millis(0)})]
    for job, (second, name) in enumerate(zip(starts, files)):
        info = {"Stage ID": job, "Stage Attempt ID": 0, "Stage Name": "s", "Number of Tasks": 1, "Parent IDs": [],
                "RDD Info": [{"RDD ID": job, "Name": f"dbfs:/in/{name}.txt"}],
                "Submission Time": millis(second), "Completion Time": millis(second + 1)}
        events += [("JobStart", {"Job ID": job, "Submission Time": millis(second), "Stage IDs": [job], "Stage Infos": [info]}),
                   ("TaskEnd", {"Stage ID": job, "Stage Attempt ID": 0, "Task Info": {
                       "Task ID": 10 + job, "Launch Time": millis(second), "Finish Time": millis(second + 0.5),
                       "Failed": False, "Killed": False, "Accumulables": [{"ID": k, "Update": "1"} for k in range(job)]}}),
                   ("StageCompleted", {"Stage Info": info}),
                   ("JobEnd", {"Job ID": job, "Completion Time": millis(second + 1), "Job Result": {"Result": "JobSucceeded"}})]
    write(tmp_dir, "listener_events", [("log", n, json.dumps({"Event": "SparkListener" + kind, **fields}))
                                       for n, (kind, fields) in enumerate(events, 1)], ["log_path", "line_no", "value"])

    def line(variant, command, seconds):
        time = (FIRST + pd.Timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")
        return f"g.txt,{variant},{int(command != 'start')},{command},{time},0"

    lines = ["filename,algo_type,loop_counter,command,end_of_command,accum",
             line("min", "start", 30), line("min", "ded_reduce", 60), line("zip", "start", 50), line("zip", "ded_reduce", 7260)]
    write(tmp_dir, "run_log_lines", [("runs.csv", n, v) for n, v in enumerate(lines, 1)], ["log_file", "line_no", "value"])
    return tmp_dir


def test_jobs_meet_every_run_whose_span_holds_them(spark, made_up):
    got = run_logs.runs_for_jobs(spark, made_up).select("job_id", "run_no", "algo_type").collect()
    assert sorted(map(tuple, got)) == [(1, 1, "min"), (1, 2, "zip"), (2, 2, "zip"), (3, 2, "zip")]


def test_tables_of_every_input(spark, made_up, tmp_dir):
    rows = event_logs.input_tables(spark, made_up).select("filename", "task_id", "job_id", "stage_id", "duration_s", "accumulables")
    want = [("a.txt" if job == 0 else "b.txt", 10 + job, job, job, 0.5, job) for job in range(5)]
    assert sorted(map(tuple, rows.collect())) == want
    only = event_logs.input_tables(spark, made_up, "a.txt").collect()
    assert [(r.task_id, r.accumulables) for r in only] == [(10, 0)]
    out = os.path.join(tmp_dir, "tables")
    event_logs.write_input_tables(spark, made_up, out)
    counts = {name: len(want) for name in ("jobs", "stages", "tasks", "rdds")} | {"accumulables": sum(range(5))}
    for name, count in counts.items():
        # The first job's task has no accumulables.
        folders = {d for d in os.listdir(os.path.join(out, name)) if d.startswith("filename=")}
        assert folders == {"filename=b.txt"} | ({"filename=a.txt"} if name != "accumulables" else set())
        assert event_logs.read_event_table(spark, out, name).count() == count


def test_written_tables_keep_odd_input_names(spark, tmp_dir):
    # Made-up names: one like a number, an empty one (its path ends in a slash), and one with a blank.
    names = ["007", "", "my file"]
    spark.createDataFrame([(k, n) for k, n in enumerate(names)], "job_id long, filename string").write.partitionBy(
        "filename").parquet(os.path.join(tmp_dir, "jobs"))
    assert {r.job_id: r.filename for r in event_logs.read_event_table(spark, tmp_dir, "jobs").collect()} == dict(enumerate(names))
    for job, name in enumerate(names):
        assert [r.job_id for r in event_logs.read_event_table(spark, tmp_dir, "jobs", name).collect()] == [job]


def test_variants_by_blocks_of_jobs(spark, made_up):
    totals = event_logs.variant_job_totals(spark, made_up, block=2).select("variant", "jobs", "job_s")
    assert sorted(map(tuple, totals.collect())) == [("min", 2, 2.0), ("sorted", 2, 2.0), ("zip", 1, 1.0)]
    tasks = event_logs.variant_tasks(spark, made_up, offset=1, block=2).select("variant", "stages", "tasks", "task_s")
    assert sorted(map(tuple, tasks.collect())) == [("min", 2, 2, 1.0), ("sorted", 2, 2, 1.0)]
