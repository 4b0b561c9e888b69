"""Comparisons of logged runs, on a small made-up log whose answers are worked out by hand."""

import datetime as dt
import os

import pandas as pd
import pytest

from linkgraph.plans import run_logs

# Seconds of each step; a run begins with a start row.
VARIANT_RUNS = [
    ("data/graph_10M.txt", "sorted", [(1, "it_map", 1), (1, "ded_reduce", 3), (2, "ded_reduce", 2)]),
    ("dbfs:/x/graph_10M.txt", "min", [(1, "it_map", 2), (1, "ded_reduce", 9), (2, "ded_reduce", 1)]),
    ("graph_20M.txt", "sorted", [(1, "it_map", 2), (1, "ded_reduce", 8)]),
]
DENSITY_RUNS = [("graph_5M_2.txt", 2, [(1, "it_map", 4)]), ("graph_5M_4.txt", 4, [(1, "it_map", 1)]),
                ("graph_5M_8.txt", 8, [(1, "it_map", 0)])]


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    lines = []
    for name, field, runs in (("a.csv", "algo_type", VARIANT_RUNS), ("b.csv", "edge_per_node", DENSITY_RUNS)):
        values = [f"filename,{field},loop_counter,command,end_of_command,accum"]
        for path, value, steps in runs:
            time = dt.datetime(2022, 5, 1)
            for number, command, seconds in [(0, "start", 0), *steps]:
                time += dt.timedelta(seconds=seconds)
                values.append(f"{path},{value},{number},{command},{time:%Y-%m-%d %H:%M:%S.%f},0")
        lines += [(name, n, v) for n, v in enumerate(values, 1)]
    folder = str(tmp_path_factory.mktemp("logs"))
    pd.DataFrame(lines, columns=["log_file", "line_no", "value"]).to_parquet(os.path.join(folder, "run_log_lines.parquet"))
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_selected_runs(spark, logs):
    got = run_logs.select_runs(spark, logs, filename="graph_10M.txt", algo_type="min").orderBy("seq").collect()
    assert [(r.run_no, r.seq, r.loop_counter, r.command) for r in got] == [
        (2, 0, 0, "start"), (2, 1, 1, "it_map"), (2, 2, 1, "ded_reduce"), (2, 3, 2, "ded_reduce")]
    assert run_logs.select_runs(spark, logs, edge_per_node=4).count() == 2
    assert run_logs.select_runs(spark, logs, nb_cores=4).count() == 0
    assert run_logs.select_runs(spark, logs).count() == 17


def test_duration_matrix(spark, logs):
    assert rows(run_logs.duration_matrix(spark, logs)) == [
        ("graph_10M.txt", 1, 4.0, 11.0, None), ("graph_10M.txt", 2, 2.0, 1.0, None), ("graph_20M.txt", 1, 10.0, None, None)]


def test_ratios_between_densities(spark, logs):
    assert rows(run_logs.pairwise_ratios(spark, logs)) == rows_of([
        ("it_map", 2, 4, 4.0), ("it_map", 2, 8, None), ("it_map", 4, 2, 0.25), ("it_map", 4, 8, None),
        ("it_map", 8, 2, 0.0), ("it_map", 8, 4, 0.0)])


def rows_of(values):
    return sorted(values, key=str)


def test_ratios_to_the_baseline(spark, logs):
    got = rows(run_logs.relative_to_baseline(spark, logs).where("algo_type = 'min'"))
    assert got == rows_of([("graph_10M.txt", "min", 1, "it_map", 2.0, 2.0), ("graph_10M.txt", "min", 1, "ded_reduce", 9.0, 3.0),
                           ("graph_10M.txt", "min", 2, "ded_reduce", 1.0, 0.5)])
    other = run_logs.relative_to_baseline(spark, logs, baseline="min").where("filename = 'graph_20M.txt'")
    assert {r.ratio for r in other.collect()} == {None}
    # A sum of ratios, not a ratio of sums.
    assert rows(run_logs.relative_by_iteration(spark, logs)) == rows_of([
        ("graph_10M.txt", "min", 1, 2, 5.0), ("graph_10M.txt", "min", 2, 1, 0.5), ("graph_10M.txt", "sorted", 1, 2, 2.0),
        ("graph_10M.txt", "sorted", 2, 1, 1.0), ("graph_20M.txt", "sorted", 1, 2, 2.0)])


def test_lines_through_run_times(spark, logs):
    got = run_logs.linear_fit(spark, logs).orderBy("x").collect()
    assert [(r.algo_type, r.x) for r in got] == [("sorted", x) for x in range(10, 21)]
    assert all((r.slope, r.intercept) == pytest.approx((0.4, 2)) and r.fitted == pytest.approx(2 + 0.4 * r.x) for r in got)
    report = {(r.algo_type, r.size_mb): r for r in run_logs.scaling_report(spark, logs).collect()}
    assert {k: (r.runs, r.total_s) for k, r in report.items()} == {("sorted", 10): (1, 6), ("sorted", 20): (1, 10), ("min", 10): (1, 12)}
    assert report["sorted", 10].fit_s == pytest.approx(6) and report["sorted", 20].fit_s == pytest.approx(10)
    assert report["min", 10].fit_s is None
    assert (report["min", 10].nodes, report["min", 10].edges) == (166950, 834754)
