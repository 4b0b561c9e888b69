"""Weekly groups, node numbers, bridges and charged times against plain-Python answers on small made-up data."""

import collections
import datetime as dt
import os
import random

import pandas as pd
import pytest

from brute import union_find_labels
from linkgraph.plans import event_logs, feeds, graphs, jobs


def test_groups_from_week_to_week(spark, tmp_dir):
    rnd = random.Random(4)
    start = dt.datetime(2021, 3, 3, 5)
    rows = []
    for k in range(160):
        day = rnd.choice([d for d in range(40) if not 12 <= d < 19])  # the third week has no edges
        time = start + dt.timedelta(days=day, hours=rnd.randrange(24))
        rows.append((k, 301, rnd.randrange(40), None if k % 20 == 0 else rnd.randrange(40), time, time))
    rows += rows[:9]
    table = pd.DataFrame(rows, columns=["feed_id", "graph_id", "src", "dst", "event_time", "ingest_time"])
    table = table.astype({"dst": "Int64", "event_time": "datetime64[us]", "ingest_time": "datetime64[us]"})
    table.to_parquet(os.path.join(tmp_dir, "edge_feed.parquet"))
    monday = {k: t.date() - dt.timedelta(days=t.weekday()) for k, _, _, _, t, _ in rows}
    weeks = collections.defaultdict(dict)
    for (week, node), group in union_find_labels({(monday[k], a, b) for k, _, a, b, _, _ in rows if b is not None}).items():
        weeks[week][node] = group
    want, week = collections.Counter(), min(weeks)
    while (week := week + dt.timedelta(days=7)) <= max(weeks):
        before, after = weeks.get(week - dt.timedelta(days=7), {}), weeks.get(week, {})
        want.update((week, before.get(n), after.get(n)) for n in before.keys() | after.keys())
    got = {tuple(r)[:3]: r.nodes for r in feeds.feed_group_changes(spark, tmp_dir).collect()}
    assert got == want and any(after is None for _, _, after in want)


def test_numbered_nodes_keep_their_order(spark, tmp_dir, monkeypatch):
    rnd = random.Random(5)
    ids = [rnd.randrange(-2**63, 2**63) for _ in range(60)]
    edges = [(g, rnd.choice(ids), rnd.choice([*ids, None])) for g in (1, 2) for _ in range(200)]
    # Numbers this large would be rounded if they were ever floats.
    columns = {name: pd.array(values, "Int64") for name, values in zip(("graph_id", "src", "dst"), zip(*edges))}
    pd.DataFrame(columns).to_parquet(os.path.join(tmp_dir, "edge_pairs.parquet"))
    whole = [e for e in edges if e[2] is not None]
    number = {(g, n): k for g in (1, 2) for k, n in enumerate(sorted({n for h, *ends in whole if h == g for n in ends}), 1)}
    want = sorted((g, number[g, a], number[g, b]) for g, a, b in whole)
    assert sorted(map(tuple, graphs.renumbered_edges(spark, tmp_dir).collect())) == want
    back = jobs.write_renumbered_edges(spark, tmp_dir, os.path.join(tmp_dir, "out"))
    assert {(r.graph_id, r.node): r.number for r in back.collect()} == number
    monkeypatch.setattr(graphs, "MAX_NODES", 20)
    with pytest.raises(Exception, match="too many nodes"):
        graphs.renumbered_edges(spark, tmp_dir).collect()


def test_times_are_shared_among_files(spark):
    rnd = random.Random(6)
    tasks = []
    for log in "ab":
        for _ in range(40):
            start = rnd.randrange(300)
            tasks.append((log, rnd.choice([["x"], ["x"], ["y"], ["x", "y"], ["z"]]), start, start + rnd.randrange(-1, 25)))
    wall, alone = collections.Counter(), collections.Counter()
    for log in "ab":
        for time in range(330):
            running = [files for name, files, a, b in tasks if name == log and a <= time < b]
            for files in running:
                for name in files:
                    wall[log, name] += 1 / len(running) / len(files) / 1000
            if running and all(len(files) == 1 and files == running[0] for files in running):
                alone[log, running[0][0]] += 1 / 1000
    table = spark.createDataFrame(tasks, "log string, files array<string>, start_ms long, end_ms long")
    got = {(r.log, r.file): (r.wall_s, r.alone_s) for r in event_logs.charge_time(table, "log", block_ms=16).collect()}
    assert got == {key: (pytest.approx(wall[key]), pytest.approx(alone[key])) for key in wall}
    assert event_logs.charge_time(table.limit(0), "log").count() == 0
