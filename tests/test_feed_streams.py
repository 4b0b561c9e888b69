"""Streaming feed jobs: several micro-batches, restarts and late files give the batch answer."""

import os

import pandas as pd
import pytest

from brute import union_find_labels
from linkgraph.plans import feeds


def write_parts(frame: pd.DataFrame, folder: str, start: int, parts: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(range(parts)):
        part = frame.iloc[chunk::parts]
        part.to_parquet(os.path.join(folder, f"part-{start + i:03d}.parquet"), index=False)


@pytest.fixture()
def feed_folder(small, tmp_dir):
    frame = pd.read_parquet(os.path.join(small, "edge_feed.parquet"))
    for c in ("event_time", "ingest_time"):
        frame[c] = frame[c].astype("datetime64[us]")
    folder = os.path.join(tmp_dir, "feed")
    write_parts(frame.iloc[: len(frame) * 2 // 3], folder, 0, 3)
    return frame, folder


def expected_edges(frame):
    good = frame.dropna(subset=["dst"]).drop_duplicates("feed_id")
    return sorted((int(r.feed_id), int(r.src), int(r.dst)) for r in good.itertuples())


def test_dedup_restart_and_late_file(spark, feed_folder, tmp_dir):
    frame, folder = feed_folder
    out = os.path.join(tmp_dir, "dedup")
    first = frame.iloc[: len(frame) * 2 // 3]
    got = feeds.feed.dedup_edges(spark, folder, out, files_per_batch=1)
    assert sorted(tuple(r) for r in got.select("feed_id", "src", "dst").collect()) == expected_edges(first)
    again = feeds.feed.dedup_edges(spark, folder, out, files_per_batch=1)
    assert again.count() == got.count()
    # A late file repeats earlier deliveries and adds new ones.
    write_parts(frame, folder, 10, 1)
    final = feeds.feed.dedup_edges(spark, folder, out, files_per_batch=1)
    rows = [tuple(r) for r in final.select("feed_id", "src", "dst").collect()]
    assert len(rows) == len(set(r[0] for r in rows))
    assert sorted(rows) == expected_edges(frame)


def test_components_stream_equals_batch(spark, feed_folder, tmp_dir):
    frame, folder = feed_folder
    write_parts(frame, folder, 10, 1)
    out = os.path.join(tmp_dir, "components")
    feeds.feed.run_components(spark, folder, out, snapshot_every=3, files_per_batch=1)
    assert os.path.isdir(os.path.join(out, "snapshots"))
    got = {r.node: r.component for r in feeds.feed.current_labels(spark, out).collect()}
    labels = union_find_labels([(0, s, d) for _, s, d in expected_edges(frame)])
    assert got == {n: c for (_, n), c in labels.items()}


def test_hub_degrees_equal_batch(spark, feed_folder, tmp_dir):
    frame, folder = feed_folder
    out = os.path.join(tmp_dir, "degrees")
    feeds.feed.run_degrees(spark, folder, out, files_per_batch=1)
    got = {r.node: r.degree for r in feeds.feed.current_degrees(spark, out).collect()}
    first = frame.iloc[: len(frame) * 2 // 3]
    want = {}
    for _, s, d in expected_edges(first):
        want[s] = want.get(s, 0) + 1
        want[d] = want.get(d, 0) + 1
    assert got == want


def test_hourly_equals_batch(spark, feed_folder, tmp_dir):
    frame, folder = feed_folder
    out = os.path.join(tmp_dir, "hourly")
    feeds.feed.run_hourly(spark, folder, out, files_per_batch=1)
    got = sorted(tuple(r) for r in feeds.feed.current_hourly(spark, out)
                 .selectExpr("cast(window_start as string)", "edges", "bad", "hub_edges", "nodes").collect())
    first = frame.iloc[: len(frame) * 2 // 3].drop_duplicates("feed_id").copy()
    first["h"] = first["event_time"].dt.floor("h")
    want = []
    for h, g in first.groupby("h"):
        ids = set(g["src"].dropna().astype(int)) | set(g["dst"].dropna().astype(int))
        want.append((str(h), len(g), int(g["dst"].isna().sum()), int((g["src"] == 2).sum()), len(ids)))
    assert got == sorted(want)


def test_batch_that_joins_large_components_writes_few_rows(spark, tmp_dir):
    folder, out = os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "components")
    time = pd.Timestamp("2020-01-01")

    def deliver(number, edges):
        frame = pd.DataFrame([(number * 1000 + i, 1, s, d, time, time) for i, (s, d) in enumerate(edges)],
                             columns=["feed_id", "graph_id", "src", "dst", "event_time", "ingest_time"])
        for c in ("event_time", "ingest_time"):
            frame[c] = frame[c].astype("datetime64[us]")
        write_parts(frame, folder, number, 1)
        feeds.feed.run_components(spark, folder, out)

    deliver(0, [(100, n) for n in range(101, 400)] + [(500, n) for n in range(501, 900)])
    deliver(1, [(350, 850), (7, 7)])
    deliver(2, [(1, 860)])
    written = sum(spark.read.parquet(os.path.join(out, t)).where("batch > 0").count() for t in ("nodes", "moved"))
    assert written <= 6
    labels = {r.node: r.component for r in feeds.feed.current_labels(spark, out).collect()}
    assert labels == {1: 1, 7: 7} | {n: 1 for n in [*range(100, 400), *range(500, 900)]}


def test_merge_events_and_daily_growth_equal_adding_edges_one_by_one(spark, small, odd):
    for root in (small, odd):
        frame = pd.read_parquet(os.path.join(root, "edge_feed.parquet")).dropna(subset=["dst"])
        frame = frame.drop_duplicates("feed_id").sort_values(["event_time", "feed_id"])
        group, members, merges, growth = {}, {}, [], {}
        for e in frame.itertuples():
            s, d = int(e.src), int(e.dst)
            known = s in group and d in group
            for n in (s, d):
                if n not in group:
                    group[n], members[n] = n, [n]
            a, b = sorted((group[s], group[d]), key=lambda g: len(members[g]))
            if a != b:
                merges.append((e.feed_id, s, d, known))
                for n in members[a]:
                    group[n] = b
                members[b] += members.pop(a)
            growth[e.event_time.date()] = (len(group), len(members), max(map(len, members.values())))
        got = feeds.feed_merge_events(spark, root).select("feed_id", "src", "dst", "both_known")
        assert sorted(map(tuple, got.collect())) == sorted(merges)
        for day in pd.date_range(min(growth), max(growth)):
            growth.setdefault(day.date(), growth.get((day - pd.Timedelta(days=1)).date()))
        rows = feeds.feed_daily_growth(spark, root).collect()
        assert {r.day: (r.nodes, r.components, r.largest) for r in rows} == growth and len(rows) == len(growth)
