"""Registered graph and feed queries against plain-Python answers on the small tables."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from brute import ccf_trace, union_find_labels
from linkgraph.plans import feeds, graphs


@pytest.fixture(scope="module")
def stored(small):
    df = pd.read_parquet(os.path.join(small, "edge_pairs.parquet")).dropna(subset=["src", "dst"])
    return [(int(g), int(s), int(d)) for g, s, d in df[["graph_id", "src", "dst"]].itertuples(index=False)]


def test_graph_components(spark, small, stored):
    labels = union_find_labels(stored)
    want = sorted((g, n, c) for (g, n), c in labels.items() if n != c)
    assert sorted(map(tuple, graphs.graph_components(spark, small).collect())) == want
    with_roots = sorted((g, n, c) for (g, n), c in labels.items())
    assert sorted(map(tuple, graphs.component_labels_with_roots(spark, small).collect())) == with_roots


def test_component_sizes_histogram_and_top(spark, small, stored):
    labels = union_find_labels(stored)
    nodes = Counter((g, c) for (g, _), c in labels.items())
    edges = Counter((g, labels[(g, s)]) for g, s, _ in stored)
    want = sorted((g, c, n, edges[(g, c)]) for (g, c), n in nodes.items())
    sizes = sorted(map(tuple, graphs.component_sizes(spark, small).collect()))
    assert sizes == want
    hist = Counter((g, n) for (g, _), n in nodes.items())
    assert sorted(map(tuple, graphs.component_size_histogram(spark, small).collect())) == \
        sorted((g, n, k) for (g, n), k in hist.items())
    per_graph = defaultdict(list)
    for g, c, n, e in want:
        per_graph[g].append((-n, c, e))
    top = sorted((g, i + 1, c, -negn, e) for g, rows in per_graph.items()
                 for i, (negn, c, e) in enumerate(sorted(rows)[:10]))
    assert sorted(map(tuple, graphs.largest_components(spark, small).collect())) == top


def test_bipartite_sides(spark, small, stored):
    catalog = pd.read_parquet(os.path.join(small, "graph_catalog.parquet"))
    bip = set(int(g) for g in catalog[catalog["kind"] == "bipartite"]["graph_id"])
    edges = [e for e in stored if e[0] in bip]
    labels = union_find_labels(edges)
    sides = defaultdict(lambda: [0, 0])
    for (g, n), c in labels.items():
        sides[(g, c)][n % 2] += 1
    counts = Counter((g, labels[(g, s)]) for g, s, _ in edges)
    want = sorted((g, c, ev, od, counts[(g, c)]) for (g, c), (ev, od) in sides.items())
    assert sorted(map(tuple, graphs.bipartite_component_sides(spark, small).collect())) == want


def test_convergence_trace_and_profile(spark, small, stored):
    want = ccf_trace(stored)
    assert sorted(map(tuple, graphs.convergence_trace(spark, small).collect())) == want
    profile = graphs.step_profile(spark, small).collect()
    rounds = {(g, r): (n, p) for g, r, n, p in want}
    for row in profile:
        if row.command in ("it_reduce", "ded_reduce"):
            assert row.accum == rounds[(row.graph_id, row.loop_counter)][0]
        if row.command in ("ded_groupby", "ded_reduce"):
            assert row.length == rounds[(row.graph_id, row.loop_counter)][1]
    for g in {r.graph_id for r in profile}:
        times = [r.end_of_command for r in sorted((r for r in profile if r.graph_id == g),
                                                  key=lambda r: (r.loop_counter, "start it_map it_groupby it_reduce ded_map ded_groupby ded_reduce".split().index(r.command)))]
        assert times == sorted(times)


def test_feed_daily_growth(spark, small):
    feed = pd.read_parquet(os.path.join(small, "edge_feed.parquet")).drop_duplicates("feed_id")
    feed = feed.dropna(subset=["dst"])
    feed["day"] = pd.to_datetime(feed["event_time"]).dt.date
    got = {r.day: (r.nodes, r.components, r.largest) for r in feeds.feed_daily_growth(spark, small).collect()}
    days = pd.date_range(feed["day"].min(), feed["day"].max()).date
    assert sorted(got) == sorted(days)
    for d in days:
        part = feed[feed["day"] <= d]
        labels = union_find_labels([(0, int(s), int(t)) for s, t in zip(part["src"], part["dst"])])
        sizes = Counter(labels.values())
        assert got[d] == (len(labels), len(sizes), max(sizes.values()) if sizes else 0)


def test_label_changes_per_round(spark, tmp_dir):
    rows = [(1, a, b) for a, b in [(1, 2), (2, 3), (2, 4), (4, 5), (6, 7), (7, 8)]] + [(2, 5, 5), (3, None, 1)]
    spark.createDataFrame(rows, "graph_id long, src long, dst long").write.parquet(os.path.join(tmp_dir, "edge_pairs.parquet"))
    got = sorted(map(tuple, graphs.component_label_changes(spark, tmp_dir).collect()))
    assert got == [(1, 1, 6), (1, 2, 1), (1, 3, 0), (1, 4, 0), (2, 1, 0)]


def test_dedup_comparison_runs_a_method_once_per_repeat(spark, small, monkeypatch):
    moved = spark.sparkContext.accumulator(0)

    def counted(bag):
        def pass_on(batches):
            for batch in batches:
                moved.add(batch.num_rows)
                yield batch
        return bag.mapInArrow(pass_on, bag.schema)

    monkeypatch.setattr(graphs, "DEDUP_METHODS", {"counted": counted})
    row = graphs.dedup_method_comparison(spark, small, repeats=1).first()
    assert moved.value == row.input_pairs == row.output_pairs
