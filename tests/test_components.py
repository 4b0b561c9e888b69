"""Connected components and the round trace against hand cases and brute force."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brute import ccf_trace as brute_trace
from brute import union_find_labels
from linkgraph.operators.components import NoFixpointError, ccf_trace, connected_components

SCHEMA = "graph_id long, src long, dst long"

# Hand cases: edges and the expected (new_pairs, pairs) per round.
CASES = {
    1: ([(1, 2), (2, 3), (2, 4), (4, 5), (6, 7), (7, 8)], [(4, 10), (9, 8), (4, 6), (0, 6)]),
    2: ([(1, 2), (2, 1)], [(1, 2), (0, 1)]),
    3: ([(5, 5)], [(0, 0)]),
    4: ([(1, 2), (2, 2)], [(2, 1), (0, 1)]),
    5: ([(1, 2), (2, 3), (3, 1)], [(2, 2), (0, 2)]),
    6: ([(-3, 0), (0, 7)], [(1, 3), (2, 2), (0, 2)]),
    7: ([(9, 1), (9, 2), (9, 3)], [(2, 3), (0, 3)]),
}
LABELS = {1: {2: 1, 3: 1, 4: 1, 5: 1, 7: 6, 8: 6}, 2: {2: 1}, 3: {}, 4: {2: 1}, 5: {2: 1, 3: 1},
          6: {0: -3, 7: -3}, 7: {2: 1, 3: 1, 9: 1}}


def hand_edges(spark, extra=()):
    rows = [(g, a, b) for g, (edges, _) in CASES.items() for a, b in edges] + list(extra)
    return spark.createDataFrame(rows, SCHEMA)


def test_hand_traces(spark):
    got = ccf_trace(spark, hand_edges(spark)).collect()
    by_graph = {}
    for r in sorted(got, key=lambda r: (r.graph_id, r["round"])):
        by_graph.setdefault(r.graph_id, []).append((r.new_pairs, r.pairs))
    assert by_graph == {g: trace for g, (_, trace) in CASES.items()}


def test_hand_labels(spark):
    got = connected_components(spark, hand_edges(spark)).collect()
    by_graph = {g: {} for g in CASES}
    for r in got:
        by_graph[r.graph_id][r.node] = r.component
    assert by_graph == LABELS


def test_labels_with_roots_cover_every_node(spark):
    got = connected_components(spark, hand_edges(spark), include_roots=True).collect()
    nodes = {(g, n) for g, (edges, _) in CASES.items() for e in edges for n in e}
    assert {(r.graph_id, r.node) for r in got} == nodes
    assert len(got) == len(nodes)


def test_ascending_chain_trace_and_labels(spark):
    edges = [(8, i, i + 1) for i in range(1, 256)]
    df = spark.createDataFrame(edges, SCHEMA)
    trace = ccf_trace(spark, df).collect()
    assert len(trace) == 10
    assert max(r.pairs for r in trace) == 20672
    labels = connected_components(spark, df).collect()
    assert {r.component for r in labels} == {1} and len(labels) == 255


def test_round_limit_raises(spark):
    df = spark.createDataFrame([(1, i, i + 1) for i in range(1, 64)], SCHEMA)
    with pytest.raises(NoFixpointError):
        connected_components(spark, df, max_rounds=1)
    with pytest.raises(NoFixpointError):
        ccf_trace(spark, df, max_rounds=2)


def test_resume_from_state_folder(spark, tmp_dir):
    df = spark.createDataFrame([(1, i, i + 1) for i in range(1, 64)], SCHEMA)
    with pytest.raises(NoFixpointError):
        connected_components(spark, df, max_rounds=1, state_dir=tmp_dir)
    resumed = connected_components(spark, df, state_dir=tmp_dir).collect()
    assert {r.component for r in resumed} == {1} and len(resumed) == 63


edge_lists = st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 25), st.integers(-5, 25)),
                      min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(edge_lists)
def test_labels_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, SCHEMA).repartition(3)
    got = {(r.graph_id, r.node): r.component
           for r in connected_components(spark, df, include_roots=True).collect()}
    assert got == union_find_labels(edges)


@settings(max_examples=4, deadline=None)
@given(edge_lists)
def test_trace_matches_round_rule(spark, edges):
    df = spark.createDataFrame(edges, SCHEMA)
    got = sorted(tuple(r) for r in ccf_trace(spark, df).collect())
    assert got == brute_trace(edges)


def test_labels_do_not_depend_on_order_or_direction(spark):
    edges = [(1, a, b) for a, b in [(1, 2), (2, 3), (10, 11), (3, 4), (11, 12), (4, 1)]]
    flipped = [(g, b, a) for g, a, b in reversed(edges)] * 2
    a = connected_components(spark, spark.createDataFrame(edges, SCHEMA)).collect()
    b = connected_components(spark, spark.createDataFrame(flipped, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_loops_restore_session_settings(spark):
    before = (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.createDataFrame([(1, 1, 2), (1, 2, 3)], SCHEMA)
    connected_components(spark, df).collect()
    ccf_trace(spark, df).collect()
    after = (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    assert before == after


def test_many_hubs_keep_their_labels(spark):
    edges = [(1, hub * 1000, hub * 1000 + k) for hub in range(1, 60) for k in range(1, 40)]
    got = connected_components(spark, spark.createDataFrame(edges, SCHEMA)).collect()
    assert {(r.node, r.component) for r in got} == {(b, a) for _, a, b in edges}


def test_state_folder_refuses_other_edges(spark, tmp_dir):
    connected_components(spark, spark.createDataFrame([(1, 1, 2)], SCHEMA), state_dir=tmp_dir)
    with pytest.raises(ValueError, match="other data"):
        connected_components(spark, spark.createDataFrame([(1, 3, 2)], SCHEMA), state_dir=tmp_dir)
