"""Rounds over blocks of pairs, with blocks and limits so small that all graphs have many."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from brute import ccf_trace as brute_trace

from linkgraph.operators import components, pair_blocks
from linkgraph.operators.components import ccf_trace
from linkgraph.operators.rounds import RoundStore


def label_changes(edges) -> list[tuple]:
    """Changed labels per graph and round, by the plain rule on sets of pairs."""
    out = []
    for graph in sorted({g for g, _, _ in edges}):
        bag = [(a, b) for g, a, b in edges if g == graph]
        before = {n: n for pair in bag for n in pair}
        counter, number = 1, 0
        while counter:
            number, counter, near, pairs = number + 1, 0, defaultdict(list), set()
            for a, b in bag:
                near[a].append(b)
                near[b].append(a)
            for node, all_near in near.items():
                low = min(all_near)
                if low < node:
                    rest = sorted(all_near)[1:]
                    counter += len(rest)
                    pairs |= {(node, low)} | {(n, low) for n in rest}
            after = {n: min([b for a, b in pairs if a == n], default=n) for n in before}
            out.append((graph, number, sum(after[n] != before[n] for n in before)))
            before, bag = after, list(pairs)
    return out


def test_many_blocks_and_wide_nodes_follow_the_round_rule(spark, monkeypatch):
    monkeypatch.setattr(pair_blocks, "BLOCK_PAIRS", 12)
    monkeypatch.setattr(pair_blocks, "WIDE", 4)
    rng = random.Random(5)
    edges = [(1, rng.randint(-9, 50), rng.randint(-9, 50)) for _ in range(90)] * 2
    edges += [(2, 900, n) for n in range(60)] + [(2, n, n + 1) for n in range(60, 90)] + [(2, 61, 900)]
    edges += [(3, 2 ** 62 - n, -(2 ** 62) + n * n) for n in range(30)] + [(4, 7, 7), (4, 7, 7)]
    df = spark.createDataFrame(edges, "graph_id long, src long, dst long").repartition(5)
    got = ccf_trace(spark, df, changes=True).collect()
    assert sorted((r.graph_id, r["round"], r.new_pairs, r.pairs) for r in got) == sorted(brute_trace(edges))
    assert sorted((r.graph_id, r["round"], r.changed) for r in got) == label_changes(edges)


def test_rounds_read_the_edges_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    edges = spark.range(1, 400).selectExpr("1L AS graph_id", "id AS src", "id * 7 % 400 AS dst")
    ccf_trace(spark, edges.mapInArrow(counted, edges.schema)).collect()
    assert rows.value == 399


@pytest.mark.parametrize("profile", [False, True])
def test_finished_rounds_leave_only_totals(spark, profile):
    def size():
        root = urlparse(spark.sparkContext.getCheckpointDir()).path
        return sum(file.stat().st_size for file in Path(root).rglob("*.parquet"))

    edges = spark.range(1, 50_000).selectExpr("1L AS graph_id", "id AS src", "(id * 7919) % 50021 AS dst")
    before = size()
    trace = ccf_trace(spark, edges, profile=profile)
    assert size() - before < 100_000
    assert trace.where("new_pairs = 0").count() == 1


def test_profiled_steps_keep_only_the_table_that_the_next_one_reads(spark, monkeypatch):
    kept, save = {}, RoundStore.save

    def noted(store, df, key):
        kept[key] = {name for name in store.written if not name.endswith(("totals", "dedup_reduce"))}
        return save(store, df, key)

    monkeypatch.setattr(RoundStore, "save", noted)
    edges = spark.createDataFrame([(1, n, n + 1) for n in range(20)], "graph_id long, src long, dst long")
    ccf_trace(spark, edges, profile=True)
    for number in (1, 2, 3):
        key = f"round-{number:05d}"
        assert kept[f"{key}-dedup_map"] == {f"{key}-reduce"} and kept[f"{key}-dedup_group"] == {f"{key}-dedup_map"}


def test_profiled_steps_take_a_share_of_the_blocks_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(pair_blocks, "BLOCK_PAIRS", 12)
    monkeypatch.setattr(components, "SHARE_PAIRS", 40)
    rng = random.Random(6)
    edges = [(g, rng.randint(0, 60), rng.randint(0, 60)) for g in (1, 2) for _ in range(70)] + [(3, 7, 7)]
    left, save = {}, RoundStore.save

    def noted(store, df, key):
        left[key] = {path.name for name, folder in store.written.items() if name.startswith("pairs/")
                     for path in Path(urlparse(folder).path).glob("share=*")}
        return save(store, df, key)

    monkeypatch.setattr(RoundStore, "save", noted)
    df = spark.createDataFrame(edges, "graph_id long, src long, dst long").repartition(3)
    got = ccf_trace(spark, df, profile=True).collect()
    assert sorted((r.graph_id, r["round"], r.new_pairs, r.pairs) for r in got) == sorted(brute_trace(edges))
    assert [left[f"round-00001-reduce/{run}"] for run in range(4)] == [{f"share={n}" for n in range(run, 4)} for run in range(4)]
    assert not left["round-00001-dedup_map/0"]


def test_stopped_profile_of_several_shares_resumes(spark, monkeypatch, tmp_dir):
    monkeypatch.setattr(components, "SHARE_PAIRS", 4)
    edges = [(1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 5, 6)]
    df = spark.createDataFrame(edges, "graph_id long, src long, dst long")
    with pytest.raises(components.NoFixpointError):
        ccf_trace(spark, df, profile=True, state_dir=tmp_dir + "/state", max_rounds=1)
    got = ccf_trace(spark, df, profile=True, state_dir=tmp_dir + "/state").collect()
    assert sorted((r.graph_id, r["round"], r.new_pairs, r.pairs) for r in got) == sorted(brute_trace(edges))


@pytest.mark.parametrize("top,width", [(0, 1), (255, 1), (2 ** 16, 3), (2 ** 24 - 1, 3), (2 ** 32, 5), (2 ** 47, 6), (2 ** 55, 7)])
def test_numbers_take_no_more_bytes_than_the_largest_needs(top, width):
    values = np.array([-5, top - 5, top // 3 - 5] * 4)
    packed = pair_blocks._bytes(values)
    assert len(packed) == 16 + width * len(values) and (pair_blocks._numbers(packed) == values).all()
