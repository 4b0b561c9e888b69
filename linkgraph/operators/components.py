"""Connected-component labels and the per-round convergence trace.

Two iterative jobs share the round tables of :mod:`linkgraph.operators.rounds`:

``connected_components``
    Labels every node with the smallest id of its component.  Each task first
    joins the nodes that its own links connect, as far as it can see.  Nodes
    that met in several tasks then tell which of those groups belong together,
    and only these few links go on to the next round.  All other nodes are set
    aside with the node that stands for them.  Later rounds begin with the
    large-star step of Kiveris et al. ("Connected Components in MapReduce and
    Beyond", SoCC 2014), which shortens long chains wherever their links lie.
    The result equals the fixpoint of the label-propagation rounds in
    :mod:`linkgraph.operators.graph`.

``ccf_trace``
    Runs the exact rounds of :func:`linkgraph.operators.graph.round_weights`
    and records, per graph and round, the counter and the distinct pair count,
    up to and including the first round whose counter is zero.

Both handle every graph of the input at once and drop what is finished from the
working set.  Every round is written (lineage
cut, restart point); only a handful of per-graph numbers reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.graph import G, symmetrize
from linkgraph.operators.pair_blocks import answer, ask, deal, emit, merge, pack, parts, totals
from linkgraph.operators.rounds import SHARE, RoundStore, Runs, share_of, whole
from linkgraph.operators.skew import join_groups

DEFAULT_MAX_ROUNDS = 100
# Links that a task joins at once.
CHUNK_LINKS = 1 << 19


class NoFixpointError(RuntimeError):
    """Raised when a graph has not converged within the round limit."""


def _join_linked(links: DataFrame) -> DataFrame:
    """``graph_id, node, root``: each node of ``graph_id, src, dst`` with the smallest one linked to it in its task.

    A task takes its links in chunks of bounded size, so a node has one row per
    chunk that names it, however many links it has.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_LINKS:
                yield solve(waiting)
                waiting, rows = [], 0
        if rows:
            yield solve(waiting)

    def solve(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        graph, src, dst = (np.concatenate([b.column(k).to_numpy() for b in batches]) for k in range(3))
        graphs, nodes = np.concatenate([graph, graph]), np.concatenate([src, dst])
        order = np.lexsort((nodes, graphs))
        graphs, nodes = graphs[order], nodes[order]
        new = np.concatenate([[True], (nodes[1:] != nodes[:-1]) | (graphs[1:] != graphs[:-1])])
        place = np.empty(len(nodes), np.int64)
        place[order] = np.cumsum(new) - 1
        graphs, nodes = graphs[new], nodes[new]
        a, b = place[:len(src)], place[len(src):]
        root = np.arange(len(nodes))
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while ((further := root[root]) != root).any():
                root = further
        return pa.RecordBatch.from_arrays([pa.array(graphs), pa.array(nodes), pa.array(nodes[root])],
                                          names=["graph_id", "node", "root"])

    return links.select(G, "src", "dst").mapInArrow(join, "graph_id long, node long, root long")


def _merge_roots(links: DataFrame) -> DataFrame:
    """``graph_id, node, low, own, others``: what each node says about the groups it was found in.

    ``low`` is the smallest root of the node's groups and ``others`` are the
    rest, which belong together with it.  ``own`` tells whether the node is a
    root itself; if not, ``low`` stands for it from here on.
    """
    found = _join_linked(links).groupBy(G, "node").agg(F.min("root").alias("low"), F.collect_set("root").alias("roots"))
    return found.select(G, "node", "low", F.array_contains("roots", F.col("node")).alias("own"),
                        F.array_except("roots", F.array("low")).alias("others"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest one of the node and its neighbours."""
    directed = symmetrize(links)
    nodes = directed.groupBy(G, "node").agg(F.min("neighbor").alias("low")).select(G, "node", F.least("low", "node").alias("low"))
    return join_groups(directed.where(F.col("neighbor") > F.col("node")), nodes, [G, "node"]).select(
        G, F.col("neighbor").alias("src"), F.col("low").alias("dst"))


def connected_components(spark: SparkSession, edges: DataFrame, *, include_roots: bool = False,
                         max_rounds: int = DEFAULT_MAX_ROUNDS, state_dir: str | None = None,
                         timings: list | None = None) -> DataFrame:
    """Label nodes with the smallest id of their component: ``graph_id, node, component``.

    ``edges`` holds ``graph_id, src, dst`` with no nulls.  Without roots, a
    component's smallest node has no row (rows = nodes - components); with
    ``include_roots`` it labels itself.  Raises :class:`NoFixpointError`
    rather than return partial labels.  A job given the ``state_dir`` of a
    stopped run over the same edges resumes after its last finished round.

    Each round is one write, and the links that it leaves are observed metrics
    of that write; the loop stops when there are none.  Labels then come back
    from the last round to the first.  When ``timings`` is a list, one
    ``(round, nodes, links, started, finished)`` tuple is appended per round,
    with driver clock readings around its write.
    """
    store = RoundStore(spark, state_dir, "components")
    store.claim(edges.select(G, "src", "dst"))
    metrics = {"nodes": F.count(F.lit(1)), "links": F.sum(F.size("others"))}
    links, rounds = edges, []
    for number in range(1, max_rounds + 1):
        key, started = f"round-{number:05d}", _now()
        done = store.load_observed(key, metrics)
        merged, seen = done if done is not None else store.save_observed(
            _merge_roots(links if number == 1 else _large_star(links)), key, metrics)
        rounds.append(merged)
        if timings is not None:
            timings.append((number, seen["nodes"], seen["links"] or 0, started, _now()))
        if not seen["links"]:
            break
        links = merged.select(G, F.explode("others").alias("src"), F.col("low").alias("dst"))
    else:
        raise NoFixpointError(f"no fixpoint within {max_rounds} rounds")
    labels = rounds.pop().select(G, "node", F.col("low").alias("component"))
    while rounds:
        stands = F.when(F.col("own"), F.col("node")).otherwise(F.col("low"))
        later = labels.select(G, F.col("node").alias("stands"), F.col("component").alias("later"))
        labels = join_groups(rounds.pop().select(G, "node", stands.alias("stands")), later, [G, "stands"], "left").select(
            G, "node", F.coalesce("later", "stands").alias("component"))
    return labels if include_roots else labels.where("node != component")


_CLOCK = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), time.monotonic()


def _now() -> _dt.datetime:
    """The time in UTC; it never goes back, even if the system's clock is set."""
    return _CLOCK[0] + _dt.timedelta(seconds=time.monotonic() - _CLOCK[1])


# Pairs that a profiled step works on at once, about, and the most runs that it is split into.
SHARE_PAIRS = 1 << 23
MOST_SHARES = 8


def _by_block(rows: DataFrame, block: str, shares: int) -> DataFrame:
    """``rows`` with the share of the block that they go to."""
    return rows.withColumn(SHARE, F.pmod(F.xxhash64(G, block), F.lit(shares)).cast("int"))


def _profile_round(store: RoundStore, key: str, blocks: Runs, going: DataFrame, shares: int) -> tuple[Runs, dict[str, _dt.datetime]]:
    """Run one round step by step, each written on its own.

    Returns the round's pairs and the time at which each step finished.  The
    steps are: map pairs to their ends; group these by node; emit pairs; deal
    them out for deduplication; group equal ones; and reduce them to the
    round's totals.  A step takes one share of the blocks after the other, and
    what no later step reads is removed at once, also the ``blocks`` of the
    round before.
    """
    clocks = {}

    def current(share: int) -> DataFrame:
        return share_of(blocks, share).join(F.broadcast(going), G)

    def timed(name: str, step: Callable[[int], DataFrame], *spent: Runs) -> Runs:
        out = store.save_runs(f"{key}-{name}", step, shares, *spent)
        clocks[f"{name}_end"] = _now()
        return out

    asked = timed("map", lambda n: _by_block(ask(current(n)), "part", shares))
    answered = timed("group", lambda n: _by_block(answer(share_of(asked, n)), "asker", shares), asked)
    emitted = timed("reduce", lambda n: emit(current(n), share_of(answered, n)).withColumn(SHARE, F.lit(n)), answered, blocks)
    dealt = timed("dedup_map", lambda n: _by_block(deal(share_of(emitted, n)), "part", shares), emitted)
    merged = timed("dedup_group", lambda n: _by_block(merge(share_of(dealt, n)), "part", shares), dealt)
    store.load_or_save(f"{key}-dedup_reduce", lambda: totals(whole(merged)))
    clocks["dedup_reduce_end"] = _now()
    return merged, clocks


def ccf_trace(spark: SparkSession, edges: DataFrame, *, max_rounds: int = DEFAULT_MAX_ROUNDS,
              state_dir: str | None = None, profile: bool = False, timed: bool = False,
              changes: bool = False) -> DataFrame:
    """Per graph and round: ``graph_id, round, new_pairs, pairs``.

    Round 1 works on the input bag as given (repeats are not removed); each
    later round on the distinct pairs of the one before, for the graphs whose
    counter was still positive.  A graph's rows stop after its first round
    with a zero counter.  Each round is one written table of pair blocks (see
    :mod:`linkgraph.operators.pair_blocks`), removed after the next round unless
    ``state_dir`` is given, and a small one of totals per graph; the loop reads
    back only the round's total counter.

    With ``profile`` every step of a round is written on its own, and the
    result also holds per graph and round ``sym_rows`` (symmetrised rows),
    ``nodes`` (nodes with a neighbour), ``emitted`` (pairs before dedup) and
    the driver clock after each step (``map_end``, ``group_end``,
    ``reduce_end``, ``dedup_map_end``, ``dedup_group_end``,
    ``dedup_reduce_end``).  With ``timed``, it holds the driver clock before and
    after each round (``started``, ``finished``).  With ``changes``, it holds the
    number of nodes whose label, the smallest node they are paired with or
    themselves, ``changed`` in the round.
    """
    store = RoundStore(spark, state_dir, "trace")
    edges = edges.select(G, "src", "dst")
    store.claim(edges)
    packed = store.load_or_save("edges", lambda: pack(edges))
    dealt = deal(packed.drop("parts").join(F.broadcast(packed.groupBy(G).agg(parts(F.sum("pairs")))), G))
    if profile:
        shares = min(MOST_SHARES, (packed.agg(F.sum("pairs")).first()[0] or 0) // SHARE_PAIRS + 1)
        by_block = {"dealt": store.load_or_save("dealt", lambda: _by_block(dealt, "part", shares))}
        store.drop("edges")
        blocks = store.save_runs("pairs", lambda n: _by_block(merge(share_of(by_block, n)), "part", shares), shares, by_block)
        # Saved, as the pairs go share by share while the first round still asks for these.
        going = store.load_or_save("pairs-totals", lambda: totals(whole(blocks)))
    else:
        blocks = {"pairs": store.load_or_save("pairs", lambda: merge(dealt))}
        store.drop("edges")
        going = totals(whole(blocks))
    metrics = {"n": F.sum("new_pairs")}
    traces = []
    for rnd in range(1, max_rounds + 1):
        key, started, clocks = f"round-{rnd:05d}" + ("-labels" if changes else ""), _now(), {}
        going = going.select(G, parts(F.col("pairs")))
        if profile:
            blocks, clocks = _profile_round(store, key, blocks, going, shares)
        else:
            current, last = whole(blocks).join(F.broadcast(going), G), blocks
            blocks = {key: store.load_or_save(key, lambda: merge(deal(emit(current, answer(ask(current)), changes))))}
            for name in last:
                store.drop(name)
        if timed:
            clocks |= {"started": started, "finished": _now()}
        sizes, seen = store.load_observed(f"{key}-totals", metrics) or store.save_observed(totals(whole(blocks)), f"{key}-totals", metrics)
        traces.append(sizes.select(
            G, F.lit(rnd).cast("int").alias("round"), "new_pairs", "pairs", *(["changed"] if changes else []),
            *(["sym_rows", F.col("all_nodes").alias("nodes"), (F.col("new_pairs") + F.col("active")).alias("emitted")] if profile else []),
            *(F.lit(clock).alias(name) for name, clock in clocks.items())))
        if not seen["n"]:
            break
        going = sizes.where("new_pairs > 0")
    else:
        raise NoFixpointError(f"no fixpoint within {max_rounds} rounds")
    for name in blocks:
        store.drop(name)
    return reduce(DataFrame.unionByName, traces)
