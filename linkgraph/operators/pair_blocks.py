"""Label-propagation rounds over blocks of pairs.

A round makes several short rows of every pair if each pair is a row of its own.
Here a row holds a block of one graph's pairs as packed numbers, and a task works
on a block at a time.  The larger end of a pair is its node, the smaller its
other.  A round has these steps:

``ask``
    Each block says what it knows of its nodes: their smallest neighbour and
    their number of neighbours.
``answer``
    What is known of a node meets in one place and goes back to those that asked.
``emit``
    Each block emits the pairs that its own ones give rise to.
``deal``
    The emitted pairs are dealt out over the blocks of the next round.
``merge``
    Equal pairs of different blocks meet and become one.

The pairs of a node go to one block, which keeps the questions few.  If a node
has so many neighbours that this would fill a block, its pairs are dealt out
over all blocks of the graph.  The rule of the rounds is that of
:func:`linkgraph.operators.graph.round_weights`, with the same counter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.graph import G

# Functions for Python workers are pickled by value, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs in a block, about; a round can at most treble them before there are more blocks.
BLOCK_PAIRS = 1 << 20
# Neighbours from which a node's pairs are dealt out over all blocks.
WIDE = 1 << 16
# Rows that a task packs at once; three numbers up to twice as many fit into 63 bits.
PACKED_ROWS = 1 << 20

TOTALS = ["new_pairs", "active", "all_nodes", "sym_rows"]
_TOTALS = ", ".join(f"{name} long" for name in TOTALS)
# Nodes in order, how many others each has, the distinct others in order, and the place there of each pair's other.
PAIRS = ["nodes", "sizes", "ends", "places", "copies"]
_PAIRS = ", ".join(f"{name} binary" for name in PAIRS)
EMITTED = f"graph_id long, parts int, pairs long, {_PAIRS}, wide binary, labels binary, {_TOTALS}"
DEALT = f"graph_id long, part int, nodes binary, sizes binary, others binary, copies binary, wide binary, labels binary, {_TOTALS}"
MERGED = f"graph_id long, part int, pairs long, {_PAIRS}, moved long, moved_wide array<long>, {_TOTALS}"
ASKED = "graph_id long, part int, asker int, nodes binary, lows binary, degrees binary"
ANSWERED = f"graph_id long, part int, asker int, lows binary, wide binary, {_TOTALS}"
KINDS = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def parts(pairs: Column) -> Column:
    """Number of blocks for so many pairs of a graph."""
    return (F.floor(pairs / BLOCK_PAIRS) + 1).cast("int").alias("parts")


def _mix(ids: np.ndarray) -> np.ndarray:
    h = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Places at which the rows of sorted columns begin to differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _once(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[_heads(values)]


def _order(values: np.ndarray) -> np.ndarray:
    """The places of the values in their order; values and places are sorted as one number each if they fit."""
    if not len(values):
        return np.zeros(0, np.int64)
    bits, low = len(values).bit_length(), values.min()
    if int(values.max()) - int(low) >= 1 << (63 - bits):
        return np.argsort(values, kind="stable")
    return np.sort((values - low) << bits | np.arange(len(values))) & ((1 << bits) - 1)


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place there of each value."""
    if not len(values):
        return values, values
    low, span = values.min(), int(values.max()) - int(values.min()) + 1
    if span <= 4 * len(values):
        # Close values are looked up in a table, without sorting.
        values = values - low
        seen = np.zeros(span, bool)
        seen[values] = True
        return np.flatnonzero(seen) + low, np.cumsum(seen, dtype=np.int32)[values].astype(np.int64) - 1
    order = _order(values)
    values = values[order]
    heads = _heads(values)
    codes = np.empty(len(values), np.int64)
    codes[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(values))))
    return values[heads], codes


def _pieces(width: int) -> list[int]:
    """Sizes of the machine numbers that together have so many bytes."""
    return [size for size in (8, 4, 2, 1) if width & size]


def _bytes(values: np.ndarray) -> bytes:
    """Whole numbers as distances from the smallest one, each in as few bytes as the largest distance takes.

    The low bytes of all numbers come first, then the higher ones.
    """
    if not len(values):
        return b""
    values = values.astype(np.int64, copy=False)
    low = values.min()
    distances = (values - low).view(np.uint64)
    width = max(1, (int(distances.max()).bit_length() + 7) // 8)
    parts = [np.array([low, width]).tobytes()]
    for size in _pieces(width):
        parts.append(distances.astype(f"u{size}").tobytes())
        distances = distances >> np.uint64(8 * size % 64)
    return b"".join(parts)


def _numbers(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.int64)
    low, width = map(int, np.frombuffer(data, np.int64, 2))
    count, start, shift = (len(data) - 16) // width, 16, 0
    values = np.full(count, low)
    for size in _pieces(width):
        part = np.frombuffer(data, f"u{size}", count, start).astype(np.int64)
        values += part << shift if shift else part
        start, shift = start + size * count, shift + 8 * size
    return values


def _id_bytes(ids: np.ndarray) -> bytes:
    """Ids in order as the steps between them."""
    return ids[:1].tobytes() + _bytes(np.diff(ids))


def _ids(data: bytes) -> np.ndarray:
    return np.concatenate([np.frombuffer(data[:8], np.int64), _numbers(data[8:])]).cumsum()


def _table(rows: list[dict], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, KINDS[kind]) for name, kind in fields]))


def _joined(table: pa.Table, name: str, read=_numbers) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(read, table.column(name).to_pylist())])


def _summed(table: pa.Table) -> dict:
    return {name: sum(table.column(name).to_pylist()) for name in TOTALS}


def _pairs(block: dict) -> list[np.ndarray]:
    return [(_ids if name in ("nodes", "ends") else _numbers)(block[name]) for name in PAIRS]


def _pair_bytes(nodes: np.ndarray, sizes: np.ndarray, ends: np.ndarray, places: np.ndarray, copies: np.ndarray) -> dict:
    return {"pairs": len(places), "nodes": _id_bytes(nodes), "sizes": _bytes(sizes), "ends": _id_bytes(ends),
            "places": _bytes(places), "copies": _bytes(copies)}


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield from batch.slice(row, 1).to_pylist()


NO_TOTALS = dict.fromkeys(TOTALS, 0)
NONE = np.zeros(0, np.int64)


def pack(edges: DataFrame) -> DataFrame:
    """The edges ``graph_id, src, dst`` as emitted pairs; each task puts together the copies that it sees."""
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED_ROWS):
                waiting.append(batch.slice(start, PACKED_ROWS))
                rows += waiting[-1].num_rows
                if rows >= PACKED_ROWS:
                    yield from packed(waiting)
                    waiting, rows = [], 0
        if rows:
            yield from packed(waiting)

    def packed(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        graph, src, dst = (np.concatenate([b.column(k).to_numpy() for b in batches]) for k in range(3))
        (graphs, g), (nodes, a), (ends, b) = map(_coded, (graph, np.maximum(src, dst), np.minimum(src, dst)))
        a_bits, b_bits = len(nodes).bit_length(), len(ends).bit_length()
        codes = np.sort((g << a_bits | a) << b_bits | b)
        found = _heads(codes)
        copies = np.diff(np.append(found, len(codes)))
        codes = codes[found]
        g, a, b = codes >> (a_bits + b_bits), (codes >> b_bits) & ((1 << a_bits) - 1), codes & ((1 << b_bits) - 1)
        bounds, rows = np.append(_heads(g), len(g)), []
        for start, end in zip(bounds[:-1], bounds[1:]):
            starts = _heads(a[start:end])
            own, places = _coded(b[start:end])
            rows.append({G: graphs[g[start]], "parts": 1, **NO_TOTALS, "labels": b"", "wide": _bytes(np.ones(len(starts))), **_pair_bytes(
                nodes[a[start:end][starts]], np.diff(np.append(starts, end - start)), ends[own], places, copies[start:end])})
        return _table(rows, EMITTED).to_batches()

    return edges.select(G, "src", "dst").mapInArrow(pack_batches, EMITTED)


def _questions(nodes: np.ndarray, ends: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All nodes that a block names, their order by the place where each is asked for, these places, and where each begins."""
    known = _once(np.concatenate([nodes, ends]))
    to = (_mix(known) % np.uint64(count)).astype(np.min_scalar_type(count))
    order = np.argsort(to, kind="stable")
    heads = _heads(to[order])
    return known, order, to[order][heads], np.append(heads, len(to))


def ask(blocks: DataFrame) -> DataFrame:
    """What each block knows of its nodes, by the place where it meets what others know."""
    def ask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each(batches):
            if block["pairs"]:
                yield from questions(block)

    def questions(block: dict) -> list[pa.RecordBatch]:
        nodes, sizes, ends, places, copies = _pairs(block)
        known, order, to, bounds = _questions(nodes, ends, block["parts"])
        starts, at, end_at = np.cumsum(sizes) - sizes, np.searchsorted(known, nodes), np.searchsorted(known, ends)
        # The others of a node are in order, and none is larger than the node.
        lows, degrees = known.copy(), np.zeros(len(known), np.int64)
        lows[at] = ends[places[starts]]
        degrees[at] = np.add.reduceat(copies, starts) if len(copies) else sizes
        degrees[end_at] += np.bincount(places, copies if len(copies) else None, len(ends)).astype(np.int64)
        known, below, degrees = known[order], (known - lows)[order], degrees[order]
        return _table([{G: block[G], "part": part, "asker": block["part"], "nodes": _id_bytes(known[start:end]),
                        "lows": _bytes(below[start:end]), "degrees": _bytes(degrees[start:end])}
                       for part, start, end in zip(to, bounds[:-1], bounds[1:])], ASKED).to_batches()

    return blocks.select(G, "part", "parts", "pairs", *PAIRS).mapInArrow(ask_batches, ASKED)


def answer(asked: DataFrame) -> DataFrame:
    """For each question how far the smallest one of a node and its neighbours lies below it, and whether these are many.

    One answer of each place also has its totals.
    """
    def answers(table: pa.Table) -> pa.Table:
        lists = [_ids(data) for data in table.column("nodes").to_pylist()]
        nodes, place = _coded(np.concatenate(lists))
        lows, degrees = nodes.copy(), np.zeros(len(nodes), np.int64)
        np.minimum.at(lows, place, nodes[place] - _joined(table, "lows"))
        np.add.at(degrees, place, _joined(table, "degrees"))
        active = lows < nodes
        totals = dict(zip(TOTALS, map(int, ((degrees[active] - 1).sum(), active.sum(), len(nodes), degrees.sum()))))
        below, wide, ends = (nodes - lows)[place], (degrees >= WIDE)[place], np.cumsum([len(ids) for ids in lists])
        return _table([{G: graph, "part": part, "asker": asker, "lows": _bytes(below[end - len(ids):end]),
                        "wide": _bytes(wide[end - len(ids):end]), **(NO_TOTALS if row else totals)}
                       for row, (graph, part, asker, ids, end) in enumerate(zip(
                           *(table.column(name).to_pylist() for name in (G, "part", "asker")), lists, ends))], ANSWERED)

    return asked.groupBy(G, "part").applyInArrow(answers, ANSWERED)


def emit(blocks: DataFrame, answered: DataFrame, labels: bool = False) -> DataFrame:
    """The pairs that each block gives rise to, with totals of the round before them.

    With ``labels``, they also hold each node's label before the round: the
    smallest one of the node and its neighbours, or the node itself in the first round.
    """
    def pairs_of(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        row = {G: block[G], "parts": block["parts"], **_summed(answers)}
        if not block["pairs"]:
            return _table([{**row, **_pair_bytes(NONE, NONE, NONE, NONE, NONE), "wide": b"", "labels": b""}], EMITTED)
        nodes, sizes, ends, places, copies = _pairs(block)
        known, order, _, _ = _questions(nodes, ends, block["parts"])
        answers = answers.sort_by("part")
        low, wide = known.copy(), np.zeros(len(known), bool)
        low[order] -= _joined(answers, "lows")
        wide[order] = _joined(answers, "wide")
        lows, low_code = _coded(low)
        bits = len(lows).bit_length()
        # Nodes count in the order in which they are dealt out, so that the pairs are in this order, too.
        key = np.empty(len(known), np.int64)
        key[order] = np.arange(len(known)) << bits
        at, end_at = np.searchsorted(known, nodes), np.searchsorted(known, ends)
        last = np.cumsum(sizes) - 1
        first = last + 1 - sizes
        # A node links itself and all neighbours but one copy of the smallest to that one; the others of a node are in order.
        down = key[end_at][places] | np.repeat(low_code[at], sizes)
        smallest = (ends[places[first]] == low[at]) & (low[at] < nodes)
        again = down[first[smallest & (copies[first] > 1)]] if len(copies) else NONE
        down[first[smallest]] = (key | low_code)[at[smallest]]
        # A smaller neighbour links the node to its own smallest one.
        up = (low < known)[end_at][places]
        loops = last[ends[places[last]] == nodes]
        up[loops] = False
        codes = _once(np.concatenate([np.delete(down, loops), again, np.repeat(key[at], sizes)[up] | low_code[end_at][places[up]]]))
        node_code = codes >> bits
        starts = _heads(node_code)
        own = order[node_code[starts]]
        before = _bytes((known if len(copies) else low)[own]) if labels else b""
        return _table([{**row, "wide": _bytes(wide[own]), "labels": before, **_pair_bytes(
            known[own], np.diff(np.append(starts, len(codes))), lows, codes & ((1 << bits) - 1), NONE)}], EMITTED)

    return (blocks.select(G, "part", "parts", "pairs", *PAIRS).groupBy(G, "part")
            .cogroup(answered.groupBy(G, "asker")).applyInArrow(pairs_of, EMITTED))


def deal(emitted: DataFrame) -> DataFrame:
    """The emitted pairs by the block that they go to."""
    def deal_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each(batches):
            yield from _table(list(shares(block)), DEALT).to_batches()

    def shares(block: dict) -> Iterator[dict]:
        totals = {name: block[name] for name in TOTALS}
        if not block["pairs"]:
            yield {G: block[G], "part": 0, **dict.fromkeys(("nodes", "sizes", "others", "copies", "wide", "labels"), b""), **totals}
            return
        nodes, sizes, ends, places, copies = _pairs(block)
        count, wide, labels = np.uint64(block["parts"]), _numbers(block["wide"]), _numbers(block["labels"])
        home = _mix(nodes)
        to, node, others = np.repeat(home % count, sizes), np.repeat(np.arange(len(nodes)), sizes), ends[places]
        spread = np.repeat(wide > 0, sizes) if wide.any() else NONE
        if len(spread):
            to[spread] = (home[node[spread]] + _mix(ends)[places[spread]]) % count
            order = np.argsort(to.astype(np.min_scalar_type(count)), kind="stable")
            to, node, others, copies = to[order], node[order], others[order], copies[order] if len(copies) else copies
        rows, starts = _heads(to), _heads(to, node)
        bounds, own, sizes = np.append(rows, len(to)), node[starts], np.diff(np.append(starts, len(to)))
        node_bounds = np.searchsorted(starts, bounds)
        for row, part in enumerate(to[rows]):
            pairs, of = slice(*bounds[row:row + 2]), slice(*node_bounds[row:row + 2])
            yield {G: block[G], "part": part, "nodes": _id_bytes(nodes[own[of]]), "sizes": _bytes(sizes[of]),
                   "others": _bytes(others[pairs]), "copies": _bytes(copies[pairs]), "wide": _bytes(wide[own[of]]),
                   "labels": _bytes(labels[own[of]]) if len(labels) else b"", **(NO_TOTALS if row else totals)}

    return emitted.mapInArrow(deal_batches, DEALT)


def merge(dealt: DataFrame) -> DataFrame:
    """Each pair once.

    If the pairs hold labels, ``moved`` counts the nodes whose label fell in this
    round; those that are dealt out over several blocks are named in ``moved_wide``.
    """
    def merged(table: pa.Table) -> pa.Table:
        graph, part = table.column(G)[0].as_py(), table.column("part")[0].as_py()
        nodes, code = _coded(_joined(table, "nodes", _ids))
        ends, place = _coded(_joined(table, "others"))
        copies, labels = _joined(table, "copies"), _joined(table, "labels")
        bits = len(ends).bit_length()
        codes = np.repeat(code, _joined(table, "sizes")) << bits | place
        if len(copies):
            order = _order(codes)
            codes = codes[order]
            found = _heads(codes)
            copies, codes = np.add.reduceat(copies[order], found), codes[found]
        else:
            codes = _once(codes)
        sizes, places = np.bincount(codes >> bits, minlength=len(nodes)), codes & ((1 << bits) - 1)
        moved, moved_wide = 0, NONE
        if len(labels):
            before, wide = np.empty(len(nodes), np.int64), np.empty(len(nodes), bool)
            before[code], wide[code] = labels, _joined(table, "wide")
            fell = ends[places[np.cumsum(sizes) - sizes]] < before
            moved, moved_wide = int((fell & ~wide).sum()), nodes[fell & wide]
        return _table([{G: graph, "part": part, **_pair_bytes(nodes, sizes, ends, places, copies),
                        "moved": moved, "moved_wide": moved_wide, **_summed(table)}], MERGED)

    return dealt.groupBy(G, "part").applyInArrow(merged, MERGED)


def totals(blocks: DataFrame) -> DataFrame:
    """Per graph: pairs, nodes whose label fell, and the round's counter and sizes."""
    wide = F.size(F.array_distinct(F.flatten(F.collect_list("moved_wide"))))
    return blocks.groupBy(G).agg(F.sum("pairs").alias("pairs"), (F.sum("moved") + wide).alias("changed"),
                                 *(F.sum(name).alias(name) for name in TOTALS))
