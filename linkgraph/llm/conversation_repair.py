"""Repair the structure of conversations with as few edits as possible.

A conversation should be an optional system turn, then pairs of a user's and an
assistant's turn.  Turns can be kept, given another role, deleted or inserted,
each at a cost.  Where a conversation stands is one of four states: nothing yet,
or last a system, user or assistant turn.

The cheapest edits are found by Hirschberg's divide and conquer.  A vector of
costs per state comes forward from the beginning and one backward from the end;
they meet in the middle, where the cheapest crossing is chosen, and both halves
are solved in the same way.  No table of all steps is kept.  Long conversations
are cut into blocks of turns: each block is summed up as its costs from every
state to every other, the crossings between blocks are chosen from those sums,
and then blocks are solved side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkgraph.operators.skew import join_groups
from linkgraph.session import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Keeping a turn that ends in the middle of a sentence costs so much more.
TRUNCATED_COST = 1
SPACE = " \t\n\x0b\f\r"
# Turns of a conversation that are solved by one task, by their turn numbers.
BLOCK_TURNS = 4096

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_MUST_GO, _END = 8, 9  # codes of turns: 2 * initial + truncated, or one of these


class Moves(NamedTuple):
    """What a turn or a block of turns can do: per state before it, and per state after it.

    ``order`` compares edits that begin in the same state, as text; equal costs are decided by it.
    """

    cost: tuple[tuple[float, ...], ...]
    order: tuple[tuple[int, ...], ...]


def _expected(state: int) -> int:
    """The state after the only turn that may be inserted here, or given a new role."""
    return _ASSISTANT if state == _USER else _USER


def edits_of(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """For a turn's code, the cheapest edits from one state to another, with turns inserted before it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, inserted = start, ""
        for _ in range(3):
            cost = COSTS[INSERT] * len(inserted)
            if code == _END:
                ways = [(_NOTHING, 0, "")] if state in (_NOTHING, _ASSISTANT) else []
            else:
                ways = [(state, COSTS[DELETE], DELETE)]
                if code != _MUST_GO:
                    initial, truncated = divmod(code, 2)
                    ways.append((_expected(state), COSTS[REROLE] + truncated * TRUNCATED_COST, REROLE))
                    if initial == _expected(state) or initial == _SYSTEM and state == _NOTHING:
                        ways.append((initial, truncated * TRUNCATED_COST, KEEP))
            for end, more, edit in ways:
                best[start, end] = min(best.get((start, end), (1 << 30, "")), (cost + more, inserted + edit))
            state, inserted = _expected(state), inserted + INSERT
    return best


def _moves_of(code: int) -> Moves:
    edits = edits_of(code)
    cost = tuple(tuple(edits.get((p, q), (inf,))[0] for q in range(4)) for p in range(4))
    names = sorted({text for _, text in edits.values()})
    return Moves(cost, tuple(tuple(names.index(edits[p, q][1]) if (p, q) in edits else 0 for q in range(4)) for p in range(4)))


EDITS = [edits_of(code) for code in range(_END + 1)]
MOVES = [_moves_of(code) for code in range(_END + 1)]

Forward = tuple[tuple[float, ...], tuple[int, ...]]


@lru_cache(1 << 14)
def _forward(vector: Forward, moves: Moves) -> tuple[Forward, float]:
    """Costs and order of the cheapest edits up to each state after one more element.

    Costs are kept relative to the least, which is returned beside them, so that few vectors occur.
    """
    costs, order = vector
    ways = [min((costs[p] + moves.cost[p][q], order[p], moves.order[p][q]) for p in range(4)) for q in range(4)]
    least = min(cost for cost, *_ in ways)
    text = sorted({way[1:] for way in ways if way[0] < inf})
    return (tuple(cost - least for cost, *_ in ways), tuple(text.index(way[1:]) if way[0] < inf else 0 for way in ways)), least


@lru_cache(1 << 14)
def _backward(costs: tuple[float, ...], moves: Moves) -> tuple[float, ...]:
    """Costs from each state to the end with one more element before, relative to the least."""
    ways = [min(moves.cost[p][q] + costs[q] for q in range(4)) for p in range(4)]
    return tuple(cost - min(ways) for cost in ways)


def _only(state: int) -> tuple[float, ...]:
    return tuple(0 if k == state else inf for k in range(4))


def crossings(elements: list[Moves], start: int, end: int) -> list[int]:
    """The state between each two elements on the cheapest way from ``start`` to ``end``.

    Among equally cheap ways it is the one whose edits come first as text.
    """
    if len(elements) < 2:
        return []
    middle = len(elements) // 2
    forward: Forward = _only(start), (0, 0, 0, 0)
    for moves in elements[:middle]:
        forward, _ = _forward(forward, moves)
    backward = _only(end)
    for moves in reversed(elements[middle:]):
        backward = _backward(backward, moves)
    state = min(range(4), key=lambda k: (forward[0][k] + backward[k], forward[1][k]))
    return [*crossings(elements[:middle], start, state), state, *crossings(elements[middle:], state, end)]


def summarise(codes: list[int]) -> Moves:
    """A block of turns as one element."""
    rows = []
    for start in range(4):
        vector, total = (_only(start), (0, 0, 0, 0)), 0.0
        for code in codes:
            vector, more = _forward(vector, MOVES[code])
            total += more
        rows.append((tuple(cost + total for cost in vector[0]), vector[1]))
    return Moves(tuple(cost for cost, _ in rows), tuple(order for _, order in rows))


def _code(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    place = F.coalesce(*(F.when(initial == letter, state) for letter, state in _INITIALS.items()), F.lit(_NOTHING))
    return F.when(fault.isin("blank", "duplicate"), _MUST_GO).otherwise(place * 2 + (fault == "truncated").cast("int"))


def mark_faults(turns: DataFrame) -> DataFrame:
    """``conversation, block, place, turn, role, text, fault``: turns in order, each with its first fault.

    A turn is ``blank`` without any text but white space, a ``duplicate`` of an
    earlier one with the same role and text, or ``truncated`` if it doesn't end
    in ``.``, ``!`` or ``?``; otherwise its fault is empty.  Null turn numbers
    come first; equal ones are in the order of role and text.  ``conversation``
    wraps the id so that a null id is one like others in joins.
    """
    block = F.when(F.col("turn").isNull(), F.lit(-(1 << 62))).otherwise(F.floor(F.col("turn") / BLOCK_TURNS)).cast("long")
    inside = Window.partitionBy("conversation", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = saved(turns.select(F.struct(F.col("conv_id").alias("id")).alias("conversation"), block.alias("block"), "turn",
                              F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                 .withColumn("place", F.row_number().over(inside))
                 .withColumn("said", F.sha2(F.concat_ws("\n", "role", "text"), 256)), "turns")
    first = rows.groupBy("conversation", "said").agg(F.min(F.struct("block", "place")).alias("first"))
    said = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(said == "", "blank").when(F.struct("block", "place") > F.col("first"), "duplicate")
             .when(~F.substring(said, -1, 1).isin(*".!?"), "truncated").otherwise(""))
    return join_groups(rows, first, ["conversation", "said"]).select(
        "conversation", "block", "place", "turn", "role", "text", fault.alias("fault"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Edit the turns ``conv_id, turn, role, text`` of all conversations into the right structure.

    Adds to the columns of :func:`mark_faults`: ``step``, which orders turns
    inserted at the same place; ``edit``, one of K, R, D and I; and ``new_role``,
    null if the turn is deleted.  Inserted turns have empty texts and no old
    role.  A null or unknown role is one to be replaced.  An empty table stays empty.
    """
    marked = saved(mark_faults(turns), "marked-turns")
    codes = F.transform(F.sort_array(F.collect_list(F.struct("place", _code(F.col("role"), F.col("fault")).alias("code")))),
                        lambda row: row["code"])
    blocks = saved(marked.groupBy("conversation", "block").agg(codes.alias("codes")), "turn-blocks")
    key = f"conversation struct<id:{_kind(turns)}>, block long"
    sums = blocks.mapInArrow(_summarise_blocks, f"{key}, cost array<double>, order array<long>")
    listed = sums.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("block", "cost", "order"))).alias("blocks"))
    borders = listed.mapInArrow(_cross_blocks, f"{key}, start int, end int, last boolean")
    solved = blocks.join(borders, ["conversation", "block"]).mapInArrow(
        _solve_blocks, f"{key}, place int, step int, edit string, new_role string")
    old = F.col("edit") != INSERT
    edits = solved.withColumn("old", F.when(old, F.col("place")))
    kept = marked.withColumnRenamed("place", "old")
    return (edits.join(kept, ["conversation", "block", "old"], "left").drop("old")
            .select("conversation", "block", "place", "step", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "fault", "edit",
                    F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role")).alias("new_role")))


def _kind(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [summarise(codes) for codes in batch.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation"), batch.column("block"), pa.array([[float(c) for row in s.cost for c in row] for s in sums], pa.list_(pa.float64())),
             pa.array([[c for row in s.order for c in row] for s in sums], pa.list_(pa.int64()))],
            names=["conversation", "block", "cost", "order"])


def _cross_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each block of a conversation."""
    def square(flat: list) -> tuple:
        return tuple(tuple(flat[k:k + 4]) for k in range(0, 16, 4))

    for batch in batches:
        rows = []
        for owner, blocks in enumerate(batch.column("blocks").to_pylist()):
            elements = [Moves(square(b["cost"]), square(b["order"])) for b in blocks]
            states = [_NOTHING, *crossings([*elements, MOVES[_END]], _NOTHING, _NOTHING)]
            rows += [(owner, b["block"], states[k], states[k + 1], k + 1 == len(blocks)) for k, b in enumerate(blocks)]
        owners, *columns = zip(*rows) if rows else ([],) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(pa.array(owners, pa.int64())),
             *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.bool_())))],
            names=["conversation", "block", "start", "end", "last"])


@lru_cache(1 << 12)
def solve(codes: tuple[int, ...], start: int, end: int, last: bool) -> list[tuple[int, int, str, str | None]]:
    """Place, step, edit and new role (of turns that are inserted or get another one) on the cheapest way."""
    elements = [MOVES[code] for code in codes]
    states = [start, *crossings(elements, start, end), end]
    ways = [EDITS[code][states[k], states[k + 1]][1] for k, code in enumerate(codes)]
    if last:
        ways.append(EDITS[_END][end, _NOTHING][1])
    out, state = [], start
    for place, edits in enumerate(ways, 1):
        for step, edit in enumerate(edits):
            if edit in (INSERT, REROLE):
                state = _expected(state)
            elif edit == KEEP:
                state = codes[place - 1] // 2
            out.append((place, step, edit, _ROLES[state] if edit in (INSERT, REROLE) else None))
    return out


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("codes", "start", "end", "last"))
        rows = [(owner, *row) for owner, (codes, *ends) in enumerate(zip(*columns)) for row in solve(tuple(codes), *ends)]
        owners, *found = zip(*rows) if rows else ([],) * 5
        at = pa.array(owners, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(at), batch.column("block").take(at),
             *(pa.array(c, kind) for c, kind in zip(found, (pa.int32(), pa.int32(), pa.string(), pa.string())))],
            names=["conversation", "block", "place", "step", "edit", "new_role"])


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a hash of the repaired turns.

    ``gaps`` are turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` lists the edits in order.  A conversation is read in sorted order,
    row by row, so its texts are never held together.
    """
    order = ["conversation", "block", "place", "step"]
    rows = repair_turns(turns).repartition("conversation").sortWithinPartitions(*order)

    def report(lines: Iterator[dict]) -> dict:
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        audit, digest, before = [], hashlib.sha256(), None
        lowest = highest = None
        distinct, mark = 0, ""
        for row in lines:
            edit, fault = row["edit"], row["fault"]
            if edit != INSERT:
                if fault:
                    counts[fault] += 1
                initial = row["role"][:1]
                counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if row["turn"] is not None and row["turn"] != highest:
                    highest = row["turn"]
                    lowest = highest if lowest is None else lowest
                    distinct += 1
            counts["cost"] += COSTS[edit]
            if edit != DELETE:
                counts["cost"] += TRUNCATED_COST if fault == "truncated" else 0
                digest.update(f"{mark}{row['new_role']}:{row['text']}".encode())
                mark = "\n"
            audit.append(edit)
        return {"gaps": highest - lowest + 1 - distinct if distinct else 0, **counts, "audit": "".join(audit),
                "repaired_sha256": digest.hexdigest()}

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in batch.to_pylist())
        found = ({"conv_id": key["id"], **report(group)} for key, group in groupby(lines, key=lambda row: row["conversation"]))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(part, pa.schema(kinds))

    kinds = [("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)),
             *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
             ("audit", pa.string()), ("repaired_sha256", pa.string())]
    return rows.mapInArrow(reports, f"conv_id {_kind(turns)}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, audit string, repaired_sha256 string")
