"""Packing, spelling variants and conversation repair against plain-Python answers, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers

from linkgraph.llm.conversation_repair import BLOCK_TURNS, mark_faults, repair_reports
from linkgraph.llm.packing import pack_pieces, plan_sequences, token_pieces
from linkgraph.llm.spelling import count_words, near_words, spelling_variants

ODD = [None, "", "  \n", "!!! ???", "one", "É À ü", "İK k 漢字 😀", "x" * 5000, "one", "a<|endoftext|> b"]


def best_fit(lengths, capacity):
    """Room left in each sequence if pieces are placed one by one."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("capacity, most, size", [(10, 10, 60), (50, 50, 300), (100, 30, 200), (64, 64, 0)])
def test_planned_runs_equal_best_fit(capacity, most, size):
    rnd = random.Random(capacity)
    lengths = [rnd.randint(1, most) for _ in range(size)]
    counts = Counter(lengths)
    filled = {}
    for run, later in zip(runs := plan_sequences(counts, capacity), [*runs[1:], None]):
        end = later.rank if later and later.length == run.length else counts[run.length]
        for nth in range(end - run.rank):
            places = filled.setdefault(run.sequence + nth // run.per, set())
            new = range(run.offset + nth % run.per * run.length, run.offset + (nth % run.per + 1) * run.length)
            assert places.isdisjoint(new) and new.stop <= capacity
            places.update(new)
    assert sorted(capacity - len(places) for places in filled.values()) == best_fit(lengths, capacity)
    assert all(max(places) == len(places) - 1 for places in filled.values())


def test_packed_pieces_give_back_the_tokens(spark):
    rnd = random.Random(3)
    texts = ODD + [" ".join(rnd.choice(["tree", "Haus", "é", "12", "\n"]) for _ in range(rnd.randint(1, 90))) for _ in range(80)]
    folder = os.environ["TOKENIZER_DIR"]
    table = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = token_pieces(table, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64)
    packed = pack_pieces(pieces, ["doc_id", "piece"], capacity=64).collect()
    encoder = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        mine = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.piece)
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == ids
        assert [r.start for r in mine] == [sum(r.length for r in mine[:n]) for n in range(len(mine))]
        assert all(r.length == 64 for r in mine[1:]) and [r.piece for r in mine] == list(range(len(mine)))
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) == len(best_fit([r.length for r in packed], 64))
    assert pack_pieces(pieces.limit(0), ["doc_id"], capacity=64).count() == 0
    sizes = spark.createDataFrame([(0,), (None,), (65,), (5,)], "length long")
    assert {r.length: r.sequence_id for r in pack_pieces(sizes, ["length"], capacity=64).collect()} == {0: None, None: None, 65: None, 5: 0}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    rnd = random.Random(9)
    base = ["".join(rnd.choice("abcdeéÿ÷") for _ in range(rnd.randint(6, 9))) for _ in range(60)] + ["x" * 400, "x" * 401]
    texts = list(ODD)
    for k, word in enumerate(base):
        texts += [word.upper() if word.isascii() else word] * rnd.choice([5, 8, 60, 400])
        for _ in range(3):
            at = rnd.randrange(len(word))
            changed = word[:at] + rnd.choice(["", "a", "ab", "é"]) + word[at + 1:]
            texts += [f"{changed}, {changed}-{changed}"] * rnd.choice([1, 2, 7])
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: (best if near[w] and n[best := min(near[w], key=lambda v: (-n[v], v))] >= 5 * n[w] else None) for w in n}

    def root(word):
        return word if form[word] is None else root(form[word])

    table = spark.createDataFrame([(t, "old") for t in texts], "text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert sum(f is not None for f in form.values()) > 20
    assert spelling_variants(table.limit(0)).count() == 0
    # Branches of a few words each, so that neighbours lie in different ones.
    words = count_words(table).where("n >= 5")
    split = {r.word: (r.n_near, r.near) for r in near_words(words, 5).collect()}
    assert split == {w: (len(near[w]), min(near[w], key=lambda v: (-n[v], v))) for w in n if near[w]}


def cheapest(turns):
    """Cost, audit and repaired turns by a table of all steps, for turns (role, text, fault) in order."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def insert(table):
        for _ in range(3):
            for state, (cost, audit, said) in list(table.items()):
                new = (cost + 2, audit + "I", [*said, f"{names[follow[state]]}:"])
                table[follow[state]] = min(table.get(follow[state], (math.inf,)), new)
        return table

    table = insert({"": (0, "", [])})
    for role, text, fault in turns:
        after = {}
        for state, (cost, audit, said) in table.items():
            ways = [(state, cost + 3, "D", said)]
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                ways.append((follow[state], more + 2, "R", [*said, f"{names[follow[state]]}:{text}"]))
                if role[:1] == follow[state] or role[:1] == "s" and state == "":
                    ways.append((role[:1], more, "K", [*said, f"{role}:{text}"]))
            for end, total, edit, lines in ways:
                after[end] = min(after.get(end, (math.inf,)), (total, audit + edit, lines))
        table = insert(after)
    return min(table[state] for state in ("", "a") if state in table)


def test_repairs_match_a_full_table(spark):
    rnd = random.Random(12)
    rows, want = [], {}
    for conversation in [None, *range(150)]:
        turns = []
        for turn in range(rnd.choice([1, 2, 3, 6, 10, 25])):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = rnd.choice([None, " \n", "Yes.", "No", f"Text {turn}.", f"Text {turn}! \t", f"Cut {turn}"])
            place = None if turn == 0 and rnd.random() < 0.2 else turn * rnd.choice([1, 1, 1, BLOCK_TURNS])
            turns.append((place, role, text))
        rows += [(conversation, *turn, "old") for turn in turns]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        seen, marked, counts = set(), [], Counter()
        for _, role, text in turns:
            role, text = role or "", text or ""
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "" if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            counts[fault] += 1
            marked.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        cost, audit, said = cheapest(marked)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        want[conversation] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"], counts["duplicate"],
                              counts["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    assert mark_faults(table).select("conversation", "block").distinct().count() > len(want)
    got = {r[0]: tuple(r[1:]) for r in repair_reports(table).collect()}
    assert got == want
    assert repair_reports(table.limit(0)).count() == 0
