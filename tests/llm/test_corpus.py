"""Sharding, mixing, chat windows and the whole pipeline, on rows made up for the tests."""

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkgraph.llm.chat_format import format_windows, read_windows
from linkgraph.llm.mixing import mix_sources, word_count
from linkgraph.llm.sharding import jump_shard, number_in_shards, shard_rows


def test_more_shards_only_take_rows(spark):
    rows = spark.range(3000).select("id", *(jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 10, 11, 64, 65, 200)))
    for r in rows.collect():
        assert r.s1 == 0 and (r.s11 == r.s10 or r.s11 == 10) and (r.s65 == r.s64 or r.s65 == 64)
    sizes = [r["count"] for r in rows.groupBy("s10").count().collect()]
    assert len(sizes) == 10 and min(sizes) > 220
    assert rows.agg(F.max("s200")).first()[0] == 199


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(k if k % 7 else None,) for k in range(500)], "id long")
    placed = number_in_shards(shard_rows(rows, "id", 5), ["id"], blocks=8).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(placed) == 500
    assert number_in_shards(shard_rows(rows.limit(0), "id", 5), ["id"]).count() == 0


def test_mixture_meets_its_target(spark):
    rnd = random.Random(1)
    sources = ["big"] * 600 + ["small"] * 60 + [None] * 100 + ["blank"] * 5
    rows = [(k, s, None if s == "blank" else "w " * rnd.randint(1, 30), 9) for k, s in enumerate(sources)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    got = mix_sources(spark, documents, word_count(), max_repeats=3.0).collect()
    assert len(got) == len(rows) and min(r.copies for r in got) == 1
    have, taken = collections.Counter(), collections.Counter()
    for r in got:
        have[r.source] += len((r.text or "").split())
        taken[r.source] += len((r.text or "").split()) * r.copies
    repeats = {s: taken[s] / have[s] for s in ("big", "small", None)}
    assert repeats["big"] == 1 and repeats["small"] == pytest.approx(3, abs=0.1)
    weights = {r.source: r.weight for r in got}
    total = sum(taken.values())
    assert all(taken[s] / total == pytest.approx(weights[s], abs=0.01) for s in repeats)
    # Columns that the documents have already don't get in the way.
    clashing = documents.selectExpr("*", "1 as whole", "2 as last", "3 as weight", "4 as tokens")
    again = mix_sources(spark, clashing, word_count(), max_repeats=3.0).collect()
    assert {r.doc_id: (r.copies, r.weight) for r in again} == {r.doc_id: (r.copies, r.weight) for r in got}
    assert {(r.whole, r.last, r.tokens) for r in again} == {(1, 2, 4)}
    flat = mix_sources(spark, documents.where("source != 'blank'"), word_count(), entropy=1.0)
    assert {round(r.weight, 3) for r in flat.collect()} == {0.5}
    assert mix_sources(spark, documents.limit(0), word_count(), entropy=0.9).count() == 0


def test_conversations_survive_formatting(spark):
    rnd = random.Random(2)
    parts = ["<|im_end|>\n", "<|im_start|>", "<|", "<||", "|", "<", "hello there", "é 😀", "\n", "assistant"]
    turns = []
    for conversation in range(30):
        for turn in range(rnd.randint(1, 25)):
            role = "system" if turn == 0 and rnd.random() < 0.5 else rnd.choice(["user", "assistant", None, "odd\n<|role"])
            turns.append((conversation, turn, role, rnd.choice([None, "".join(rnd.choices(parts, k=rnd.randint(0, 12)))])))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_windows(table, window_words=20, history_words=6)
    assert windows.count() > 30 and windows.where("repeated > 0").count() > 0
    got = {r.conv_id: r for r in read_windows(windows).collect()}
    for conversation in range(30):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert [(t.role, t.text) for t in got[conversation].turns] == own
        assert got[conversation].loss_text == "".join(t for r, t in own if r == "assistant")


def test_pipeline_keeps_one_of_each_group(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert out.columns == [*documents.columns, "shard"]
    assert out.groupBy("text").agg(F.countDistinct("doc_id").alias("n")).where("n > 1").count() == 0
    assert out.where("shard is null or text is null").count() == 0
