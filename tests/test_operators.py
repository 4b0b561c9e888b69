"""Skew-safe operators against their plain Spark equivalents."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from linkgraph import session
from linkgraph.operators.generate import requested_graphs
from linkgraph.operators.graph import adjacency, canonical_edges, degrees, group_pairs
from linkgraph.operators.indexing import position_in_group
from linkgraph.operators.intervals import interval_join
from linkgraph.operators.skew import join_groups
from linkgraph.operators.topk import top_k_per_group
from linkgraph.plans import graphs


def skewed_rows(spark):
    rnd = random.Random(7)
    rows = [(1, rnd.randint(0, 50)) for _ in range(300)]  # one hot key
    rows += [(k, rnd.randint(0, 50)) for k in range(2, 40) for _ in range(rnd.randint(1, 5))]
    return spark.createDataFrame(rows, "k long, v long")


def test_join_groups_equals_join(spark):
    df = skewed_rows(spark)
    per_key = df.groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("top"))
    plain = sorted(map(tuple, df.join(per_key, "k").collect()))
    assert plain == sorted(map(tuple, join_groups(df, per_key, ["k"]).select("k", "v", "n", "top").collect()))


def test_join_groups_shuffles_both_sides(spark):
    """Only then can adaptive execution split the partition of a large group."""
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    plan = join_groups(df, df.groupBy("k").agg(F.min("id").alias("low")).hint("merge"), ["k"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(k") == 3 and text.count("_spread") > 0


def test_top_k_equals_window(spark):
    df = skewed_rows(spark).withColumn("id", F.monotonically_increasing_id())
    order = [F.col("v").desc(), F.col("id")]
    got = sorted(map(tuple, top_k_per_group(df, ["k"], order, 3, buckets=4).select("k", "rank", "id").collect()))
    w = Window.partitionBy("k").orderBy(*order)
    want = sorted(map(tuple, df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
                      .select("k", "rank", "id").collect()))
    assert got == want


def test_blocked_positions_equal_row_number(spark):
    rows = [(f, i, i % 3 == 0) for f in ("a", "b") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "f string, line long, start boolean")
    got = position_in_group(df, ["f"], ["line"], F.floor(F.col("line") / 16), flags={"starts": F.col("start")})
    w = Window.partitionBy("f").orderBy("line")
    want = (df.withColumn("pos", F.row_number().over(w))
            .withColumn("starts", F.sum(F.col("start").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    cols = ["f", "line", "pos", "starts"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_interval_join_equals_brute_force(spark):
    rnd = random.Random(3)
    points = [(rnd.randint(0, 2), rnd.randint(0, 100)) for _ in range(80)]
    ivals = [(rnd.randint(0, 2), a, a + rnd.randint(-3, 30)) for a in (rnd.randint(0, 100) for _ in range(20))]
    p = spark.createDataFrame(points, "k long, x long")
    i = spark.createDataFrame([(k, a, b, n) for n, (k, a, b) in enumerate(ivals)], "k long, a long, b long, n long")
    got = sorted(map(tuple, interval_join(p, i, ["k"], F.col("x"), F.col("a"), F.col("b"), 8)
                     .select("k", "x", "n").collect()))
    want = sorted((k, x, n) for k, x in points for n, (k2, a, b) in enumerate(ivals) if k == k2 and a <= x <= b)
    assert got == want


def test_grouping_moves_every_pair(spark):
    pairs = spark.createDataFrame([(1, 2, 1), (1, 2, 1), (1, 3, 1)], "graph_id long, src long, dst long")
    assert sorted(map(tuple, group_pairs(pairs).collect())) == [(1, 2, 1, 2), (1, 3, 1, 1)]

    def steps(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return re.findall("HashAggregate|Exchange", plan)[::-1]

    # From the scan upwards: grouping moves the pairs first, distinct combines them first.
    assert steps(group_pairs(pairs))[0] == "Exchange" and steps(pairs.distinct())[0] == "HashAggregate"


def test_pairs_are_counted_in_shares_of_bounded_size(spark):
    rows = [(1, n % 5000, n) for n in range(20000)]
    df = spark.createDataFrame(rows, "graph_id long, src long, dst long").coalesce(1)
    for counted in (canonical_edges(df), degrees(df), adjacency(df)):
        assert "RebalancePartitions" in counted._jdf.queryExecution().optimizedPlan().toString()
    assert canonical_edges(df).count() == 20000


def test_requested_graphs_are_made_by_many_tasks(spark):
    requests = spark.createDataFrame([(1, 50_000, 20)], "request_id long, nodes long, edges_per_node int")
    made = requested_graphs(requests, block=1 << 14)
    assert made.select(F.spark_partition_id()).distinct().count() > 4
    assert made.count() == 1_000_000


def test_more_edges_are_grouped_by_more_tasks(spark, tmp_dir, monkeypatch):
    spark.range(20000).selectExpr("1L AS graph_id", "id AS src", "id + 20000 AS dst").write.parquet(f"{tmp_dir}/edge_pairs.parquet")
    monkeypatch.setattr(session, "TASK_ROWS", 500, raising=False)
    # All nodes, with the task that grouped them in place of the rank.
    monkeypatch.setattr(graphs, "top_k_per_group", lambda nodes, *_: nodes.withColumn("rank", F.spark_partition_id()))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        per_task = [r["count"] for r in graphs.top_degree_nodes(spark, tmp_dir).groupBy("rank").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(per_task) == 40000 and max(per_task) < 2000
