"""Uniform random edge lists, generated in parallel.

Endpoints are uniform on 1..n and never equal; repeated and reciprocal edges
are allowed.  Edges follow from digests of their numbers, so the output does
not depend on how many tasks make it, and a lost task makes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BLOCKS_PER_TASK = 4


def requested_graphs(requests: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Edges of one uniform random graph per request: ``graph_id, src, dst``.

    ``requests`` holds ``request_id, nodes, edges_per_node`` with at least two
    nodes and one edge per node.  Edge ``i`` follows from the MD5 digest of
    ``<request_id>:<i>``.  A request's edges are made in blocks that are spread
    over all tasks, so one large graph does not fill a single task.
    """
    edges = F.col("nodes") * F.col("edges_per_node")
    blocks = requests.select("request_id", "nodes", edges.alias("edges"), F.explode(
        F.sequence(F.lit(0).cast("long"), edges - 1, F.lit(block).cast("long"))).alias("first"))
    # The blocks are few bytes but much work, so their number of tasks follows from their count, not from their size.
    spread = blocks.repartition(blocks.count() // BLOCKS_PER_TASK + 1, "request_id", "first")
    last = F.least(F.col("first") + block, F.col("edges")) - 1
    digest = F.md5(F.concat_ws(":", "request_id", "i").cast("binary"))
    numbered = spread.select("request_id", "nodes", F.explode(F.sequence("first", last)).alias("i")).select(
        "request_id", "nodes", digest.alias("digest"))

    def number(start: int) -> Column:
        return F.conv(F.substring("digest", start, 15), 16, 10).cast("long")

    ends = numbered.select(F.col("request_id").alias("graph_id"), "nodes", (number(1) % F.col("nodes") + 1).alias("src"),
                           (number(16) % (F.col("nodes") - 1)).alias("offset"))
    return ends.select("graph_id", "src", ((F.col("src") + F.col("offset")) % F.col("nodes") + 1).alias("dst"))
