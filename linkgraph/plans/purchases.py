"""Customers and parts that large orders tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.components import connected_components
from linkgraph.sources.tables import read_table

# Parts get node ids above all customers', so a group's smallest node is a
# customer.  Keys must lie between -2**61 and 2**61.
_PART = 1 << 62


def purchase_groups(spark: SparkSession, root: str, min_quantity: float = 50) -> DataFrame:
    """Groups of customers and parts linked by order lines of at least ``min_quantity``.

    ``kind, item_key, group_id``: one row per linked customer and part, with
    the smallest customer key of its group.
    """
    lines = read_table(spark, root, "lineitem").where(F.col("l_quantity") >= min_quantity)
    orders = read_table(spark, root, "orders")
    bought = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).where("o_custkey is not null and l_partkey is not null")
    edges = bought.select(F.lit(0).cast("long").alias("graph_id"), F.col("o_custkey").cast("long").alias("src"),
                          (F.col("l_partkey").cast("long") + F.lit(_PART)).alias("dst"))
    labels = connected_components(spark, edges, include_roots=True)
    is_part = F.col("node") > _PART // 2
    return labels.select(F.when(is_part, "part").otherwise("customer").alias("kind"),
                         F.when(is_part, F.col("node") - F.lit(_PART)).otherwise(F.col("node")).alias("item_key"),
                         F.col("component").alias("group_id"))
