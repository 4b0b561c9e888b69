"""Queries over the live edge feed (``edge_feed``).

The streaming queries read the feed table as a file stream, run it to the
end of the available input and return the state of their sink.  Their state
and sinks live in a fresh folder under the cluster's checkpoint directory
unless a folder is given, which makes a stopped run resumable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.operators.components import connected_components
from linkgraph.operators.graph import G
from linkgraph.operators.growth import component_growth, merging_edges
from linkgraph.operators.skew import join_groups
from linkgraph.operators.topk import top_k_per_group
from linkgraph.session import saved, scratch_dir
from linkgraph.sources.tables import read_table, stream_path
from linkgraph.streaming import feed


def feed_dedup_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The feed deduplicated by feed id into an edge table; events without dst quarantined."""
    return feed.dedup_edges(spark, stream_path(root, "edge_feed"), out_dir)


def feed_components_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Component labels of the feed graph, kept current batch by batch (roots omitted)."""
    out_dir = out_dir or scratch_dir(spark, "feed-components")
    feed.run_components(spark, stream_path(root, "edge_feed"), out_dir)
    labels = feed.current_labels(spark, out_dir)
    return labels.where(F.col("node") != F.col("component")).select("node", "component")


def feed_hourly_edges(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per event-time hour: distinct deliveries, bad ones, hub edges and distinct nodes."""
    out_dir = out_dir or scratch_dir(spark, "feed-hourly")
    feed.run_hourly(spark, stream_path(root, "edge_feed"), out_dir)
    return feed.current_hourly(spark, out_dir)


def feed_hub_degrees(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Running degree of every feed node, as streaming state; the current top k."""
    out_dir = out_dir or scratch_dir(spark, "feed-degrees")
    feed.run_degrees(spark, stream_path(root, "edge_feed"), out_dir)
    degrees = feed.current_degrees(spark, out_dir).withColumn("_all", F.lit(0))
    top = top_k_per_group(degrees, ["_all"], [F.col("degree").desc(), F.col("node")], k)
    return top.select("rank", "node", "degree")


def distinct_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed id (any copy) with the number of times it was delivered."""
    rows = read_table(spark, root, "edge_feed")
    # Stored times carry no zone; they are UTC, and the session zone is UTC.
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.FEED_SCHEMA.fields])
    cols = [c for c in feed.FEED_SCHEMA.fieldNames() if c != "feed_id"]
    return typed.groupBy("feed_id").agg(*[F.first(c).alias(c) for c in cols],
                                        F.count(F.lit(1)).alias("copies"))


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: how late deliveries arrive, to choose a watermark."""
    d = distinct_deliveries(spark, root)
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")).cast("double") / 1e6
    return (d.withColumn("lag", lag).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
        F.count(F.when(F.col("lag") > 600, 1)).alias("over_10m"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("over_1h"),
        F.max("lag").alias("max_lag_s"), F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered")))


def feed_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edges of the feed graph: each feed id that has a destination, once."""
    return distinct_deliveries(spark, root).where(F.col("dst").isNotNull()).drop("copies")


def feed_merge_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed events that tied together nodes not connected before, in order of event time and feed id.

    ``both_known`` is true where each end was named by an earlier edge, so that
    the event joined two groups that were there already.
    """
    position = F.struct("event_time", "feed_id").alias("position")
    edges = saved(feed_edges(spark, root).select("src", "dst", position), "feed-edges")
    events = merging_edges(spark, edges).join(edges, "position")
    seen = edges.select("position", F.explode(F.array("src", "dst")).alias("node")).groupBy("node").agg(
        F.min("position").alias("first"))
    for end in ("src", "dst"):
        events = join_groups(events, seen.select(F.col("node").alias(end), F.col("first").alias(f"{end}_first")), [end])
    return events.select("position.feed_id", "src", "dst", "position.event_time",
                         (F.greatest("src_first", "dst_first") < F.col("position")).alias("both_known"))


def feed_group_changes(spark: SparkSession, root: str) -> DataFrame:
    """How the feed's connected groups change from week to week.

    Each week's edges are a graph of their own, and a group is named by its
    smallest node.  One row per week (by its Monday), group of the week before
    and group of this week, with the number of nodes that went from the one to
    the other; null where a node has no edge in that week.
    """
    edges = saved(feed_edges(spark, root).select(
        F.floor((F.unix_date(F.to_date("event_time")) + 3) / 7).alias(G), "src", "dst"), "weekly-edges")  # day 0 was a Thursday
    first, last = edges.agg(F.min(G), F.max(G)).first()
    groups = connected_components(spark, edges, include_roots=True)
    none = F.lit(None).cast("long")
    # Each group counts as this week's and as the one before next week's.
    sides = F.array(F.struct(F.col(G).alias("number"), none.alias("before"), F.col("component").alias("after")),
                    F.struct((F.col(G) + 1).alias("number"), F.col("component").alias("before"), none.alias("after")))
    nodes = (groups.select("node", F.inline(sides)).where(F.col("number").between((first or 0) + 1, last or 0))
             .groupBy("number", "node").agg(F.max("before").alias("group_before"), F.max("after").alias("group_after")))
    return nodes.groupBy(F.date_from_unix_date((F.col("number") * 7 - 3).cast("int")).alias("week"), "group_before", "group_after").agg(
        F.count(F.lit(1)).alias("nodes"))


def feed_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: cumulative nodes, components and largest component of the feed graph.

    A day adds the nodes first named on it, and every merge of n components
    takes n - 1 away.  Components never shrink, so the largest one is the
    largest formed so far.
    """
    edges = saved(feed_edges(spark, root).select("src", "dst", F.unix_date(F.to_date("event_time")).alias("date")),
                  "feed-edges")
    span = edges.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "day date, nodes long, components long, largest long")
    days = span["last"] - span["first"] + 1
    dated = edges.select("src", "dst", (F.col("date") - span["first"]).alias("step"))
    new = (dated.select("step", F.explode(F.array("src", "dst")).alias("node")).groupBy("node")
           .agg(F.min("step").alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias("new")))
    merges = component_growth(spark, dated, days).groupBy("step").agg(
        F.sum(F.col("parts") - 1).alias("merged"), F.max("size").alias("formed"))
    daily = (spark.range(days).withColumnRenamed("id", "step").join(new, "step", "left").join(merges, "step", "left")
             .fillna(0))
    # One row per day, so that one task can hold them all.
    so_far = Window.partitionBy(F.lit(0)).orderBy("step")
    nodes = F.sum("new").over(so_far)
    return daily.select(
        F.date_from_unix_date((F.col("step") + span["first"]).cast("int")).alias("day"), nodes.alias("nodes"),
        (nodes - F.sum("merged").over(so_far)).alias("components"),
        F.greatest(F.max("formed").over(so_far), F.least(nodes, F.lit(1))).cast("long").alias("largest"))
