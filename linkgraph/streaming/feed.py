"""The live edge feed as a Structured Streaming source.

The feed delivers edge events (``feed_id, graph_id, src, dst, event_time,
ingest_time``); a redelivery repeats a whole row and late or clock-skewed
rows are normal.  Nothing is dropped for lateness, so deduplication by
``feed_id`` keeps its keys in the state store for good (use the RocksDB
state store provider on a cluster, which keeps that state on disk).

Sinks are written with ``foreachBatch`` into ``batch=<id>`` partitions with
dynamic partition overwrite: replaying a batch after a failure rewrites the
same partition, and the stream checkpoint records which batches are done, so
a restarted query neither loses nor double counts a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from linkgraph.operators.components import connected_components
from linkgraph.session import find_paths, join_path, pin_utc, saved, scratch_dir

FEED_SCHEMA = StructType([
    StructField("feed_id", LongType(), True), StructField("graph_id", LongType(), True),
    StructField("src", LongType(), True), StructField("dst", LongType(), True),
    StructField("event_time", TimestampType(), True), StructField("ingest_time", TimestampType(), True),
])
FEED_COLUMNS = ["feed_id", "src", "dst", "event_time", "ingest_time"]
HUB = 2


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder (or glob) as a stream, in arrival (file) order.

    A batch takes all files that have arrived unless ``files_per_batch`` is given.
    """
    pin_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *partition_cols).parquet(path))


def run_stream(query_builder, checkpoint: str):
    """Start a query with ``availableNow`` and wait until the input is drained."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_dedup(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Deduplicate the feed by ``feed_id`` into ``edges`` and ``quarantine`` (null dst)."""
    deduped = feed_stream(spark, source, files_per_batch).dropDuplicates(["feed_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("dst").isNotNull()).select(*FEED_COLUMNS),
                     join_path(out_dir, "edges"), batch_id)
        write_batch(batch.where(F.col("dst").isNull()).select(*FEED_COLUMNS),
                     join_path(out_dir, "quarantine"), batch_id)
        batch.unpersist()

    run_stream(deduped.writeStream.foreachBatch(sink), join_path(out_dir, "_checkpoint"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink table at ``path`` with its ``batch`` column; empty before its first row is written."""
    schema += ", batch long"
    return spark.read.schema(schema).parquet(path) if find_paths(spark, path) else spark.createDataFrame([], schema)


def dedup_edges(spark: SparkSession, source: str, out_dir: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """One row per distinct feed id with a destination, after the whole feed has streamed."""
    out_dir = out_dir or scratch_dir(spark, "feed-dedup")
    run_dedup(spark, source, out_dir, files_per_batch)
    schema = "feed_id long, src long, dst long, event_time timestamp, ingest_time timestamp"
    return read_batches(spark, join_path(out_dir, "edges"), schema).drop("batch")


def run_degrees(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Running degree of every node, kept as streaming aggregation state."""
    deduped = feed_stream(spark, source, files_per_batch).dropDuplicates(["feed_id"]).where(F.col("dst").isNotNull())
    degrees = (deduped.select(F.explode(F.array("src", "dst")).alias("node"))
               .groupBy("node").agg(F.count(F.lit(1)).alias("degree")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, join_path(out_dir, "degrees"), batch_id)

    run_stream(degrees.writeStream.outputMode("update").foreachBatch(sink), join_path(out_dir, "_checkpoint"))


def current_degrees(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest degree of every node: degrees only grow, so the largest reported one."""
    updates = read_batches(spark, join_path(out_dir, "degrees"), "node long, degree long")
    return updates.groupBy("node").agg(F.max("degree").alias("degree"))


def run_hourly(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Per event-time hour: distinct deliveries, bad ones, hub edges and distinct nodes.

    Every event becomes one row for the delivery itself and one for each node
    it names.  Each is kept the first time it comes in its hour, so the counts
    follow from new rows alone and each batch writes the hours it changed.
    """
    hour = F.date_trunc("hour", "event_time").alias("window_start")
    delivery = F.struct("feed_id", F.lit(None).cast("long").alias("node"), F.col("dst").isNull().alias("bad"),
                        F.coalesce(F.col("src") == HUB, F.lit(False)).alias("hub"))

    def named(end: str) -> Column:
        return F.struct(F.lit(None).cast("long").alias("feed_id"), F.col(end).alias("node"),
                        F.lit(False).alias("bad"), F.lit(False).alias("hub"))

    rows = (feed_stream(spark, source, files_per_batch)
            .select(hour, F.inline(F.array(delivery, named("src"), named("dst"))))
            .where("feed_id is not null or node is not null")
            .dropDuplicates(["window_start", "feed_id", "node"]))
    hours = rows.groupBy("window_start").agg(
        F.count("feed_id").alias("edges"), F.count(F.when(F.col("bad"), 1)).alias("bad"),
        F.count(F.when(F.col("hub"), 1)).alias("hub_edges"), F.count("node").alias("nodes"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, join_path(out_dir, "hourly"), batch_id)

    run_stream(hours.writeStream.outputMode("update").foreachBatch(sink), join_path(out_dir, "_checkpoint"))


def current_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each hour window as last updated."""
    updates = read_batches(spark, join_path(out_dir, "hourly"),
                          "window_start timestamp, edges long, bad long, hub_edges long, nodes long")
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct("edges", "bad", "hub_edges", "nodes"),
                                                          "batch").alias("w"))
    return latest.select("window_start", "w.edges", "w.bad", "w.hub_edges", "w.nodes")


SNAPSHOT_EVERY = 16
_LABELS = "node long, component long"


def _state_after(spark: SparkSession, out_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The label state at the end of a batch: ``(nodes, moved)``, both ``node, component``.

    ``nodes`` gives each node the component it had when it was last written;
    ``moved`` gives components that have merged since then their present one.
    """
    snapshots = read_batches(spark, join_path(out_dir, "snapshots"), _LABELS)
    base = snapshots.where(F.col("batch") <= batch_id).agg(F.max("batch")).first()[0]
    base = -1 if base is None else base
    since = (F.col("batch") > base) & (F.col("batch") <= batch_id)
    first_labels = read_batches(spark, join_path(out_dir, "nodes"), _LABELS).where(since)
    moved = read_batches(spark, join_path(out_dir, "moved"), _LABELS).where(since & (F.col("batch") == batch_id))
    nodes = snapshots.where(F.col("batch") == base).unionByName(first_labels)
    return nodes.drop("batch"), moved.drop("batch")


def _present(nodes: DataFrame, moved: DataFrame) -> DataFrame:
    """Rows of ``nodes`` with their present component."""
    now = moved.select(F.col("node").alias("component"), F.col("component").alias("_now"))
    return nodes.join(now, "component", "left").select("node", F.coalesce("_now", "component").alias("component"))


def run_components(spark: SparkSession, source: str, out_dir: str, snapshot_every: int = SNAPSHOT_EVERY,
                   files_per_batch: int | None = None) -> None:
    """Keep component labels of the feed graph current, batch by batch.

    A batch labels a small graph: its new edges, with each node they name tied
    to that node's present component.  It writes the labels of nodes never seen
    before and, for components that merged, the one they now belong to; the
    members of those components are not touched, however many they are.  Every
    ``snapshot_every`` batches all present labels are written, and the list of
    merged components starts anew.
    """
    deduped = feed_stream(spark, source, files_per_batch).dropDuplicates(["feed_id"]).where(F.col("dst").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = saved(batch.select("src", "dst"), "feed-edges")
        nodes, moved = _state_after(spark, out_dir, batch_id - 1)
        named = new.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        known = saved(_present(nodes.join(named, "node", "left_semi"), moved), "feed-known")
        ties = known.unionByName(moved)
        graph = new.unionByName(ties.select(F.col("node").alias("src"), F.col("component").alias("dst")))
        labels = connected_components(spark, graph.select(F.lit(0).cast("long").alias("graph_id"), "src", "dst"),
                                      include_roots=True).select("node", "component")
        fresh = named.join(known, "node", "left_anti")
        write_batch(labels.join(fresh, "node", "left_semi"), join_path(out_dir, "nodes"), batch_id)
        merged = moved.select("node").unionByName(known.select(F.col("component").alias("node")))
        write_batch(labels.where(F.col("node") != F.col("component")).join(merged, "node", "left_semi"),
                     join_path(out_dir, "moved"), batch_id)
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            write_batch(_present(*_state_after(spark, out_dir, batch_id)), join_path(out_dir, "snapshots"), batch_id)

    run_stream(deduped.writeStream.foreachBatch(sink), join_path(out_dir, "_checkpoint"))


def current_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current label of every node, roots included."""
    done = find_paths(spark, join_path(out_dir, "_checkpoint", "commits", "[0-9]*"))
    last = max((int(path.rpartition("/")[2]) for path in done), default=-1)
    return _present(*_state_after(spark, out_dir, last))
