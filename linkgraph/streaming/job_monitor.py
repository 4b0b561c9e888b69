"""State and progress of cluster jobs while their event logs are still being written.

Each batch of log lines is reduced to facts: jobs that started or ended,
completed stages, finished tasks counted per stage, and ended applications.
The facts are kept per batch and bucket of applications, and each batch writes
the monitor rows of the applications that it brought news of, from the facts in
their buckets.  A batch that is replayed after a stop
replaces its own facts, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import join_path
from linkgraph.sources import event_log as ev
from linkgraph.streaming.feed import read_batches, run_stream, write_batch

LP = ev.LP
FACTS = ("log_path string, kind string, id long, time timestamp, result string, stage_ids array<long>, "
         "done boolean, tasks long")
BUCKETS = 64
MONITOR = ("log_path string, job_id long, state string, submission_time timestamp, completion_time timestamp, "
           "planned_stages long, done_stages long, done_tasks long")


def job_facts(events: DataFrame) -> DataFrame:
    """What parsed events say about jobs, one row per fact, in the columns of ``FACTS``."""
    starts = ev.job_starts(events).select(
        LP, F.lit("start").alias("kind"), F.col("job_id").alias("id"),
        ev.epoch_millis_to_timestamp(F.col("submission_ms")).alias("time"), "stage_ids")
    ends = ev.job_ends(events).select(
        LP, F.lit("end").alias("kind"), F.col("job_id").alias("id"),
        ev.epoch_millis_to_timestamp(F.col("completion_ms")).alias("time"), "result")
    stages = ev.completed_stages(events).where(F.col("failure_reason").isNull()).select(
        LP, F.lit("stage").alias("kind"), F.col("stage_id").alias("id"), F.lit(True).alias("done"))
    lost = F.coalesce("failed", F.lit(False)) | F.coalesce("killed", F.lit(False))
    tasks = ev.task_ends(events).where(~lost).groupBy(LP, F.col("stage_id").alias("id")).agg(
        F.count(F.lit(1)).alias("tasks")).withColumn("kind", F.lit("stage"))
    closed = ev.of_type(events, "SparkListenerApplicationEnd").select(LP, F.lit("closed").alias("kind"))
    facts = starts
    for more in (ends, stages, tasks, closed):
        facts = facts.unionByName(more, allowMissingColumns=True)
    return facts


def job_progress(facts: DataFrame) -> DataFrame:
    """The monitor's row of every started job, from all facts about its application."""
    starts = facts.where("kind = 'start'").select(LP, F.col("id").alias("job_id"), F.col("time").alias("submission_time"),
                                                  F.array_distinct("stage_ids").alias("stage_ids"))
    ends = facts.where("kind = 'end'").select(LP, F.col("id").alias("job_id"), F.col("time").alias("completion_time"),
                                              F.coalesce("result", F.lit("")).alias("result"))
    closed = facts.where("kind = 'closed'").select(LP, F.lit(True).alias("closed")).distinct()
    stages = facts.where("kind = 'stage'").groupBy(LP, F.col("id").alias("stage_id")).agg(
        F.max("done").alias("done"), F.sum("tasks").alias("tasks"))
    progress = (starts.select(LP, "job_id", F.explode("stage_ids").alias("stage_id")).join(stages, [LP, "stage_id"])
                .groupBy(LP, "job_id").agg(F.count_if("done").alias("done_stages"), F.sum("tasks").alias("done_tasks")))
    state = (F.when(F.col("result") == "JobSucceeded", "succeeded").when(F.col("result").isNotNull(), "failed")
             .when(F.col("closed"), "abandoned").otherwise("running"))
    planned = F.when(F.col("stage_ids").isNull(), 0).otherwise(F.size("stage_ids"))
    return (starts.join(ends, [LP, "job_id"], "left").join(closed, LP, "left").join(progress, [LP, "job_id"], "left")
            .select(LP, "job_id", state.alias("state"), "submission_time", "completion_time",
                    planned.cast("long").alias("planned_stages"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("done_stages", "done_tasks"))))


def run_monitor(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Read new event-log lines and bring the monitor table up to date."""
    reader = spark.readStream.schema("log_path string, line_no long, value string")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    facts_dir = join_path(out_dir, "facts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = ev.store_events(batch, "applications", "jobs", "stages", "tasks")
        bucket = F.pmod(F.xxhash64(LP), F.lit(BUCKETS)).cast("int").alias("bucket")
        write_batch(job_facts(events).select("*", bucket), facts_dir, batch_id, ("bucket",))
        touched = [row["bucket"] for row in events.select(bucket).distinct().collect()]
        facts = read_batches(spark, facts_dir, f"{FACTS}, bucket int").where((F.col("batch") <= batch_id) & F.col("bucket").isin(touched))
        news = facts.where(F.col("batch") == batch_id).select(LP).distinct()
        write_batch(job_progress(facts.join(news, LP, "left_semi")), join_path(out_dir, "monitor"), batch_id)

    run_stream(reader.parquet(source).writeStream.foreachBatch(sink), join_path(out_dir, "_checkpoint"))


def current_jobs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each job as last updated."""
    updates = read_batches(spark, join_path(out_dir, "monitor"), MONITOR)
    values = [c for c in updates.columns if c not in (LP, "job_id", "batch")]
    return updates.groupBy(LP, "job_id").agg(F.max_by(F.struct(*values), "batch").alias("last")).select(
        LP, "job_id", "last.*")
