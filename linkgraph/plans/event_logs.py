"""Queries over cluster event logs (``listener_events``).

The relational tables (jobs, stages, tasks, RDDs, accumulables) are built
from one parse of the JSON lines; every join is keyed by ``log_path`` plus a
job, stage or task id, so the work spreads over many tasks even when one
application dominates.  Jobs are attributed to the input file they read by
the first-appearance rule of :func:`input_stage_ranges`.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkgraph.operators.indexing import line_block, position_in_group
from linkgraph.operators.intervals import interval_join
from linkgraph.session import join_path, pin_utc, saved, scratch_dir
from linkgraph.sources import event_log as ev
from linkgraph.sources.tables import read_table, stream_path
from linkgraph.streaming import job_monitor

LP = ev.LP
DEFAULT_INPUT_MARKER = "dbfs"
DEFAULT_FILENAME = "unknown"
# Stage ids per bucket of the range lookup that attributes jobs to inputs.
STAGE_BUCKET = 1024


JOB_PARTS = ("applications", "jobs")
STAGE_PARTS = ("jobs", "job stages", "stages")
INPUT_PARTS = (*JOB_PARTS, "job stages", "stages", "rdds")


def events(spark: SparkSession, root: str, *parts: str) -> DataFrame:
    """Parsed events with the fields of ``parts``, for queries that read them once: nothing is written."""
    return ev.parse_events(read_table(spark, root, "listener_events"), *parts)


def stored_events(spark: SparkSession, root: str, *parts: str, table: str = "listener_events") -> DataFrame:
    """Events with the fields of ``parts``, parsed once and written for queries that read them several times."""
    return ev.store_events(read_table(spark, root, table), *parts)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per log, how many events of each type (null: unreadable lines)."""
    return ev.type_counts(events(spark, root))


def event_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be used, with the reason."""
    return ev.quarantine(events(spark, root))


JOB_COLUMNS = [LP, "app_id", "job_id", "submission_time", "completion_time", "duration_s", "result",
               "stage_ids"]


def event_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Finished jobs: start joined to end, with duration and result."""
    return ev.jobs(stored_events(spark, root, *JOB_PARTS)).select(*JOB_COLUMNS)


def job_properties(spark: SparkSession, root: str) -> DataFrame:
    """Properties of finished jobs in long form, secret-looking keys dropped."""
    return ev.properties(ev.jobs(stored_events(spark, root, "jobs", "properties"), with_app_id=False))


def job_stages(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished job and stage it planned."""
    return ev.job_stages(ev.jobs(stored_events(spark, root, "jobs", "job stages"), with_app_id=False))


def stages_of(evs: DataFrame) -> DataFrame:
    planned = ev.job_stages(ev.jobs(evs, with_app_id=False))
    return ev.stages(ev.completed_stages(evs), planned)


def event_stages(spark: SparkSession, root: str) -> DataFrame:
    """Completed stage attempts joined to the finished jobs that planned them."""
    return stages_of(stored_events(spark, root, *STAGE_PARTS))


def event_rdds(spark: SparkSession, root: str) -> DataFrame:
    """The RDDs of every completed stage attempt."""
    return ev.rdds(ev.completed_stages(events(spark, root, "stages", "rdds")))


def event_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every finished task attempt."""
    return ev.task_ends(events(spark, root, "tasks")).select(*ev.TASK_COLUMNS)


def event_accumulables(spark: SparkSession, root: str) -> DataFrame:
    """Every accumulable update reported by a finished task."""
    return ev.accumulables(ev.task_ends(events(spark, root, "tasks", "accumulables")))


def ranges_of(evs: DataFrame, marker: str = DEFAULT_INPUT_MARKER) -> DataFrame:
    """Per log and input name: the stage range attributed to that input.

    For each RDD name containing ``marker``, the stage of its lowest RDD id
    starts its range; names are ordered by that stage, and a range ends one
    before the next name's start (the last at the log's largest completed
    stage).  A file read again later keeps only its first start, so its
    later block is credited to the file before it.  The window runs over the
    few input names of a log, never over its rows.
    """
    completed = ev.completed_stages(evs)
    rdd = ev.rdds(completed)
    firsts = (rdd.where(F.col("name").contains(marker))
              .groupBy(LP, F.col("name").alias("input_name"))
              .agg(F.min(F.struct("rdd_id", "stage_id"))["stage_id"].alias("first_stage")))
    last_stage = completed.groupBy(LP).agg(F.max("stage_id").alias("max_stage"))
    w = Window.partitionBy(LP).orderBy("first_stage", "input_name")
    return (firsts.join(last_stage, LP, "left")
            .select(LP, "input_name", "first_stage",
                    F.coalesce(F.lead("first_stage").over(w) - 1, F.col("max_stage")).alias("last_stage")))


def input_stage_ranges(spark: SparkSession, root: str, marker: str = DEFAULT_INPUT_MARKER) -> DataFrame:
    """Per log, the stage-id range attributed to each input file."""
    return ranges_of(stored_events(spark, root, "stages", "rdds"), marker)


def job_inputs_of(evs: DataFrame, default: str = DEFAULT_FILENAME,
                  marker: str = DEFAULT_INPUT_MARKER) -> DataFrame:
    """Finished jobs with the base name of the input file each one processed.

    A job's lowest completed stage is looked up in the ranges with a
    bucketed interval join (no task holds a whole log); of the ranges that
    hold it, the one that starts first wins.
    """
    finished = ev.jobs(evs)
    stages = stages_of(evs)
    lowest = stages.groupBy(LP, "job_id").agg(F.min("stage_id").alias("s"))
    ranges = ranges_of(evs, marker)
    hits = interval_join(lowest, ranges, [LP], F.col("s"), F.col("first_stage"), F.col("last_stage"),
                         STAGE_BUCKET)
    chosen = (hits.groupBy(LP, "job_id")
              .agg(F.min(F.struct("first_stage", "input_name"))["input_name"].alias("input_name")))
    return (finished.join(chosen, [LP, "job_id"], "left")
            .select(LP, "job_id", "submission_time", "completion_time", "duration_s", "result",
                    F.coalesce(F.substring_index("input_name", "/", -1), F.lit(default)).alias("filename"),
                    "app_id"))


JOB_INPUT_COLUMNS = [LP, "job_id", "submission_time", "completion_time", "duration_s", "result", "filename"]


def job_inputs(spark: SparkSession, root: str, default: str = DEFAULT_FILENAME) -> DataFrame:
    """Each finished job attributed to the input file it processed."""
    return job_inputs_of(stored_events(spark, root, *INPUT_PARTS), default).select(*JOB_INPUT_COLUMNS)


def event_log_database(spark: SparkSession, root: str) -> DataFrame:
    """The attributed jobs table of the event-log database (see :func:`write_event_database`)."""
    return job_inputs(spark, root)


TABLES = ("jobs", "stages", "tasks", "rdds", "accumulables")


def attributed_jobs(evs: DataFrame, default: str = DEFAULT_FILENAME, filename: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Finished jobs and their completed stages, both with the ``filename`` of the job's input; one input's if given."""
    jobs = job_inputs_of(evs, default).select(*JOB_INPUT_COLUMNS, "app_id")
    if filename is not None:
        jobs = jobs.where(F.col("filename") == filename)
    return jobs, stages_of(evs).join(jobs.select(LP, "job_id", "filename"), [LP, "job_id"])


def tables_by_input(evs: DataFrame, jobs: DataFrame, stages: DataFrame, default: str = DEFAULT_FILENAME, *,
                    every_stage: bool = True) -> dict[str, DataFrame]:
    """Jobs and their stages, tasks, RDDs and accumulables, each with the ``filename`` of its input.

    What a stage shared by jobs of two inputs did is part of both inputs'
    tables.  Stages of no finished job come under ``default``, or are left out
    without ``every_stage``.
    """
    stage_files = stages.select(LP, "stage_id", "filename").distinct()
    how = "left" if every_stage else "inner"
    tasks = ev.task_ends(evs).join(stage_files, [LP, "stage_id"], how)
    rdds = ev.rdds(ev.completed_stages(evs)).join(stage_files, [LP, "stage_id"], how)
    tables = jobs, stages, tasks.select(*ev.TASK_COLUMNS, "filename"), rdds, ev.accumulables(tasks, "filename")
    return {name: table.withColumn("filename", F.coalesce("filename", F.lit(default))) for name, table in zip(TABLES, tables)}


def _write_by_input(spark: SparkSession, root: str, out_dir: str, *, default: str = DEFAULT_FILENAME,
                    filename: str | None = None, every_stage: bool = True) -> None:
    """Write :func:`tables_by_input`, each table partitioned by input file."""
    evs = stored_events(spark, root, *INPUT_PARTS, "tasks", "accumulables")
    # All tables need these two, so they are made once.
    jobs, stages = (saved(table, "attributed") for table in attributed_jobs(evs, default, filename))
    for name, table in tables_by_input(evs, jobs, stages, default, every_stage=every_stage).items():
        table.write.partitionBy("filename").parquet(join_path(out_dir, name))


def write_event_database(spark: SparkSession, root: str, out_dir: str,
                         default: str = DEFAULT_FILENAME) -> dict[str, DataFrame]:
    """Write jobs, stages, tasks, RDDs, accumulables and the quarantine under ``out_dir``.

    All five tables carry the input file name of their job and are
    partitioned by it, so one file's tables are read by partition pruning.
    """
    _write_by_input(spark, root, out_dir, default=default)
    bad = ev.quarantine(events(spark, root))
    bad.withColumn("value", ev.without_secrets(F.col("value"))).write.parquet(join_path(out_dir, "quarantine"))
    return {name: read_event_table(spark, out_dir, name) for name in TABLES}


@cache
def _table_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The columns of the written tables, as they follow from the queries.

    So a table without rows can be read as well, and names of input files stay
    text whatever they look like.
    """
    evs = ev.parse_events(spark.createDataFrame([], "log_path string, line_no long, value string"))
    return {name: table.schema for name, table in tables_by_input(evs, *attributed_jobs(evs)).items()}


def read_event_table(spark: SparkSession, out_dir: str, name: str, filename: str | None = None) -> DataFrame:
    """Read one table of a written event database; with ``filename``, only that input file's partition."""
    table = spark.read.schema(_table_schemas(spark)[name]).parquet(join_path(out_dir, name))
    # The folder for an empty name reads as null.
    if filename is not None:
        table = table.where(F.col("filename") == filename if filename else F.col("filename").isNull())
    return table.withColumn("filename", F.coalesce("filename", F.lit("")))


def input_tables(spark: SparkSession, root: str, filename: str | None = None) -> DataFrame:
    """The tasks of every input file, found through its jobs' stages, with their job and number of accumulables.

    A stage that jobs of two files share puts its tasks under both.
    ``filename`` selects one file by its base name.
    """
    evs = stored_events(spark, root, *INPUT_PARTS, "tasks", "accumulables")
    jobs = job_inputs_of(evs).select(LP, "job_id", "filename")
    if filename is not None:
        jobs = jobs.where(F.col("filename") == filename)
    stage_job = (stages_of(evs).join(jobs, [LP, "job_id"]).groupBy("filename", LP, "stage_id")
                 .agg(F.min("job_id").alias("job_id")))
    reported = F.when(F.col("accumulables").isNull(), 0).otherwise(F.size("accumulables"))
    return (ev.task_ends(evs).select(LP, "task_id", "stage_id", "duration_s", reported.cast("long").alias("accumulables"))
            .join(stage_job, [LP, "stage_id"])
            .select("filename", LP, "task_id", "job_id", "stage_id", "duration_s", "accumulables"))


def write_input_tables(spark: SparkSession, root: str, out_dir: str, filename: str | None = None) -> None:
    """Write the jobs, stages, tasks, RDDs and accumulables of every input file, or of one, each file in its own folder."""
    _write_by_input(spark, root, out_dir, filename=filename, every_stage=False)


def app_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per application log: jobs, failures, unfinished jobs, tasks and busy time."""
    evs = stored_events(spark, root, *JOB_PARTS, "tasks")
    logs = read_table(spark, root, "listener_events").select(LP).distinct()
    apps = logs.join(ev.applications(ev.of_parts(evs, "applications")), LP, "left")
    started = ev.job_starts(evs).groupBy(LP).agg(F.count_distinct("job_id").alias("jobs_started"))
    finished = ev.jobs(evs, with_app_id=False).groupBy(LP).agg(
        F.count(F.lit(1)).alias("jobs_finished"),
        F.count(F.when(F.col("result") != "JobSucceeded", 1)).alias("jobs_failed"))
    tasks = ev.task_ends(evs).groupBy(LP).agg(
        F.count(F.lit(1)).alias("tasks"), F.count(F.when(F.col("failed"), 1)).alias("failed_tasks"),
        F.count(F.when(F.col("killed"), 1)).alias("killed_tasks"), F.sum("duration_s").alias("task_s"))
    out = apps.join(started, LP, "left").join(finished, LP, "left").join(tasks, LP, "left")

    def n(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        LP, "app_id", n("jobs_started"), n("jobs_finished"), n("jobs_failed"), n("tasks"),
        n("failed_tasks"), n("killed_tasks"), F.coalesce("task_s", F.lit(0.0)).alias("task_s"),
        ev.epoch_millis_to_timestamp(F.col("start_ms")).alias("start_time"),
        ev.epoch_millis_to_timestamp(F.col("end_ms")).alias("end_time"),
        F.col("end_ms").isNotNull().alias("complete"))


def stage_task_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per stage attempt: spread of successful task durations and the straggler ratio.

    The median is the lower middle value (a discrete percentile).
    """
    tasks = event_tasks(spark, root).where(~F.col("failed") & ~F.col("killed"))
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)")
    return (tasks.groupBy(LP, "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("tasks"), F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"), F.avg("duration_s").alias("mean_s"),
        lower_median.alias("median_s"))
        .withColumn("skew", F.when(F.col("median_s") != 0, F.col("max_s") / F.col("median_s"))))


def host_busy_time(spark: SparkSession, root: str) -> DataFrame:
    """Per application and host: task time and its share of the application's."""
    per_host = event_tasks(spark, root).groupBy(LP, "host").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("duration_s").alias("task_s"),
        F.count(F.when(F.col("failed"), 1)).alias("failed"))
    total = F.sum("task_s").over(Window.partitionBy(LP))
    return per_host.withColumn("share", F.when(total != 0, F.col("task_s") / total))


def peak_overlap(spans: DataFrame, group: str, block_ms: int = 1 << 16) -> DataFrame:
    """``group, peak``: the most ``[start_ms, end_ms)`` spans of a group that hold at one instant.

    The changes are summed per instant and then followed block by block, so
    no task holds more than the instants of one block of time.
    """
    changes = (spans.where("end_ms > start_ms")
               .select(group, F.inline(F.array(F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("change")),
                                               F.struct(F.col("end_ms").alias("at"), F.lit(-1).alias("change")))))
               .groupBy(group, "at").agg(F.sum("change").alias("change"))
               .withColumn("block", F.floor(F.col("at") / block_ms)))
    inside = Window.partitionBy(group, "block").orderBy("at")
    blocks = changes.withColumn("running", F.sum("change").over(inside)).groupBy(group, "block").agg(
        F.sum("change").alias("change"), F.max("running").alias("top"))
    so_far = F.sum("change").over(Window.partitionBy(group).orderBy("block"))
    return blocks.select(group, (so_far - F.col("change") + F.col("top")).alias("peak")).groupBy(group).agg(
        F.max("peak").alias("peak"))


def core_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per application: the cores it was given and how many of them its tasks ever kept busy."""
    evs = stored_events(spark, root, "executors", "tasks")
    given = ev.of_type(evs, "SparkListenerExecutorAdded").groupBy(LP).agg(
        F.sum(F.col("e")["Executor Info"]["Total Cores"]).alias("cores"))
    tasks = ev.task_ends(evs).where("launch_time is not null and finish_time is not null").select(
        LP, "duration_s", F.unix_millis("launch_time").alias("start_ms"), F.unix_millis("finish_time").alias("end_ms"))
    totals = tasks.groupBy(LP).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("duration_s").alias("task_s"),
        ((F.max("end_ms") - F.min("start_ms")) / 1000).alias("span_s"))
    room = F.col("cores") * F.col("span_s")
    return (totals.join(given, LP, "left").join(peak_overlap(tasks, LP), LP, "left")
            .select(LP, "cores", "tasks", "task_s", "span_s", F.coalesce("peak", F.lit(0)).alias("peak_tasks"),
                    F.when(room != 0, F.col("task_s") / room).alias("busy_share")))


def charge_time(tasks: DataFrame, group: str, block_ms: int = 1 << 16) -> DataFrame:
    """``group, file, wall_s, alone_s``: each group's busy time, shared out among the files of its tasks.

    ``tasks`` holds ``group, files, start_ms, end_ms``; ``files`` is an array of
    different names.  Every instant is shared equally among the tasks running
    then, and a task's share equally among its files.  ``alone_s`` is the time
    in which all running tasks had this one file only.

    The time between two changes counts ``1 / running tasks`` for each of them,
    so a task's share is the difference of two running sums.  These are made
    block by block, and no task holds more than the changes of one block.
    """
    tasks = tasks.where("end_ms > start_ms")
    names = tasks.select(group, F.explode("files").alias("file")).distinct()
    numbers = names.withColumn("number", F.row_number().over(Window.partitionBy(group).orderBy("file")).cast("long"))
    single = F.when(F.size("files") == 1, F.col("files")[0]).alias("file")
    marked = tasks.select(group, "start_ms", "end_ms", single).join(numbers, [group, "file"], "left").fillna(0, "number")
    # All running tasks have the same number if the sum of squares is as small as it can be.
    def change(time: str, sign: int) -> Column:
        number = F.col("number")
        return F.struct(F.col(time).alias("at"), F.lit(sign).alias("tasks"), (number * sign).alias("sum"), (number * number * sign).alias("squares"))

    counts = ["tasks", "sum", "squares"]
    changes = saved(marked.select(group, F.inline(F.array(change("start_ms", 1), change("end_ms", -1)))).groupBy(group, "at").agg(
        *(F.sum(c).alias(c) for c in counts)).withColumn("block", F.floor(F.col("at") / block_ms)), "task-changes")
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = changes.groupBy(group, "block").agg(F.min("at").alias("begin"), *(F.sum(c).alias(c) for c in counts)).select(
        group, "block", F.lead("begin").over(Window.partitionBy(group).orderBy("block")).alias("following"),
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in counts))
    inside = Window.partitionBy(group, "block").orderBy("at")
    running = changes.join(blocks, [group, "block"]).select(
        group, "block", "at", *((F.col(f"before_{c}") + F.sum(c).over(inside)).alias(c) for c in counts),
        (F.coalesce(F.lead("at").over(inside), F.col("following"), F.col("at")) - F.col("at")).alias("length"))
    running = saved(running.withColumn("part", F.when(F.col("tasks") > 0, F.col("length") / F.col("tasks")).otherwise(0.0)), "task-times")
    sums = running.groupBy(group, "block").agg(F.sum("part").alias("part")).select(
        group, "block", F.coalesce(F.sum("part").over(before), F.lit(0.0)).alias("earlier"))
    upto = inside.rowsBetween(Window.unboundedPreceding, -1)
    clock = saved(running.join(sums, [group, "block"]).select(
        group, "at", (F.col("earlier") + F.coalesce(F.sum("part").over(upto), F.lit(0.0))).alias("charged")), "charged-times")
    share = tasks.join(clock.withColumnsRenamed({"at": "start_ms", "charged": "from"}), [group, "start_ms"]).join(
        clock.withColumnsRenamed({"at": "end_ms", "charged": "to"}), [group, "end_ms"])
    wall = share.select(group, F.explode("files").alias("file"), ((F.col("to") - F.col("from")) / F.size("files")).alias("ms")).groupBy(
        group, "file").agg((F.sum("ms") / 1000).alias("wall_s"))
    alike = (F.col("tasks") > 0) & (F.col("sum") > 0) & (F.col("tasks") * F.col("squares") == F.col("sum") * F.col("sum"))
    alone = running.where(alike).groupBy(group, (F.col("sum") / F.col("tasks")).cast("long").alias("number")).agg(
        (F.sum("length") / 1000).alias("alone_s")).join(numbers, [group, "number"]).drop("number")
    return wall.join(alone, [group, "file"], "left").fillna(0.0, "alone_s")


def input_wall_time(spark: SparkSession, root: str) -> DataFrame:
    """Each application's running time charged to its input files, also where jobs of several files run side by side."""
    evs = stored_events(spark, root, *INPUT_PARTS, "tasks", table="shared_cluster_events")
    jobs = job_inputs_of(evs).select(LP, "job_id", "filename")
    planned = ev.job_stages(ev.jobs(evs, with_app_id=False)).select(LP, "job_id", "stage_id")
    files = planned.join(jobs, [LP, "job_id"]).groupBy(LP, "stage_id").agg(F.collect_set("filename").alias("files"))
    tasks = ev.task_ends(evs).select(LP, "stage_id", F.unix_millis("launch_time").alias("start_ms"), F.unix_millis("finish_time").alias("end_ms"))
    with_files = tasks.join(files, [LP, "stage_id"], "left").withColumn("files", F.coalesce("files", F.array(F.lit(DEFAULT_FILENAME))))
    return charge_time(saved(with_files, "task-files"), LP).withColumnRenamed("file", "filename")


def failed_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every failed or killed task with its end reason."""
    tasks = ev.task_ends(events(spark, root, "tasks"))
    return (tasks.where(F.col("failed") | F.col("killed"))
            .select(LP, "task_id", "stage_id", "stage_attempt", "host", "failed", "killed",
                    F.col("end_reason").alias("reason"), "class_name", "detail"))


def stage_retries(spark: SparkSession, root: str) -> DataFrame:
    """Stages that needed more than one attempt, with the first failure reason."""
    completed = ev.completed_stages(events(spark, root, "stages"))
    return (completed.groupBy(LP, "stage_id").agg(
        F.count_distinct("stage_attempt").alias("attempts"),
        F.count(F.when(F.col("failure_reason").isNotNull(), 1)).alias("failed_attempts"),
        F.min_by(F.col("failure_reason"),
                 F.when(F.col("failure_reason").isNotNull(), F.col("stage_attempt"))).alias("first_reason"),
        F.sum("duration_s").alias("total_s"))
        .where(F.col("attempts") > 1))


def stage_metric_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per stage attempt and metric name: summed integer accumulable updates."""
    tasks = ev.task_ends(events(spark, root, "tasks", "accumulables"))
    acc = (ev.accumulables(tasks, "stage_id", "stage_attempt").where(F.col("update").rlike(r"^-?[0-9]+$"))
           .withColumn("n", F.col("update").try_cast("long")).where(F.col("n").isNotNull()))
    return (acc.groupBy(LP, "stage_id", "stage_attempt", "name")
            .agg(F.sum("n").cast("long").alias("total"), F.count_distinct("task_id").alias("tasks")))


def job_time_by_input(spark: SparkSession, root: str) -> DataFrame:
    """Total finished-job seconds per input file across all applications."""
    return job_inputs(spark, root).groupBy("filename").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("result") != "JobSucceeded", 1)).alias("failed"),
        F.sum("duration_s").alias("job_s"), F.count_distinct(LP).alias("apps"))


def unfinished_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs that started but never ended, with planned and completed stage counts."""
    evs = stored_events(spark, root, "jobs", "stages")
    open_jobs = ev.job_starts(evs).join(ev.job_ends(evs), [LP, "job_id"], "left_anti")
    done = ev.completed_stages(evs).select(LP, "stage_id").distinct()
    planned = open_jobs.select(LP, "job_id", F.explode("stage_ids").alias("stage_id"))
    completed = (planned.join(done, [LP, "stage_id"], "left_semi")
                 .groupBy(LP, "job_id").agg(F.count_distinct("stage_id").alias("completed_stages")))
    return (open_jobs.join(completed, [LP, "job_id"], "left")
            .select(LP, "job_id", ev.epoch_millis_to_timestamp(F.col("submission_ms")).alias("submission_time"),
                    F.coalesce(F.size("stage_ids"), F.lit(0)).cast("long").alias("planned_stages"),
                    F.coalesce("completed_stages", F.lit(0)).cast("long").alias("completed_stages")))


def live_job_monitor(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """State and progress of every job, kept up to date as event-log lines stream in."""
    pin_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "job-monitor")
    job_monitor.run_monitor(spark, stream_path(root, "listener_events"), out_dir)
    return job_monitor.current_jobs(spark, out_dir)


DEFAULT_VARIANTS = ("sorted", "min", "zip")


def variant_labels_of(finished: DataFrame, offset: int = 0, block: int = 6,
                      variants: tuple[str, ...] = DEFAULT_VARIANTS) -> DataFrame:
    idx = F.floor((F.col("job_id") - F.lit(offset)) / F.lit(block)).cast("int")
    names = F.array(*[F.lit(v) for v in variants])
    return (finished.where((F.col("job_id") >= offset) & (F.col("job_id") < offset + block * len(variants)))
            .select(LP, "job_id", F.get(names, idx).alias("variant"), "duration_s"))


def variant_labels(spark: SparkSession, root: str, offset: int = 0, block: int = 6,
                   variants: tuple[str, ...] = DEFAULT_VARIANTS) -> DataFrame:
    """Jobs labelled with the reducer variant that ran them, by job-id blocks."""
    return variant_labels_of(ev.jobs(stored_events(spark, root, "jobs"), with_app_id=False), offset, block, variants)


def relative_times_of(spark: SparkSession, database: str, filename: str | None = None,
                      baseline: str = DEFAULT_VARIANTS[0]) -> DataFrame:
    """Jobs, stages and tasks of each variant beside the baseline's at the same position.

    ``database`` is a folder written by :func:`write_event_database`; with
    ``filename`` only that input's partitions are read.
    """
    group = [LP, "filename", "variant"]
    jobs = read_event_table(spark, database, "jobs", filename)
    labelled = variant_labels_of(jobs).join(jobs.select(LP, "job_id", "filename"), [LP, "job_id"])
    stages = read_event_table(spark, database, "stages", filename).join(
        labelled.select(*group, "job_id"), [LP, "filename", "job_id"])
    tasks = read_event_table(spark, database, "tasks", filename).join(
        stages.select(*group, "stage_id").distinct(), [LP, "filename", "stage_id"])

    def members(rows: DataFrame, level: str, *order: str) -> DataFrame:
        keys = [F.col(c).cast("long") for c in order] + [F.lit(0).cast("long")] * (3 - len(order))
        return rows.select(*group, F.lit(level).alias("level"), "duration_s",
                           *(key.alias(f"key{n}") for n, key in enumerate(keys)))

    everything = (members(labelled, "job", "job_id")
                  .unionByName(members(stages, "stage", "stage_id", "stage_attempt", "job_id"))
                  .unionByName(members(tasks, "task", "task_id")))
    placed = saved(position_in_group(everything, [*group, "level"], ["key0", "key1", "key2"],
                                     line_block(F.col("key0")), "position"), "variant-times")
    place = [LP, "filename", "level", "position"]
    base = placed.where(F.col("variant") == baseline).select(*place, F.col("duration_s").alias("base_s"))
    return placed.join(base, place, "left").select(
        *group, "level", "position", "duration_s",
        F.when(F.col("base_s") != 0, F.col("duration_s") / F.col("base_s")).alias("ratio"))


def variant_relative_times(spark: SparkSession, root: str, filename: str | None = None) -> DataFrame:
    """Write the event database and compare each reducer variant with the baseline from it."""
    database = scratch_dir(spark, "event-database")
    write_event_database(spark, root, database)
    return relative_times_of(spark, database, filename)


def variant_tasks(spark: SparkSession, root: str, offset: int = 0, block: int = 6,
                  variants: tuple[str, ...] = DEFAULT_VARIANTS) -> DataFrame:
    """Per log and variant: stages, tasks and task seconds, found through the jobs' stages."""
    evs = stored_events(spark, root, *STAGE_PARTS, "tasks")
    labels = variant_labels_of(ev.jobs(evs, with_app_id=False), offset, block, variants)
    stage_variant = (stages_of(evs).join(labels.select(LP, "job_id", "variant"), [LP, "job_id"], "inner")
                     .select(LP, "stage_id", "variant").distinct())
    tasks = ev.task_ends(evs).select(LP, "stage_id", "task_id", "duration_s")
    per_task = (tasks.join(stage_variant, [LP, "stage_id"], "inner")
                .groupBy(LP, "variant", "task_id").agg(F.first("duration_s").alias("duration_s")))
    stage_counts = stage_variant.groupBy(LP, "variant").agg(F.count(F.lit(1)).alias("stages"))
    task_counts = per_task.groupBy(LP, "variant").agg(F.count(F.lit(1)).alias("tasks"),
                                                      F.sum("duration_s").alias("task_s"))
    return (stage_counts.join(task_counts, [LP, "variant"], "left")
            .select(LP, "variant", "stages", F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"),
                    F.coalesce("task_s", F.lit(0.0)).alias("task_s")))


def variant_job_totals(spark: SparkSession, root: str, offset: int = 0, block: int = 6,
                       variants: tuple[str, ...] = DEFAULT_VARIANTS) -> DataFrame:
    """Per log and variant: number of jobs and their total seconds."""
    labels = variant_labels(spark, root, offset, block, variants)
    return labels.groupBy(LP, "variant").agg(F.count(F.lit(1)).alias("jobs"), F.sum("duration_s").alias("job_s"))


def task_locality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per application and locality level: tasks, speculative copies and task seconds."""
    return event_tasks(spark, root).groupBy(LP, "locality").agg(
        F.count(F.lit(1)).alias("tasks"), F.count(F.when(F.col("speculative"), 1)).alias("speculative"),
        F.sum("duration_s").alias("task_s"))


def round_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per application and input file: jobs, completed stage attempts and skipped stages."""
    evs = stored_events(spark, root, *INPUT_PARTS)
    jobs = job_inputs_of(evs).select(LP, "job_id", "filename")
    stage_rows = stages_of(evs)
    planned = ev.job_stages(ev.jobs(evs, with_app_id=False))
    attempts = (stage_rows.join(jobs, [LP, "job_id"], "inner")
                .groupBy(LP, "filename").agg(F.count(F.lit(1)).alias("stage_attempts")))
    skipped = (planned.join(stage_rows.select(LP, "job_id", "stage_id"), [LP, "job_id", "stage_id"], "left_anti")
               .join(jobs, [LP, "job_id"], "inner")
               .groupBy(LP, "filename").agg(F.count(F.lit(1)).alias("skipped_stages")))
    counts = jobs.groupBy(LP, "filename").agg(F.count(F.lit(1)).alias("jobs"))
    return (counts.join(attempts, [LP, "filename"], "left").join(skipped, [LP, "filename"], "left")
            .select(LP, "filename", "jobs",
                    F.coalesce("stage_attempts", F.lit(0)).cast("long").alias("stage_attempts"),
                    F.coalesce("skipped_stages", F.lit(0)).cast("long").alias("skipped_stages")))


# Reference SQL (DuckDB dialect) for the event-log queries.

_EVENTS_CTE = """
ev AS (SELECT log_path, line_no, value, value->>'$.Event' AS event FROM listener_events
       WHERE json_valid(value) AND json_type(value) = 'OBJECT')
"""

_JOBS_CTE = _EVENTS_CTE + """,
js AS (SELECT log_path, line_no, CAST(value->>'$."Job ID"' AS BIGINT) AS job_id,
              CAST(value->>'$."Submission Time"' AS BIGINT) AS sub,
              CAST(json_extract(value, '$."Stage IDs"') AS BIGINT[]) AS stage_ids, value
       FROM ev WHERE event = 'SparkListenerJobStart'),
je AS (SELECT log_path, CAST(value->>'$."Job ID"' AS BIGINT) AS job_id,
              CAST(value->>'$."Completion Time"' AS BIGINT) AS comp, value->>'$."Job Result".Result' AS result
       FROM ev WHERE event = 'SparkListenerJobEnd'),
apps AS (SELECT log_path, arg_min(value->>'$."App ID"', line_no) AS app_id FROM ev
         WHERE event = 'SparkListenerApplicationStart' GROUP BY log_path),
jobs AS (SELECT js.log_path, apps.app_id, js.job_id, make_timestamp(js.sub * 1000) AS submission_time,
                make_timestamp(je.comp * 1000) AS completion_time, (je.comp - js.sub) / 1000.0 AS duration_s,
                je.result, js.stage_ids, js.value
         FROM js JOIN je USING (log_path, job_id) LEFT JOIN apps USING (log_path)),
planned AS (SELECT jobs.log_path, jobs.job_id, CAST(s->>'$."Stage ID"' AS BIGINT) AS stage_id,
                   CAST(s->>'$."Stage Attempt ID"' AS BIGINT) AS stage_attempt, s->>'$."Stage Name"' AS stage_name,
                   CAST(s->>'$."Number of Tasks"' AS BIGINT) AS num_tasks
            FROM jobs, unnest(CAST(json_extract(jobs.value, '$."Stage Infos"') AS JSON[])) AS u(s)),
done AS (SELECT log_path, CAST(value->>'$."Stage Info"."Stage ID"' AS BIGINT) AS stage_id,
                CAST(value->>'$."Stage Info"."Stage Attempt ID"' AS BIGINT) AS stage_attempt,
                value->>'$."Stage Info"."Stage Name"' AS stage_name,
                CAST(value->>'$."Stage Info"."Number of Tasks"' AS BIGINT) AS num_tasks,
                CAST(value->>'$."Stage Info"."Submission Time"' AS BIGINT) AS sub,
                CAST(value->>'$."Stage Info"."Completion Time"' AS BIGINT) AS comp,
                value->>'$."Stage Info"."Failure Reason"' AS failure_reason,
                CAST(json_extract(value, '$."Stage Info"."Parent IDs"') AS BIGINT[]) AS parent_ids, value
         FROM ev WHERE event = 'SparkListenerStageCompleted'),
tasks AS (SELECT log_path, CAST(value->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
                 CAST(value->>'$."Stage ID"' AS BIGINT) AS stage_id,
                 CAST(value->>'$."Stage Attempt ID"' AS BIGINT) AS stage_attempt,
                 CAST(value->>'$."Task Info".Index' AS BIGINT) AS "index",
                 CAST(value->>'$."Task Info".Attempt' AS BIGINT) AS attempt,
                 value->>'$."Task Info"."Executor ID"' AS executor_id, value->>'$."Task Info".Host' AS host,
                 value->>'$."Task Info".Locality' AS locality,
                 CAST(value->>'$."Task Info".Speculative' AS BOOLEAN) AS speculative,
                 CAST(value->>'$."Task Info".Failed' AS BOOLEAN) AS failed,
                 CAST(value->>'$."Task Info".Killed' AS BOOLEAN) AS killed,
                 make_timestamp(CAST(value->>'$."Task Info"."Launch Time"' AS BIGINT) * 1000) AS launch_time,
                 make_timestamp(CAST(value->>'$."Task Info"."Finish Time"' AS BIGINT) * 1000) AS finish_time,
                 (CAST(value->>'$."Task Info"."Finish Time"' AS BIGINT)
                  - CAST(value->>'$."Task Info"."Launch Time"' AS BIGINT)) / 1000.0 AS duration_s,
                 value->>'$."Task End Reason".Reason' AS end_reason,
                 value->>'$."Task End Reason"."Class Name"' AS class_name,
                 coalesce(value->>'$."Task End Reason".Description',
                          value->>'$."Task End Reason"."Kill Reason"') AS detail, value
          FROM ev WHERE event = 'SparkListenerTaskEnd')
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT log_path,
       CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value->>'$.Event' END AS event,
       count(*) AS events
FROM listener_events GROUP BY ALL
"""

EVENT_LOG_QUARANTINE_SQL = """
WITH l AS (SELECT log_path, line_no, value,
                  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
           FROM listener_events),
r AS (SELECT log_path, line_no, value,
             CASE WHEN obj IS NULL THEN 'not_json'
                  WHEN obj->>'$.Event' IS NULL THEN 'no_event'
                  WHEN obj->>'$.Event' NOT IN ('SparkListenerLogStart', 'SparkListenerApplicationStart',
                       'SparkListenerApplicationEnd', 'SparkListenerExecutorAdded', 'SparkListenerJobStart',
                       'SparkListenerJobEnd', 'SparkListenerStageCompleted', 'SparkListenerTaskEnd')
                  THEN 'unknown_type' END AS reason
      FROM l)
SELECT log_path, line_no, reason, value FROM r WHERE reason IS NOT NULL
"""

EVENT_JOBS_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, app_id, job_id, submission_time, completion_time, duration_s, result, stage_ids FROM jobs
"""

JOB_STAGES_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, job_id, stage_id, stage_attempt, stage_name, num_tasks FROM planned
"""

EVENT_STAGES_SQL = f"""
WITH {_JOBS_CTE}
SELECT done.log_path, planned.job_id, done.stage_id, done.stage_attempt, done.stage_name, done.num_tasks,
       make_timestamp(done.sub * 1000) AS submission_time, make_timestamp(done.comp * 1000) AS completion_time,
       (done.comp - done.sub) / 1000.0 AS duration_s, done.failure_reason, done.parent_ids
FROM done JOIN planned ON done.log_path = planned.log_path AND done.stage_id = planned.stage_id
"""

_RDDS_CTE = """
rdd AS (SELECT log_path, stage_id, stage_attempt, CAST(r->>'$."RDD ID"' AS BIGINT) AS rdd_id, r->>'$.Name' AS name,
               r->>'$.Callsite' AS callsite, CAST(r->>'$."Number of Partitions"' AS BIGINT) AS num_partitions,
               CAST(json_extract(r, '$."Parent IDs"') AS BIGINT[]) AS parent_ids
        FROM done, unnest(CAST(json_extract(done.value, '$."Stage Info"."RDD Info"') AS JSON[])) AS u(r))
"""

_RANGES_CTE = """
firsts AS (SELECT log_path, name AS input_name, arg_min(stage_id, [rdd_id, stage_id]) AS first_stage
           FROM rdd WHERE contains(name, 'dbfs') GROUP BY log_path, name),
mx AS (SELECT log_path, max(stage_id) AS max_stage FROM done GROUP BY log_path),
ranges AS (SELECT f.log_path, f.input_name, f.first_stage,
                  coalesce(lead(f.first_stage) OVER (PARTITION BY f.log_path ORDER BY f.first_stage, f.input_name) - 1,
                           mx.max_stage) AS last_stage
           FROM firsts f LEFT JOIN mx USING (log_path))
"""

EVENT_RDDS_SQL = f"""
WITH {_JOBS_CTE}, {_RDDS_CTE}
SELECT * FROM rdd
"""

EVENT_TASKS_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, task_id, stage_id, stage_attempt, "index", attempt, executor_id, host, locality, speculative,
       failed, killed, launch_time, finish_time, duration_s, end_reason FROM tasks
"""

EVENT_ACCUMULABLES_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, task_id, CAST(a->>'$.ID' AS BIGINT) AS acc_id, a->>'$.Name' AS name,
       CASE WHEN json_type(a, '$.Update') = 'VARCHAR' THEN a->>'$.Update'
            ELSE CAST(json_extract(a, '$.Update') AS VARCHAR) END AS update,
       CASE WHEN json_type(a, '$.Value') = 'VARCHAR' THEN a->>'$.Value'
            ELSE CAST(json_extract(a, '$.Value') AS VARCHAR) END AS value,
       CAST(a->>'$.Internal' AS BOOLEAN) AS internal
FROM tasks, unnest(CAST(json_extract(tasks.value, '$."Task Info".Accumulables') AS JSON[])) AS u(a)
"""

FAILED_TASKS_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, task_id, stage_id, stage_attempt, host, failed, killed, end_reason AS reason, class_name, detail
FROM tasks WHERE failed OR killed
"""

TASK_LOCALITY_SUMMARY_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, locality, count(*) AS tasks, count(*) FILTER (WHERE speculative) AS speculative,
       sum(duration_s) AS task_s
FROM tasks GROUP BY log_path, locality
"""

HOST_BUSY_TIME_SQL = f"""
WITH {_JOBS_CTE},
h AS (SELECT log_path, host, count(*) AS tasks, sum(duration_s) AS task_s,
             count(*) FILTER (WHERE failed) AS failed FROM tasks GROUP BY log_path, host)
SELECT *, CASE WHEN sum(task_s) OVER (PARTITION BY log_path) <> 0
               THEN task_s / sum(task_s) OVER (PARTITION BY log_path) END AS share FROM h
"""

STAGE_TASK_SKEW_SQL = f"""
WITH {_JOBS_CTE},
s AS (SELECT log_path, stage_id, stage_attempt, count(*) AS tasks, min(duration_s) AS min_s,
             max(duration_s) AS max_s, avg(duration_s) AS mean_s,
             quantile_disc(duration_s, 0.5) AS median_s
      FROM tasks WHERE NOT failed AND NOT killed GROUP BY log_path, stage_id, stage_attempt)
SELECT *, CASE WHEN median_s <> 0 THEN max_s / median_s END AS skew FROM s
"""

STAGE_RETRIES_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, stage_id, count(DISTINCT stage_attempt) AS attempts,
       count(*) FILTER (WHERE failure_reason IS NOT NULL) AS failed_attempts,
       arg_min(failure_reason, stage_attempt) FILTER (WHERE failure_reason IS NOT NULL) AS first_reason,
       sum((comp - sub) / 1000.0) AS total_s
FROM done GROUP BY log_path, stage_id HAVING count(DISTINCT stage_attempt) > 1
"""

UNFINISHED_JOBS_SQL = f"""
WITH {_JOBS_CTE},
open_jobs AS (SELECT * FROM js WHERE NOT EXISTS (
    SELECT 1 FROM je WHERE je.log_path = js.log_path AND je.job_id = js.job_id))
SELECT o.log_path, o.job_id, make_timestamp(o.sub * 1000) AS submission_time,
       coalesce(len(o.stage_ids), 0) AS planned_stages,
       (SELECT count(DISTINCT x.sid) FROM (SELECT unnest(o.stage_ids) AS sid) x
        WHERE x.sid IN (SELECT d.stage_id FROM done d WHERE d.log_path = o.log_path)) AS completed_stages
FROM open_jobs o
"""

APP_SUMMARY_SQL = f"""
WITH {_JOBS_CTE},
logs AS (SELECT DISTINCT log_path FROM listener_events),
a AS (SELECT log_path, arg_min(value->>'$."App ID"', line_no) AS app_id,
             arg_min(CAST(value->>'$.Timestamp' AS BIGINT), line_no) AS start_ms
      FROM ev WHERE event = 'SparkListenerApplicationStart' GROUP BY log_path),
e AS (SELECT log_path, arg_min(CAST(value->>'$.Timestamp' AS BIGINT), line_no) AS end_ms
      FROM ev WHERE event = 'SparkListenerApplicationEnd' GROUP BY log_path),
st AS (SELECT log_path, count(DISTINCT job_id) AS jobs_started FROM js GROUP BY log_path),
fi AS (SELECT log_path, count(*) AS jobs_finished, count(*) FILTER (WHERE result <> 'JobSucceeded') AS jobs_failed
       FROM jobs GROUP BY log_path),
t AS (SELECT log_path, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
             count(*) FILTER (WHERE killed) AS killed_tasks, sum(duration_s) AS task_s FROM tasks GROUP BY log_path)
SELECT logs.log_path, a.app_id, coalesce(jobs_started, 0) AS jobs_started, coalesce(jobs_finished, 0) AS jobs_finished,
       coalesce(jobs_failed, 0) AS jobs_failed, coalesce(tasks, 0) AS tasks, coalesce(failed_tasks, 0) AS failed_tasks,
       coalesce(killed_tasks, 0) AS killed_tasks, coalesce(task_s, 0.0) AS task_s,
       make_timestamp(a.start_ms * 1000) AS start_time, make_timestamp(e.end_ms * 1000) AS end_time,
       e.end_ms IS NOT NULL AS complete
FROM logs LEFT JOIN a USING (log_path) LEFT JOIN e USING (log_path) LEFT JOIN st USING (log_path)
     LEFT JOIN fi USING (log_path) LEFT JOIN t USING (log_path)
"""

JOB_PROPERTIES_SQL = f"""
WITH {_JOBS_CTE}
SELECT log_path, job_id, k AS key, json_extract_string(value, '$."Properties"') ->> ('$."' || k || '"') AS value
FROM (SELECT log_path, job_id, value, unnest(json_keys(value, '$."Properties"')) AS k FROM jobs
      WHERE json_type(value, '$."Properties"') = 'OBJECT')
WHERE NOT regexp_matches(lower(k), 'token|secret|password')
"""

INPUT_STAGE_RANGES_SQL = f"""
WITH {_JOBS_CTE}, {_RDDS_CTE}, {_RANGES_CTE}
SELECT * FROM ranges
"""

JOB_INPUTS_SQL = f"""
WITH {_JOBS_CTE}, {_RDDS_CTE}, {_RANGES_CTE},
st AS (SELECT done.log_path, planned.job_id, done.stage_id
       FROM done JOIN planned ON done.log_path = planned.log_path AND done.stage_id = planned.stage_id),
low AS (SELECT log_path, job_id, min(stage_id) AS s FROM st GROUP BY log_path, job_id),
hit AS (SELECT low.log_path, low.job_id, arg_min(r.input_name, [r.first_stage]) AS input_name
        FROM low JOIN ranges r ON r.log_path = low.log_path AND low.s BETWEEN r.first_stage AND r.last_stage
        GROUP BY low.log_path, low.job_id)
SELECT jobs.log_path, jobs.job_id, submission_time, completion_time, duration_s, result,
       coalesce(regexp_extract(hit.input_name, '[^/]*$'), 'unknown') AS filename
FROM jobs LEFT JOIN hit USING (log_path, job_id)
"""

JOB_TIME_BY_INPUT_SQL = f"""
SELECT filename, count(*) AS jobs, count(*) FILTER (WHERE result <> 'JobSucceeded') AS failed,
       sum(duration_s) AS job_s, count(DISTINCT log_path) AS apps
FROM ({JOB_INPUTS_SQL}) GROUP BY filename
"""
