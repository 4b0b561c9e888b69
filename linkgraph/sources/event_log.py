"""Spark listener event logs: one JSON event per line.

Lines arrive as ``log_path, line_no, value``; one log path is one
application run (application ids can repeat across paths, so every key
includes ``log_path``).  Each line is parsed against an explicit
schema that covers the event types used here.  Field names contain spaces;
job properties are a string map (keys contain dots); accumulable
``Update``/``Value`` are read as text whatever their JSON type (a string's
text, a number's literal, a list or object as compact JSON).  A field of an
unexpected type is null and leaves the others as they are.  Whether a line is
one JSON object, with nothing after it, is judged apart from those types.

A query that reads events once parses them on the way.  One that reads them
several times has them stored first (:func:`store_events`): split by type, with
the fields of the parts it names, and never with the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType)

from linkgraph.functions.parsing import epoch_millis_to_timestamp, millis_diff_seconds
from linkgraph.operators.skew import join_groups
from linkgraph.session import scratch_dir

# Listener event types the tables are built from, as written in the logs.
KNOWN_EVENTS = [
    "SparkListenerLogStart",
    "SparkListenerApplicationStart",
    "SparkListenerApplicationEnd",
    "SparkListenerExecutorAdded",
    "SparkListenerJobStart",
    "SparkListenerJobEnd",
    "SparkListenerStageCompleted",
    "SparkListenerTaskEnd",
]

# Property keys that look like credentials are never exported.
SECRET_KEY_PATTERN = r"(?i)(token|secret|password)"


def _f(name: str, dtype) -> StructField:
    return StructField(name, dtype, True)


RDD_INFO = StructType([
    _f("RDD ID", LongType()), _f("Name", StringType()), _f("Callsite", StringType()),
    _f("Scope", StringType()), _f("Parent IDs", ArrayType(LongType())),
    _f("Storage Level", StructType([_f("Use Disk", BooleanType()), _f("Use Memory", BooleanType()),
                                    _f("Deserialized", BooleanType()), _f("Replication", IntegerType())])),
    _f("Barrier", BooleanType()), _f("Number of Partitions", LongType()),
    _f("Number of Cached Partitions", LongType()), _f("Memory Size", LongType()),
    _f("Disk Size", LongType()),
])

STAGE_INFO = StructType([
    _f("Stage ID", LongType()), _f("Stage Attempt ID", LongType()), _f("Stage Name", StringType()),
    _f("Number of Tasks", LongType()), _f("RDD Info", ArrayType(RDD_INFO)),
    _f("Parent IDs", ArrayType(LongType())), _f("Details", StringType()),
    _f("Submission Time", LongType()), _f("Completion Time", LongType()),
    _f("Failure Reason", StringType()),
])

ACCUMULABLE = StructType([
    _f("ID", LongType()), _f("Name", StringType()), _f("Update", StringType()),
    _f("Value", StringType()), _f("Internal", BooleanType()), _f("Count Failed Values", BooleanType()),
])

TASK_INFO = StructType([
    _f("Task ID", LongType()), _f("Index", LongType()), _f("Attempt", LongType()),
    _f("Launch Time", LongType()), _f("Executor ID", StringType()), _f("Host", StringType()),
    _f("Locality", StringType()), _f("Speculative", BooleanType()),
    _f("Getting Result Time", LongType()), _f("Finish Time", LongType()),
    _f("Failed", BooleanType()), _f("Killed", BooleanType()),
    _f("Accumulables", ArrayType(ACCUMULABLE)),
])

EVENT_SCHEMA = StructType([
    _f("Event", StringType()),
    _f("App ID", StringType()), _f("App Name", StringType()), _f("Timestamp", LongType()),
    _f("Job ID", LongType()), _f("Submission Time", LongType()), _f("Completion Time", LongType()),
    _f("Stage IDs", ArrayType(LongType())), _f("Stage Infos", ArrayType(STAGE_INFO)),
    _f("Properties", MapType(StringType(), StringType())),
    _f("Job Result", StructType([_f("Result", StringType())])),
    _f("Executor Info", StructType([_f("Total Cores", LongType())])),
    _f("Stage ID", LongType()), _f("Stage Attempt ID", LongType()), _f("Task Type", StringType()),
    _f("Task End Reason", StructType([_f("Reason", StringType()), _f("Class Name", StringType()),
                                      _f("Description", StringType()), _f("Kill Reason", StringType())])),
    _f("Task Info", TASK_INFO),
    _f("Stage Info", STAGE_INFO),
    _f("_corrupt", StringType()),
])

LP = "log_path"


def _inside(name: str, *fields: str) -> list[str]:
    return [f"{name}.{field}" for field in fields]


_STAGE_NAMES = ("Stage ID", "Stage Attempt ID", "Stage Name", "Number of Tasks")

# What a query can ask for: event types, and the fields that are read from them.
PARTS = {
    "applications": (["SparkListenerApplicationStart", "SparkListenerApplicationEnd"], ["App ID", "Timestamp"]),
    "executors": (["SparkListenerExecutorAdded"], ["Executor Info"]),
    "jobs": (["SparkListenerJobStart", "SparkListenerJobEnd"],
             ["Job ID", "Submission Time", "Completion Time", "Stage IDs", "Job Result"]),
    "job stages": (["SparkListenerJobStart"], _inside("Stage Infos", *_STAGE_NAMES)),
    "properties": (["SparkListenerJobStart"], ["Properties"]),
    "stages": (["SparkListenerStageCompleted"],
               _inside("Stage Info", *_STAGE_NAMES, "Submission Time", "Completion Time", "Failure Reason", "Parent IDs")),
    "rdds": (["SparkListenerStageCompleted"],
             _inside("Stage Info.RDD Info", "RDD ID", "Name", "Callsite", "Number of Partitions", "Parent IDs")),
    "tasks": (["SparkListenerTaskEnd"],
              ["Stage ID", "Stage Attempt ID", "Task End Reason",
               *_inside("Task Info", *(f for f in TASK_INFO.names if f != "Accumulables"))]),
    "accumulables": (["SparkListenerTaskEnd"], ["Task Info.Accumulables"]),
}


def _pick(schema: StructType, paths: list[str]) -> StructType:
    """The fields of a schema that dotted paths name, also inside arrays of structs."""
    picked = []
    for field in schema:
        inner = [path.partition(".")[2] for path in paths if path.partition(".")[0] == field.name]
        if inner and all(inner):
            nested = field.dataType.elementType if isinstance(field.dataType, ArrayType) else field.dataType
            nested = _pick(nested, inner)
            picked.append(_f(field.name, ArrayType(nested) if isinstance(field.dataType, ArrayType) else nested))
        elif inner:
            picked.append(field)
    return StructType(picked)


def parse_events(lines: DataFrame, *parts: str) -> DataFrame:
    """``log_path, line_no, value, is_object, event, e`` of every line.

    ``is_object`` tells whether the line is one JSON object, ``event`` is its
    type if that is a string, and ``e`` the parsed event struct without
    properties that look like credentials.  With :data:`PARTS` named, ``e``
    has only their fields.
    """
    # In brackets, anything after the object is an error or a second element.
    whole = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<Event variant>>")
    kind = F.get(F.col("whole"), F.lit(0))["Event"]
    is_string = F.schema_of_variant(kind) == "STRING"
    paths = [path for part in parts for path in PARTS[part][1]]
    schema = _pick(EVENT_SCHEMA, ["Event", "_corrupt", *paths]) if parts else EVENT_SCHEMA
    e = F.col("e")
    if "Properties" in schema.names:
        e = e.withField("Properties", F.map_filter(e["Properties"], lambda key, _: ~key.rlike(SECRET_KEY_PATTERN)))
    parsed = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return (lines.select(LP, "line_no", "value", whole.alias("whole"), parsed.alias("e"))
            .withColumn("is_object", F.coalesce((F.size("whole") == 1) & F.get("whole", F.lit(0)).isNotNull(), F.lit(False)))
            .select(LP, "line_no", "value", "is_object",
                    F.when(F.col("is_object") & is_string, F.try_variant_get(kind, "$", "string")).alias("event"),
                    e.dropFields("_corrupt").alias("e")))


def store_events(lines: DataFrame, *parts: str) -> DataFrame:
    """``log_path, line_no, event, e`` of the events that :data:`PARTS` need, written to the scratch folder.

    There is one folder per event type, so each later use reads its own events
    only.  Raw lines and properties that look like credentials are not written.
    """
    events = of_parts(parse_events(lines, *parts), *parts).select(LP, "line_no", "e", "event")
    path = scratch_dir(lines.sparkSession, "events")
    events.write.partitionBy("event").parquet(path)
    return lines.sparkSession.read.schema(events.schema).parquet(path)


def without_secrets(text: Column) -> Column:
    """A raw line with the values of credential-like keys blanked, also where it is cut short."""
    return F.regexp_replace(text, r'(?i)"[^"]*(?:token|secret|password)[^"]*(?:"\s*:\s*"?[^",}]*"?)?', '"removed"')


def is_json() -> Column:
    """True for lines that are one JSON object."""
    return F.col("is_object")


def of_type(events: DataFrame, name: str) -> DataFrame:
    """Readable events of one type."""
    return events.where(F.col("event") == F.lit(name))


def of_parts(events: DataFrame, *parts: str) -> DataFrame:
    """Readable events of the types that :data:`PARTS` need."""
    return events.where(F.col("event").isin(sorted({name for part in parts for name in PARTS[part][0]})))


def quarantine(events: DataFrame) -> DataFrame:
    """Unusable lines: ``log_path, line_no, reason, value``."""
    reason = (F.when(~is_json(), F.lit("not_json"))
              .when(F.col("event").isNull(), F.lit("no_event"))
              .when(~F.col("event").isin(*KNOWN_EVENTS), F.lit("unknown_type")))
    return (events.select(LP, "line_no", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def type_counts(events: DataFrame) -> DataFrame:
    """Per log and event name (null when unreadable): number of lines."""
    return events.groupBy(LP, "event").agg(F.count(F.lit(1)).alias("events"))


def applications(events: DataFrame) -> DataFrame:
    """Per log: app id, start and end time."""
    e = F.col("e")
    start = F.col("event") == "SparkListenerApplicationStart"
    end = F.col("event") == "SparkListenerApplicationEnd"
    return events.groupBy(LP).agg(
        F.min_by(F.when(start, e["App ID"]), F.when(start, F.col("line_no"))).alias("app_id"),
        F.min_by(F.when(start, e["Timestamp"]), F.when(start, F.col("line_no"))).alias("start_ms"),
        F.min_by(F.when(end, e["Timestamp"]), F.when(end, F.col("line_no"))).alias("end_ms"))


def _parsed(struct: Column, fields: StructType, names: dict[str, str]) -> list[Column]:
    """Fields of a parsed struct under other names, as far as they were parsed."""
    return [struct[name].alias(alias) for name, alias in names.items() if name in fields.names]


def job_starts(events: DataFrame) -> DataFrame:
    """Every job start; planned stages and properties only if they were parsed."""
    e = F.col("e")
    more = {"Stage Infos": "stage_infos", "Properties": "properties"}
    return of_type(events, "SparkListenerJobStart").select(
        LP, e["Job ID"].alias("job_id"), e["Submission Time"].alias("submission_ms"), e["Stage IDs"].alias("stage_ids"),
        *_parsed(e, events.schema["e"].dataType, more))


def job_ends(events: DataFrame) -> DataFrame:
    e = F.col("e")
    return of_type(events, "SparkListenerJobEnd").select(
        LP, e["Job ID"].alias("job_id"), e["Completion Time"].alias("completion_ms"),
        e["Job Result"]["Result"].alias("result"))


def jobs(events: DataFrame, with_app_id: bool = True) -> DataFrame:
    """Finished jobs: start joined to end on (log_path, job_id)."""
    starts = job_starts(events)
    out = starts.join(job_ends(events), [LP, "job_id"], "inner").select(
        LP, "job_id",
        epoch_millis_to_timestamp(F.col("submission_ms")).alias("submission_time"),
        epoch_millis_to_timestamp(F.col("completion_ms")).alias("completion_time"),
        millis_diff_seconds(F.col("submission_ms"), F.col("completion_ms")).alias("duration_s"),
        "result", "stage_ids", *(c for c in ("stage_infos", "properties") if c in starts.columns))
    if not with_app_id:
        return out
    # Every log of a finished job has a job start, so each of them gets a row here.
    logs = events.where(F.col("event").isin("SparkListenerApplicationStart", "SparkListenerJobStart"))
    return join_groups(out, applications(logs).select(LP, "app_id"), [LP])


def job_stages(finished_jobs: DataFrame) -> DataFrame:
    """One row per finished job and planned stage."""
    return finished_jobs.select(LP, "job_id", F.explode("stage_infos").alias("s")).select(
        LP, "job_id", F.col("s")["Stage ID"].alias("stage_id"),
        F.col("s")["Stage Attempt ID"].alias("stage_attempt"),
        F.col("s")["Stage Name"].alias("stage_name"),
        F.col("s")["Number of Tasks"].alias("num_tasks"))


def completed_stages(events: DataFrame) -> DataFrame:
    """Every completed stage attempt with its timing, and its RDD list if that was parsed."""
    s = F.col("e")["Stage Info"]
    return of_type(events, "SparkListenerStageCompleted").select(
        LP, s["Stage ID"].alias("stage_id"), s["Stage Attempt ID"].alias("stage_attempt"),
        s["Stage Name"].alias("stage_name"), s["Number of Tasks"].alias("num_tasks"),
        epoch_millis_to_timestamp(s["Submission Time"]).alias("submission_time"),
        epoch_millis_to_timestamp(s["Completion Time"]).alias("completion_time"),
        millis_diff_seconds(s["Submission Time"], s["Completion Time"]).alias("duration_s"),
        s["Failure Reason"].alias("failure_reason"), s["Parent IDs"].alias("parent_ids"),
        *_parsed(s, events.schema["e"].dataType["Stage Info"].dataType, {"RDD Info": "rdd_info"}))


def stages(completed: DataFrame, planned: DataFrame) -> DataFrame:
    """Completed stage attempts joined to the finished jobs that planned them."""
    return (completed.join(planned.select(LP, "job_id", "stage_id"), [LP, "stage_id"], "inner")
            .select(LP, "job_id", "stage_id", "stage_attempt", "stage_name", "num_tasks",
                    "submission_time", "completion_time", "duration_s", "failure_reason",
                    "parent_ids"))


def rdds(completed: DataFrame) -> DataFrame:
    """One row per completed stage attempt and RDD entry."""
    return completed.select(LP, "stage_id", "stage_attempt", F.explode("rdd_info").alias("r")).select(
        LP, "stage_id", "stage_attempt", F.col("r")["RDD ID"].alias("rdd_id"),
        F.col("r")["Name"].alias("name"), F.col("r")["Callsite"].alias("callsite"),
        F.col("r")["Number of Partitions"].alias("num_partitions"),
        F.col("r")["Parent IDs"].alias("parent_ids"))


def task_ends(events: DataFrame) -> DataFrame:
    """Every task-end event, flattened, with its list of accumulables if that was parsed."""
    e = F.col("e")
    t = e["Task Info"]
    r = e["Task End Reason"]
    return of_type(events, "SparkListenerTaskEnd").select(
        LP, t["Task ID"].alias("task_id"), e["Stage ID"].alias("stage_id"),
        e["Stage Attempt ID"].alias("stage_attempt"), t["Index"].alias("index"),
        t["Attempt"].alias("attempt"), t["Executor ID"].alias("executor_id"), t["Host"].alias("host"),
        t["Locality"].alias("locality"), t["Speculative"].alias("speculative"),
        t["Failed"].alias("failed"), t["Killed"].alias("killed"),
        epoch_millis_to_timestamp(t["Launch Time"]).alias("launch_time"),
        epoch_millis_to_timestamp(t["Finish Time"]).alias("finish_time"),
        millis_diff_seconds(t["Launch Time"], t["Finish Time"]).alias("duration_s"),
        r["Reason"].alias("end_reason"), r["Class Name"].alias("class_name"),
        F.coalesce(r["Description"], r["Kill Reason"]).alias("detail"),
        *_parsed(t, events.schema["e"].dataType["Task Info"].dataType, {"Accumulables": "accumulables"}))


TASK_COLUMNS = [LP, "task_id", "stage_id", "stage_attempt", "index", "attempt", "executor_id", "host",
                "locality", "speculative", "failed", "killed", "launch_time", "finish_time",
                "duration_s", "end_reason"]


def accumulables(tasks: DataFrame, *keep: str) -> DataFrame:
    """One row per task and accumulable update, with the task columns named in ``keep``."""
    return tasks.select(LP, "task_id", *keep, F.explode("accumulables").alias("a")).select(
        LP, "task_id", *keep, F.col("a")["ID"].alias("acc_id"), F.col("a")["Name"].alias("name"),
        F.col("a")["Update"].alias("update"), F.col("a")["Value"].alias("value"),
        F.col("a")["Internal"].alias("internal"))


def properties(finished_jobs: DataFrame) -> DataFrame:
    """Job properties in long form, secret-looking keys left out."""
    return (finished_jobs.select(LP, "job_id", F.explode("properties").alias("key", "value"))
            .where(~F.col("key").rlike(SECRET_KEY_PATTERN)))
