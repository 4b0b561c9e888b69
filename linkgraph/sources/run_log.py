"""CSV run logs written by the timing scripts.

Lines arrive as ``log_file, line_no, value``.  Line 1 of a file is its
header and names the fields; five layouts exist (the second column is
``algo_type``, ``edge_per_node`` or ``nb_cores``; an optional trailing
``length`` or ``len_list``, which mean the same).  A run is a ``start`` row
followed by the steps of each round.

Each data line is split on commas and mapped to the header names of its own
file, so every layout parses with one plan.  A line is valid when it has as
many fields as the header, integer ``loop_counter`` and ``accum``, and an
``end_of_command`` in one of the two formats below (both UTC).  Blank lines
are dropped; other invalid lines are quarantined.

Run and step order: ``run_no`` counts the start rows of the file up to the
line (from 1) and ``seq`` is the 0-based position of the line in its run,
both over valid lines in ``line_no`` order.  Positions are computed in
blocks of lines (:mod:`linkgraph.operators.indexing`), so a huge file is not
numbered by a single task.

Logs are written in the same layout (:func:`write_run_logs`), so later runs can
be analysed beside earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.parsing import INTEGER_PATTERN
from linkgraph.operators.indexing import line_block, position_in_group
from linkgraph.operators.skew import join_groups

# The two timestamp layouts of end_of_command: local scripts and cluster runs.
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+0000$"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

RUN_LOG_COLUMNS = ["log_file", "run_no", "seq", "path", "filename", "algo_type", "edge_per_node",
                   "nb_cores", "loop_counter", "command", "end_of_command", "accum", "length"]


# The layout that logs are written in, and the steps of a round in order.
WRITTEN_FIELDS = ["filename", "algo_type", "loop_counter", "command", "end_of_command", "accum", "length"]
STEPS = ["start", "it_map", "it_groupby", "it_reduce", "ded_map", "ded_groupby", "ded_reduce"]


def parse_time(col) -> F.Column:
    """end_of_command in either layout as a timestamp, else null."""
    return (F.when(col.rlike(PLAIN_TIME_PATTERN), F.try_to_timestamp(col, F.lit(PLAIN_TIME_FORMAT)))
            .when(col.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(col, F.lit(ISO_TIME_FORMAT))))


def _int(text, dtype: str):
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_run_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw run-log lines into ``(run_log, quarantine)``.

    run_log has :data:`RUN_LOG_COLUMNS`; quarantine holds ``log_file,
    line_no, value, reason`` (reason ``no_header``, ``field_count`` or
    ``bad_value``).
    """
    lines = lines.withColumn("value", F.regexp_replace("value", r"\r+\z", ""))
    headers = (lines.where(F.col("line_no") == 1)
               .select("log_file", F.transform(F.split("value", ","), lambda c: F.trim(c)).alias("names")))
    per_file = lines.select("log_file").distinct().join(headers, "log_file", "left")
    body = lines.where((F.col("line_no") > 1) & F.col("value").rlike(r"[^\s]"))
    body = join_groups(body, per_file, ["log_file"]).withColumn("fields", F.split("value", ","))
    has_shape = F.col("names").isNotNull() & (F.size("fields") == F.size("names"))

    def field(name: str):
        # A name that the header repeats means its first column.
        place = F.array_position("names", name).cast("int")
        return F.when(has_shape & (place > 0), F.get("fields", place - 1))

    parsed = body.select(
        "log_file", "line_no", "value", has_shape.alias("has_shape"), "names",
        field("filename").alias("path"), field("algo_type").alias("algo_type"),
        _int(field("edge_per_node"), "int").alias("edge_per_node"),
        _int(field("nb_cores"), "int").alias("nb_cores"),
        _int(field("loop_counter"), "int").alias("loop_counter"),
        F.regexp_replace(field("command"), "-", "_").alias("command"),
        parse_time(field("end_of_command")).alias("end_of_command"),
        _int(field("accum"), "long").alias("accum"),
        _int(F.coalesce(field("length"), field("len_list")), "long").alias("length"))
    valid = (F.col("has_shape") & F.col("loop_counter").isNotNull() & F.col("accum").isNotNull()
             & F.col("end_of_command").isNotNull())
    reason = (F.when(F.col("names").isNull(), F.lit("no_header"))
              .when(~F.col("has_shape"), F.lit("field_count"))
              .otherwise(F.lit("bad_value")))
    quarantine = parsed.where(~valid).select("log_file", "line_no", "value", reason.alias("reason"))
    good = parsed.where(valid).drop("has_shape", "names", "value")
    good = position_in_group(good, ["log_file"], ["line_no"], line_block(F.col("line_no")),
                             name="_pos", flags={"run_no": F.col("command") == "start"})
    good = position_in_group(good, ["log_file", "run_no"], ["line_no"], line_block(F.col("line_no")),
                             name="_run_pos")
    run_log = good.select(
        "log_file", F.col("run_no").cast("int"), (F.col("_run_pos") - 1).cast("int").alias("seq"),
        "path", F.substring_index("path", "/", -1).alias("filename"), "algo_type", "edge_per_node",
        "nb_cores", "loop_counter", "command", "end_of_command", "accum", "length")
    return run_log, quarantine


def write_run_logs(log: DataFrame, out_dir: str, file_key: str, run_key: str) -> None:
    """Append run-log rows to ``out_dir`` as CSV files with a header, one for each value of ``file_key``.

    ``log`` holds :data:`WRITTEN_FIELDS`; the rows with one ``run_key`` are a
    run and stay together, in the order of rounds and steps.  Characters of a
    file name that the layout has no room for become underscores.
    """
    step = F.array_position(F.array(*map(F.lit, STEPS)), F.col("command"))
    text = {"filename": F.regexp_replace("filename", r"[,/\r\n]", "_"),
            "end_of_command": F.date_format("end_of_command", PLAIN_TIME_FORMAT)}
    order = [file_key, run_key, "loop_counter", step]
    (log.repartition(file_key).sortWithinPartitions(*order)
     .select(F.col(file_key).alias("_file"), *(text.get(name, F.col(name)).alias(name) for name in WRITTEN_FIELDS))
     .withColumnRenamed("_file", "log").write.mode("append").partitionBy("log")
     .csv(out_dir, header=True, quote="\0", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all log files under ``path``: ``log_file, line_no, value``."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("order"))
    return position_in_group(lines, ["log_file"], ["order"], F.col("start"), "line_no").select("log_file", "line_no", "value")
