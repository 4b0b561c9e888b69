"""Analytics over the CSV run logs (``run_log_lines``).

Everything starts from the typed run log of :mod:`linkgraph.sources.run_log`.
Step durations are differenced within a run only, by joining each row to the
row before it on the unique key (log_file, run_no, seq), never by row
position across runs.  Configuration columns (filename, algo_type,
edge_per_node, nb_cores) group with nulls as their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.parsing import seconds_between
from linkgraph.operators.intervals import interval_join
from linkgraph.operators.skew import join_groups
from linkgraph.plans.event_logs import event_jobs
from linkgraph.session import saved
from linkgraph.sources import run_log as rl
from linkgraph.sources.edge_text import file_graphs
from linkgraph.sources.tables import read_table

CONFIG = ["filename", "algo_type", "edge_per_node", "nb_cores"]
RUN = ["log_file", "run_no"]
# Pipeline order of the six steps of a profiled round.
STEP_ORDER = rl.STEPS[1:]
# The three reducer variants compared by the study, in report order.
VARIANTS = ["sorted", "min", "zip"]
# Graph size table of the study: size in MiB -> (node id range, estimated edges).
GRAPH_SIZES = {
    10: (166950, 834754),
    20: (316202, 1581012),
    30: (466559, 2332796),
    40: (616617, 3083086),
    50: (764818, 3824094),
    60: (914619, 4573098),
    80: (1185489, 5927445),
}
# File names of generated graphs: graph_<size>M.txt or graph_<size>M_<edges per node>.txt.
GRAPH_NAME_PATTERN = r"^graph_([0-9]+)M(?:_([0-9]+))?\.txt$"
GRAPH_PREFIX_PATTERN = r"^graph_([0-9]+)M"


def run_log_of(spark: SparkSession, root: str) -> DataFrame:
    """The typed run log, parsed once and written, so that queries may read it several times."""
    return saved(rl.parse_run_log(read_table(spark, root, "run_log_lines"))[0], "run-log")


def run_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed run log of all header layouts, with run and step order."""
    return run_log_of(spark, root)


def run_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Run-log lines that are not valid rows, with file, line number and reason."""
    return rl.parse_run_log(read_table(spark, root, "run_log_lines"))[1]


def durations_of(log: DataFrame) -> DataFrame:
    """Every row but the start rows, with the seconds since the previous row of its run."""
    prev = log.select(*RUN, (F.col("seq") + 1).alias("seq"), F.col("end_of_command").alias("_prev"))
    return (log.where(F.col("seq") > 0).join(prev, [*RUN, "seq"], "inner")
            .withColumn("seconds", seconds_between(F.col("_prev"), F.col("end_of_command")))
            .drop("_prev"))


STEP_COLUMNS = ["log_file", "run_no", "seq", "filename", "algo_type", "edge_per_node", "nb_cores",
                "loop_counter", "command", "seconds"]


def step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each logged step took, differenced within its own run."""
    return durations_of(run_log_of(spark, root)).select(*STEP_COLUMNS)


def graph_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Size and density of each logged graph, read from its file name."""
    names = run_log_of(spark, root).select("filename").distinct()
    ok = F.col("filename").rlike(GRAPH_NAME_PATTERN)
    k = F.when(ok, F.regexp_extract("filename", GRAPH_NAME_PATTERN, 2)).try_cast("int")
    k = F.when(ok & (F.regexp_extract("filename", GRAPH_NAME_PATTERN, 2) != ""), k)
    return names.select(
        "filename", F.when(ok, F.regexp_extract("filename", GRAPH_NAME_PATTERN, 1)).try_cast("int").alias("size_mb"),
        k.alias("edges_per_node"), (k * 2).alias("mean_degree"))


def select_runs(spark: SparkSession, root: str, filename: str | None = None, algo_type: str | None = None,
                edge_per_node: int | None = None, nb_cores: int | None = None) -> DataFrame:
    """Run-log rows equal to every given parameter (absent ones match anything)."""
    log = run_log_of(spark, root)
    for col, value in (("filename", filename), ("algo_type", algo_type),
                       ("edge_per_node", edge_per_node), ("nb_cores", nb_cores)):
        if value is not None:
            log = log.where(F.col(col) == F.lit(value))
    return log.select(*rl.RUN_LOG_COLUMNS[:3], "filename", "algo_type", "edge_per_node", "nb_cores",
                      "loop_counter", "command", "end_of_command", "accum", "length")


def average_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Mean duration of the same step over repeated runs of one configuration."""
    return (durations_of(run_log_of(spark, root))
            .groupBy(*CONFIG, "loop_counter", "command")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("mean_s")))


def total_durations(spark: SparkSession, root: str) -> DataFrame:
    """Total logged seconds per graph and configuration."""
    return (durations_of(run_log_of(spark, root)).groupBy(*CONFIG)
            .agg(F.count_distinct(*RUN).alias("runs"), F.sum("seconds").alias("total_s"))
            .withColumn("mean_run_s", F.col("total_s") / F.col("runs")))


def iteration_durations_of(log: DataFrame) -> DataFrame:
    return (durations_of(log).groupBy(*CONFIG, "loop_counter")
            .agg(F.count_distinct(*RUN).alias("runs"), F.sum("seconds").alias("total_s")))


def iteration_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per round for each graph and configuration."""
    return iteration_durations_of(run_log_of(spark, root))


def step_totals_of(log: DataFrame) -> DataFrame:
    return (durations_of(log).groupBy(*CONFIG, "command")
            .agg(F.count(F.lit(1)).alias("steps"), F.sum("seconds").alias("total_s")))


def step_totals(spark: SparkSession, root: str) -> DataFrame:
    """Seconds spent in each named step per graph and configuration."""
    return step_totals_of(run_log_of(spark, root))


def step_means_of(log: DataFrame) -> DataFrame:
    return (durations_of(log).groupBy(*CONFIG, "command")
            .agg(F.count(F.lit(1)).alias("steps"), F.avg("seconds").alias("mean_s")))


def step_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean seconds of each named step per graph and configuration."""
    return step_means_of(run_log_of(spark, root))


def step_rank(col) -> F.Column:
    """1-6 for the six steps in pipeline order, 0 for anything else."""
    return F.array_position(F.array(*[F.lit(s) for s in STEP_ORDER]), col).cast("int")


def ordered_steps(spark: SparkSession, root: str) -> DataFrame:
    """Step totals with their rank in pipeline order."""
    totals = step_totals_of(run_log_of(spark, root))
    return totals.select(*CONFIG, "command", step_rank(F.col("command")).alias("step_rank"), "total_s")


def duration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per graph and round, the seconds of each reducer variant side by side."""
    it = iteration_durations_of(run_log_of(spark, root)).where(F.col("algo_type").isin(*VARIANTS))
    wide = it.groupBy("filename", "loop_counter").pivot("algo_type", VARIANTS).agg(F.sum("total_s"))
    return wide.select("filename", "loop_counter", *[F.col(v).alias(f"{v}_s") for v in VARIANTS])


def pairwise_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Ratio of step totals between every ordered pair of densities."""
    d = durations_of(run_log_of(spark, root)).where(F.col("edge_per_node").isNotNull())
    t = d.groupBy("command", "edge_per_node").agg(F.sum("seconds").alias("t"))
    a = t.select("command", F.col("edge_per_node").alias("a"), F.col("t").alias("ta"))
    b = t.select("command", F.col("edge_per_node").alias("b"), F.col("t").alias("tb"))
    return (a.join(b, "command", "inner").where(F.col("a") != F.col("b"))
            .select("command", "a", "b", F.when(F.col("tb") != 0, F.col("ta") / F.col("tb")).alias("ratio")))


def relative_of(log: DataFrame, baseline: str = "sorted") -> DataFrame:
    avg = (durations_of(log).groupBy(*CONFIG, "loop_counter", "command")
           .agg(F.avg("seconds").alias("mean_s")))
    s = (avg.where(F.col("algo_type").isNotNull())
         .groupBy("filename", "algo_type", "loop_counter", "command").agg(F.sum("mean_s").alias("seconds")))
    base = (s.where(F.col("algo_type") == F.lit(baseline))
            .select(F.col("filename").alias("_f"), F.col("loop_counter").alias("_l"),
                    F.col("command").alias("_c"), F.col("seconds").alias("_base")))
    on = [F.col("filename").eqNullSafe(F.col("_f")), F.col("loop_counter") == F.col("_l"),
          F.col("command") == F.col("_c")]
    return (s.join(base, on, "left")
            .select("filename", "algo_type", "loop_counter", "command", "seconds",
                    F.when(F.col("_base") != 0, F.col("seconds") / F.col("_base")).alias("ratio")))


def relative_to_baseline(spark: SparkSession, root: str, baseline: str = "sorted") -> DataFrame:
    """Each variant's step time over the baseline variant's at the same graph, round and step."""
    return relative_of(run_log_of(spark, root), baseline)


def relative_by_iteration(spark: SparkSession, root: str, baseline: str = "sorted") -> DataFrame:
    """Per round, the sum of the per-step ratios to the baseline (not a ratio of sums)."""
    rel = relative_of(run_log_of(spark, root), baseline)
    return (rel.groupBy("filename", "algo_type", "loop_counter")
            .agg(F.count("ratio").alias("steps"), F.sum("ratio").alias("ratio_sum")))


def shuffle_sizes(spark: SparkSession, root: str, phase: str = "it") -> DataFrame:
    """Per run and round: a phase's grouped output size and time beside its map size."""
    d = durations_of(run_log_of(spark, root))
    m, g = f"{phase}_map", f"{phase}_groupby"
    return (d.where(F.col("command").isin(m, g))
            .groupBy(*RUN, "loop_counter").agg(
                F.first("filename").alias("filename"),
                F.max(F.when(F.col("command") == m, F.col("length"))).alias("map_length"),
                F.max(F.when(F.col("command") == g, F.col("length"))).alias("groupby_length"),
                F.max(F.when(F.col("command") == g, F.col("seconds"))).alias("groupby_s"),
                F.count(F.when(F.col("command") == m, 1)).alias("_m"),
                F.count(F.when(F.col("command") == g, 1)).alias("_g"))
            .where((F.col("_m") > 0) & (F.col("_g") > 0)).drop("_m", "_g"))


def run_spans(log: DataFrame) -> DataFrame:
    """Per run: its configuration, start time, last row's time and latest time."""
    return (log.where(F.col("run_no") > 0).groupBy(*RUN).agg(
        F.min_by("filename", "seq").alias("filename"), F.min_by("algo_type", "seq").alias("algo_type"),
        F.min_by("end_of_command", "seq").alias("start_time"),
        F.max_by("end_of_command", "seq").alias("last_time"),
        F.max("end_of_command").alias("latest_time")))


def run_seconds(log: DataFrame) -> DataFrame:
    """Per run: seconds from its start row to its last row."""
    spans = run_spans(log)
    return spans.withColumn("seconds", seconds_between(F.col("start_time"), F.col("last_time")))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of run seconds on graph size per variant, evaluated at each whole size."""
    runs = run_seconds(run_log_of(spark, root))
    x = F.when(F.col("filename").rlike(GRAPH_NAME_PATTERN),
               F.regexp_extract("filename", GRAPH_NAME_PATTERN, 1)).try_cast("int")
    pts = runs.select("algo_type", x.alias("x"), "seconds").where(
        F.col("x").isNotNull() & F.col("algo_type").isNotNull())
    fits = (pts.groupBy("algo_type").agg(
        F.regr_slope("seconds", "x").alias("slope"), F.regr_intercept("seconds", "x").alias("intercept"),
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count_distinct("x").alias("nx"))
        .where(F.col("nx") >= 2))
    return fits.select("algo_type", F.explode(F.sequence("lo", "hi")).alias("x"), "slope", "intercept").select(
        "algo_type", F.col("x").cast("int"), "slope", "intercept",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"))


def _size_table(spark: SparkSession) -> DataFrame:
    rows = [(s, n, e) for s, (n, e) in GRAPH_SIZES.items()]
    return spark.createDataFrame(rows, "size_mb int, nodes long, edges long")


def sized_runs(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Runs of graphs in the size table, with their seconds and the graph's size."""
    size = F.regexp_extract("filename", GRAPH_PREFIX_PATTERN, 1).try_cast("int")
    runs = run_seconds(log).withColumn("size_mb", F.when(F.col("filename").rlike(GRAPH_PREFIX_PATTERN), size))
    return runs.join(F.broadcast(_size_table(spark)), "size_mb", "inner")


def _fits(runs: DataFrame) -> DataFrame:
    return (runs.where(F.col("algo_type").isNotNull()).groupBy("algo_type").agg(
        F.regr_slope("seconds", "edges").alias("slope"), F.regr_intercept("seconds", "edges").alias("intercept"),
        F.count_distinct("size_mb").alias("sizes"))
        .where(F.col("sizes") >= 2))


def scaling_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean run seconds per variant and graph size, with the variant's line against edges."""
    runs = sized_runs(spark, run_log_of(spark, root)).where(F.col("algo_type").isNotNull())
    per = runs.groupBy("algo_type", "size_mb", "nodes", "edges").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("total_s"))
    return (per.join(_fits(runs), "algo_type", "left")
            .select("algo_type", F.col("size_mb").cast("int"), "runs", "nodes", "edges", "total_s",
                    (F.col("intercept") + F.col("slope") * F.col("edges")).alias("fit_s")))


def runtime_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted run seconds of requested uniform graphs that were never written."""
    fits = _fits(sized_runs(spark, run_log_of(spark, root)))
    catalog = read_table(spark, root, "graph_catalog")
    with_pairs = read_table(spark, root, "edge_pairs").select("graph_id").distinct()
    with_lines = (file_graphs(read_table(spark, root, "edge_lines"), catalog)
                  .where(F.col("graph_id").isNotNull()).select("graph_id").distinct())
    size = F.regexp_extract("size_label", r"^([0-9]+)M$", 1).try_cast("int")
    targets = (catalog.where(F.col("kind") == "uniform").withColumn("size_mb", size)
               .join(F.broadcast(_size_table(spark)), "size_mb", "inner")
               .join(with_pairs, "graph_id", "left_anti").join(with_lines, "graph_id", "left_anti"))
    # One fitted line per variant: a handful of coefficients, attached as literals.
    lines = [F.struct(F.lit(r["algo_type"]).alias("algo_type"), F.lit(r["slope"]).cast("double").alias("slope"),
                      F.lit(r["intercept"]).cast("double").alias("intercept"))
             for r in fits.select("algo_type", "slope", "intercept").collect()]
    if not lines:
        lines_col = F.array().cast("array<struct<algo_type:string,slope:double,intercept:double>>")
    else:
        lines_col = F.array(*lines)
    return (targets.select(F.col("graph_id").cast("long"), "edges", F.inline(lines_col))
            .select("graph_id", "algo_type", "edges",
                    (F.col("intercept") + F.col("slope") * F.col("edges")).alias("predicted_s"),
                    (F.col("slope") * F.lit(1e6)).alias("slope_s_per_medge")))


def logged_counters(spark: SparkSession, root: str) -> DataFrame:
    """True counter and pair count of every logged round (tripled profiled counters undone)."""
    log = run_log_of(spark, root).where(F.col("loop_counter") >= 1)
    rounds = log.groupBy(*RUN, "loop_counter").agg(
        F.min_by("filename", "seq").alias("filename"), F.min_by("algo_type", "seq").alias("algo_type"),
        F.max(F.when(F.col("command") == "it_reduce", F.col("accum"))).alias("_it"),
        F.max(F.when(F.col("command") == "ded_reduce", F.col("accum"))).alias("_ded"),
        F.count(F.when(F.col("command") == "it_reduce", 1)).alias("_has_it"),
        F.max(F.when(F.col("command") == "ded_reduce", F.col("length"))).alias("pairs"))
    last = log.groupBy(*RUN).agg(F.max("loop_counter").alias("_last"))
    new_pairs = F.when(F.col("_has_it") > 0, F.col("_it")).otherwise(F.col("_ded"))
    return (rounds.join(last, RUN, "inner")
            .select(*RUN, "loop_counter", "filename", "algo_type", new_pairs.alias("new_pairs"), "pairs",
                    (F.col("loop_counter") == F.col("_last")).alias("last"),
                    (new_pairs == 0).alias("converged")))


DUPLICATE_FIELDS = ["path", "algo_type", "edge_per_node", "nb_cores", "loop_counter", "command",
                    "end_of_command", "accum", "length"]


def duplicate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose rows repeat an earlier run of the same file exactly.

    Each run gets an order-aware fingerprint (row count and two sums of
    per-row hashes that include ``seq``), computed with plain aggregates.
    Runs with equal fingerprints are then checked row by row against the
    lowest run of their group only, so no pairs of runs are enumerated.
    """
    log = run_log_of(spark, root)
    fields = [F.col(c) for c in DUPLICATE_FIELDS]
    h1 = F.xxhash64(F.col("seq"), *fields).cast("decimal(38,0)")
    h2 = F.hash(F.col("seq"), *fields).cast("decimal(38,0)")
    prints = log.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    first = (prints.groupBy("log_file", "rows", "h1", "h2").agg(F.min("run_no").alias("duplicate_of")))
    candidates = prints.join(first, ["log_file", "rows", "h1", "h2"], "inner").where(
        F.col("run_no") > F.col("duplicate_of")).select(*RUN, "duplicate_of", "rows")
    rows = log.select(*RUN, "seq", *DUPLICATE_FIELDS)
    mine = candidates.join(rows, RUN, "inner")
    ref = rows.select(F.col("log_file"), F.col("run_no").alias("duplicate_of"), "seq",
                      *[F.col(c).alias("_r_" + c) for c in DUPLICATE_FIELDS])
    same = mine.join(ref, ["log_file", "duplicate_of", "seq"], "inner")
    equal = F.lit(True)
    for c in DUPLICATE_FIELDS:
        equal = equal & F.col(c).eqNullSafe(F.col("_r_" + c))
    checked = (same.groupBy(*RUN, "duplicate_of", "rows")
               .agg(F.count(F.when(equal, 1)).alias("_same"))
               .where(F.col("_same") == F.col("rows")))
    return checked.select("log_file", "run_no", F.col("duplicate_of").cast("int"))


def slow_steps(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Steps slower than ``factor`` times their configuration's mean, or negative.

    Each step is joined to its group's mean on one string key made from the
    group columns (nulls included), through the hot-key split, since one
    configuration may hold a large share of all steps.
    """
    log = run_log_of(spark, root)
    keys = [*CONFIG, "command"]
    group_key = F.to_json(F.struct(*[F.col(k) for k in keys])).alias("_k")
    d = durations_of(log).withColumn("_k", group_key)
    means = step_means_of(log).select(group_key, "mean_s", "steps")
    joined = join_groups(d, means, ["_k"])
    kind = (F.when(F.col("seconds") < 0, F.lit("negative"))
            .when(F.col("seconds") > F.lit(factor) * F.col("mean_s"), F.lit("slow")))
    return (joined.select("log_file", "run_no", "seq", "command", "seconds", "mean_s", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def runs_for_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Cluster jobs matched to the logged runs whose time span holds their submission."""
    spans = run_spans(run_log_of(spark, root))
    jobs = event_jobs(spark, root).select("log_path", "job_id", "submission_time")
    hour = 3_600_000_000
    hits = interval_join(jobs, spans, [], F.unix_micros("submission_time"),
                         F.unix_micros("start_time"), F.unix_micros("latest_time"), hour)
    return hits.select("log_path", "job_id", "log_file", "run_no", "filename", "algo_type")


# Reference SQL (DuckDB dialect) for the run-log queries.

def _field(name: str) -> str:
    return (f"CASE WHEN names IS NOT NULL AND len(f) = len(names) AND list_contains(names, '{name}') "
            f"THEN f[list_position(names, '{name}')] END")


def _int_field(name: str, sql_type: str) -> str:
    x = _field(name)
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS {sql_type}) END"


_EOC = _field("end_of_command")

RUN_LOG_INGEST_SQL = f"""
WITH h AS (SELECT log_file, list_transform(string_split(trim(value), ','), lambda x: trim(x)) AS names
           FROM run_log_lines WHERE line_no = 1),
b AS (SELECT l.log_file, l.line_no, string_split(regexp_replace(l.value, '\\r$', ''), ',') AS f, h.names
      FROM run_log_lines l LEFT JOIN h USING (log_file) WHERE l.line_no > 1 AND trim(l.value) <> ''),
p AS (SELECT log_file, line_no, {_field("filename")} AS path, {_field("algo_type")} AS algo_type,
             {_int_field("edge_per_node", "INTEGER")} AS edge_per_node,
             {_int_field("nb_cores", "INTEGER")} AS nb_cores,
             {_int_field("loop_counter", "INTEGER")} AS loop_counter,
             replace({_field("command")}, '-', '_') AS command,
             CASE WHEN regexp_full_match({_EOC}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}')
                  THEN try_strptime({_EOC}, '%Y-%m-%d %H:%M:%S.%f')
                  WHEN regexp_full_match({_EOC}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}\\+0000')
                  THEN try_strptime(left({_EOC}, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS end_of_command,
             {_int_field("accum", "BIGINT")} AS accum,
             coalesce({_int_field("length", "BIGINT")}, {_int_field("len_list", "BIGINT")}) AS length,
             names IS NOT NULL AND len(f) = len(names) AS shaped
      FROM b),
v AS (SELECT *, sum(CASE WHEN command = 'start' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run_no
      FROM p WHERE shaped AND loop_counter IS NOT NULL AND accum IS NOT NULL AND end_of_command IS NOT NULL)
SELECT log_file, CAST(run_no AS INTEGER) AS run_no,
       CAST(row_number() OVER (PARTITION BY log_file, run_no ORDER BY line_no) - 1 AS INTEGER) AS seq,
       path, regexp_extract(path, '[^/]*$') AS filename, algo_type, edge_per_node, nb_cores, loop_counter,
       command, end_of_command, accum, length
FROM v
"""

STEP_DURATIONS_SQL = f"""
WITH r AS ({RUN_LOG_INGEST_SQL})
SELECT a.log_file, a.run_no, a.seq, a.filename, a.algo_type, a.edge_per_node, a.nb_cores, a.loop_counter,
       a.command, (epoch_us(a.end_of_command) - epoch_us(b.end_of_command)) / 1000000.0 AS seconds
FROM r a JOIN r b ON a.log_file = b.log_file AND a.run_no = b.run_no AND a.seq = b.seq + 1
"""

GRAPH_ATTRIBUTES_SQL = f"""
WITH n AS (SELECT DISTINCT filename FROM ({RUN_LOG_INGEST_SQL})),
m AS (SELECT filename, regexp_full_match(filename, 'graph_([0-9]+)M(_([0-9]+))?\\.txt') AS ok FROM n)
SELECT filename,
       CASE WHEN ok THEN try_cast(regexp_extract(filename, '^graph_([0-9]+)M', 1) AS INTEGER) END AS size_mb,
       CASE WHEN ok THEN try_cast(nullif(regexp_extract(filename, '^graph_[0-9]+M_([0-9]+)', 1), '') AS INTEGER) END
         AS edges_per_node,
       2 * CASE WHEN ok THEN try_cast(nullif(regexp_extract(filename, '^graph_[0-9]+M_([0-9]+)', 1), '') AS INTEGER) END
         AS mean_degree
FROM m
"""

AVERAGE_REPEATS_SQL = f"""
SELECT filename, algo_type, edge_per_node, nb_cores, loop_counter, command, count(*) AS runs, avg(seconds) AS mean_s
FROM ({STEP_DURATIONS_SQL}) GROUP BY ALL
"""

TOTAL_DURATIONS_SQL = f"""
SELECT filename, algo_type, edge_per_node, nb_cores, count(DISTINCT [log_file, CAST(run_no AS VARCHAR)]) AS runs,
       sum(seconds) AS total_s, sum(seconds) / count(DISTINCT [log_file, CAST(run_no AS VARCHAR)]) AS mean_run_s
FROM ({STEP_DURATIONS_SQL}) GROUP BY ALL
"""

ITERATION_DURATIONS_SQL = f"""
SELECT filename, algo_type, edge_per_node, nb_cores, loop_counter,
       count(DISTINCT [log_file, CAST(run_no AS VARCHAR)]) AS runs, sum(seconds) AS total_s
FROM ({STEP_DURATIONS_SQL}) GROUP BY ALL
"""

STEP_TOTALS_SQL = f"""
SELECT filename, algo_type, edge_per_node, nb_cores, command, count(*) AS steps, sum(seconds) AS total_s
FROM ({STEP_DURATIONS_SQL}) GROUP BY ALL
"""

STEP_MEANS_SQL = f"""
SELECT filename, algo_type, edge_per_node, nb_cores, command, count(*) AS steps, avg(seconds) AS mean_s
FROM ({STEP_DURATIONS_SQL}) GROUP BY ALL
"""

ORDERED_STEPS_SQL = f"""
SELECT filename, algo_type, edge_per_node, nb_cores, command,
       CAST(coalesce(list_position(['it_map', 'it_groupby', 'it_reduce', 'ded_map', 'ded_groupby', 'ded_reduce'],
                                   command), 0) AS INTEGER) AS step_rank, total_s
FROM ({STEP_TOTALS_SQL})
"""

LOGGED_COUNTERS_SQL = f"""
WITH r AS ({RUN_LOG_INGEST_SQL}),
g AS (SELECT log_file, run_no, loop_counter, arg_min(filename, seq) AS filename, arg_min(algo_type, seq) AS algo_type,
             max(accum) FILTER (WHERE command = 'it_reduce') AS it, count(*) FILTER (WHERE command = 'it_reduce') AS has_it,
             max(accum) FILTER (WHERE command = 'ded_reduce') AS ded,
             max(length) FILTER (WHERE command = 'ded_reduce') AS pairs
      FROM r WHERE loop_counter >= 1 GROUP BY log_file, run_no, loop_counter),
l AS (SELECT log_file, run_no, max(loop_counter) AS last_round FROM r WHERE loop_counter >= 1 GROUP BY ALL)
SELECT g.log_file, g.run_no, g.loop_counter, filename, algo_type,
       CASE WHEN has_it > 0 THEN it ELSE ded END AS new_pairs, pairs, g.loop_counter = l.last_round AS last,
       (CASE WHEN has_it > 0 THEN it ELSE ded END) = 0 AS converged
FROM g JOIN l USING (log_file, run_no)
"""

SLOW_STEPS_SQL = f"""
WITH d AS ({STEP_DURATIONS_SQL}),
m AS (SELECT filename, algo_type, edge_per_node, nb_cores, command, avg(seconds) AS mean_s FROM d GROUP BY ALL)
SELECT d.log_file, d.run_no, d.seq, d.command, d.seconds, m.mean_s,
       CASE WHEN d.seconds < 0 THEN 'negative' ELSE 'slow' END AS kind
FROM d JOIN m ON d.filename IS NOT DISTINCT FROM m.filename AND d.algo_type IS NOT DISTINCT FROM m.algo_type
             AND d.edge_per_node IS NOT DISTINCT FROM m.edge_per_node AND d.nb_cores IS NOT DISTINCT FROM m.nb_cores
             AND d.command IS NOT DISTINCT FROM m.command
WHERE d.seconds < 0 OR d.seconds > 3 * m.mean_s
"""

SHUFFLE_SIZES_SQL = f"""
WITH d AS ({STEP_DURATIONS_SQL}), r AS ({RUN_LOG_INGEST_SQL}),
x AS (SELECT d.*, r.length FROM d JOIN r USING (log_file, run_no, seq))
SELECT log_file, run_no, loop_counter, arg_min(filename, seq) AS filename,
       max(length) FILTER (WHERE command = 'it_map') AS map_length,
       max(length) FILTER (WHERE command = 'it_groupby') AS groupby_length,
       max(seconds) FILTER (WHERE command = 'it_groupby') AS groupby_s
FROM x WHERE command IN ('it_map', 'it_groupby') GROUP BY log_file, run_no, loop_counter
HAVING count(*) FILTER (WHERE command = 'it_map') > 0 AND count(*) FILTER (WHERE command = 'it_groupby') > 0
"""
