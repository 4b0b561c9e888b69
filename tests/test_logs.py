"""Run-log and event-log parsing on hand-made lines."""

import json

from linkgraph.plans import event_logs
from linkgraph.sources import event_log as ev
from linkgraph.sources.run_log import parse_run_log

# Made-up run-log lines: two runs, both time layouts, a Scala step spelling,
# a cut line, a blank line and a bad number.
RUN_LINES = [
    ("a.csv", 1, "filename,algo_type,loop_counter,command,end_of_command,accum,len_list"),
    ("a.csv", 2, "data/ring_3.txt,min,0,start,2022-07-04 08:00:01.000001,0,0"),
    ("a.csv", 3, "data/ring_3.txt,min,1,it-map,2022-07-04 08:00:02.000000,0,10"),
    ("a.csv", 4, "data/ring_3.txt,min,1,ded_reduce,2022-07-04 08:00:04.500000,7,8"),
    ("a.csv", 5, "dbfs:/x/ring_3.txt,min,0,start,2022-08-09T10:20:30.100+0000,0,0"),
    ("a.csv", 6, "dbfs:/x/ring_3.txt,min,1,ded_reduce,2022-08-09T10:20:31.600+0000,0,8"),
    ("a.csv", 7, "dbfs:/x/ring_3.txt,min,2,ded_re"),
    ("a.csv", 8, "dbfs:/x/ring_3.txt,min,2,ded_reduce,2022-08-09T10:20:32.600+0000,abc,8"),
    ("a.csv", 9, ""),
    ("b.csv", 1, "filename,nb_cores,loop_counter,command,end_of_command,accum"),
    ("b.csv", 2, "../data/mesh_4.txt,2,0,start,2022-07-05 09:00:00.250000,0"),
]


def test_run_log_parse(spark):
    lines = spark.createDataFrame(RUN_LINES, "log_file string, line_no long, value string")
    log, quarantine = parse_run_log(lines)
    rows = {(r.log_file, r.run_no, r.seq): r for r in log.collect()}
    assert sorted(rows) == [("a.csv", 1, 0), ("a.csv", 1, 1), ("a.csv", 1, 2), ("a.csv", 2, 0),
                            ("a.csv", 2, 1), ("b.csv", 1, 0)]
    assert rows[("a.csv", 1, 1)].command == "it_map" and rows[("a.csv", 1, 1)].length == 10
    assert rows[("a.csv", 1, 2)].filename == "ring_3.txt"
    assert rows[("a.csv", 2, 1)].end_of_command.isoformat() == "2022-08-09T10:20:31.600000"
    assert rows[("b.csv", 1, 0)].nb_cores == 2 and rows[("b.csv", 1, 0)].algo_type is None
    assert {(r.line_no, r.reason) for r in quarantine.collect()} == {(7, "field_count"), (8, "bad_value")}


def event(kind, **fields):
    return json.dumps({"Event": kind, **fields})


def stage(sid, rdds, sub=0):
    return {"Stage ID": sid, "Stage Attempt ID": 0, "Stage Name": "s", "Number of Tasks": 1,
            "RDD Info": [{"RDD ID": r, "Name": n} for r, n in rdds], "Parent IDs": [],
            "Submission Time": sub, "Completion Time": sub + 1000}


def test_inputs_in_order_a_b_a(spark):
    # Made-up application: inputs read as A, B, A; the second A block is credited to B.
    names = {0: "dbfs:/g/A.txt", 1: "dbfs:/g/B.txt", 2: "dbfs:/g/A.txt"}
    lines = [event("SparkListenerApplicationStart", **{"App ID": "app-1", "Timestamp": 0})]
    for job in range(3):
        lines.append(event("SparkListenerJobStart", **{"Job ID": job, "Submission Time": job * 10_000,
                                                        "Stage IDs": [job], "Stage Infos": [stage(job, [])],
                                                        "Properties": {"spark.x": "1", "my.Token": "t"}}))
        lines.append(event("SparkListenerStageCompleted",
                           **{"Stage Info": stage(job, [(job * 2, names[job]), (job * 2 + 1, "PairwiseRDD")])}))
        lines.append(event("SparkListenerJobEnd", **{"Job ID": job, "Completion Time": job * 10_000 + 500,
                                                      "Job Result": {"Result": "JobSucceeded"}}))
    lines.append(event("SparkListenerSomethingNew"))
    lines.append('{"Event":"SparkListenerJobEnd","Job ID":9,"Compl')
    df = spark.createDataFrame([("log1", i + 1, v) for i, v in enumerate(lines)],
                               "log_path string, line_no long, value string")
    evs = ev.parse_events(df)
    files = {r.job_id: r.filename for r in event_logs.job_inputs_of(evs).collect()}
    assert files == {0: "A.txt", 1: "B.txt", 2: "B.txt"}
    reasons = {r.line_no: r.reason for r in ev.quarantine(evs).collect()}
    assert sorted(reasons.values()) == ["not_json", "unknown_type"]
    keys = {r.key for r in ev.properties(ev.jobs(evs, with_app_id=False)).collect()}
    assert keys == {"spark.x"}


def test_event_lines_are_whole_json_objects(spark):
    # Made-up lines: odd types keep the event, anything beside one object spoils the line.
    lines = ['{"Event": "SparkListenerJobEnd", "Job ID": "three", "Completion Time": 7}', '{"Event": 5}',
             '{"Event": "SparkListenerJobEnd"} more', '{"Event": "SparkListenerJobEnd"}{"Event": "x"}', "[1]", ""]
    df = spark.createDataFrame([("log", k, v) for k, v in enumerate(lines)], "log_path string, line_no long, value string")
    evs = ev.parse_events(df)
    assert [(r.job_id, r.completion_ms) for r in ev.job_ends(evs).collect()] == [(None, 7)]
    assert {r.line_no: r.reason for r in ev.quarantine(evs).collect()} == {
        1: "no_event", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json"}


def test_secrets_are_blanked_in_raw_lines(spark):
    # Made-up credentials, one in a line that was cut short.
    lines = ['{"a": "1", "my.Token": "abc", "b": 2}', '{"spark.password": "hal']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(ev.without_secrets(df.value)).collect()]
    assert not any(word in text for text in got for word in ("abc", "hal", "Token", "password"))
    assert '"b": 2' in got[0]


def test_run_log_headers_with_repeats_and_carriage_returns(spark):
    # Made-up logs: a header that names a field twice, and one with Windows line ends.
    head = "filename,algo_type,loop_counter,command,end_of_command,accum,length"
    row = "g.txt,min,0,start,2022-07-04 08:00:01.000001,0,5"
    lines = spark.createDataFrame([("a", 1, head + ",length"), ("a", 2, row + ",6"), ("b", 1, head + "\r"),
                                   ("b", 2, row + "\r"), ("b", 3, "\r")], "log_file string, line_no long, value string")
    log, quarantine = parse_run_log(lines)
    assert sorted((r.log_file, r.length) for r in log.collect()) == [("a", 5), ("b", 5)]
    assert quarantine.count() == 0


def test_duplicate_runs_found_exactly(spark, monkeypatch):
    from linkgraph.plans import run_logs

    # Made-up log: run 3 repeats run 1 exactly, run 2 differs in one accum.
    head = "filename,algo_type,loop_counter,command,end_of_command,accum"
    run = ["g.txt,min,0,start,2022-07-04 08:00:01.000001,0", "g.txt,min,1,ded_reduce,2022-07-04 08:00:04.500000,7"]
    other = ["g.txt,min,0,start,2022-07-04 08:00:01.000001,0", "g.txt,min,1,ded_reduce,2022-07-04 08:00:04.500000,8"]
    values = [head] + run + other + run
    lines = spark.createDataFrame([("c.csv", i + 1, v) for i, v in enumerate(values)],
                                  "log_file string, line_no long, value string")
    monkeypatch.setattr(run_logs, "read_table", lambda spark_, root, name: lines)
    got = sorted(tuple(r) for r in run_logs.duplicate_runs(spark, "unused").collect())
    assert got == [("c.csv", 3, 1)]
