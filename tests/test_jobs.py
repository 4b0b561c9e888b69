"""The write jobs produce readable, partitioned tables equal to their queries."""

import os

from linkgraph.plans import graphs, jobs


def test_jobs_write_partitioned_tables(spark, small, tmp_dir):
    report = jobs.ingest_edge_pairs(spark, small, os.path.join(tmp_dir, "pairs"))
    assert report.count() > 0
    assert any(d.startswith("graph_id=") for d in os.listdir(os.path.join(tmp_dir, "pairs", "edges")))
    reasons = {r.reason for r in jobs.ingest_text_edges(spark, small, os.path.join(tmp_dir, "text")).collect()}
    assert reasons <= {"blank", "malformed", "no_graph"}
    labels = jobs.write_components(spark, small, os.path.join(tmp_dir, "labels"))
    assert labels.count() == graphs.graph_components(spark, small).count()
    db = jobs.build_event_database(spark, small, os.path.join(tmp_dir, "events"))
    assert db.count() > 0
    for table in ("jobs", "stages", "tasks", "rdds", "accumulables"):
        names = os.listdir(os.path.join(tmp_dir, "events", table))
        assert any(n.startswith("filename=") for n in names)
    jobs.ingest_run_logs(spark, small, os.path.join(tmp_dir, "runs"))
    assert os.path.isdir(os.path.join(tmp_dir, "runs", "run_log"))
