"""Physical plans: built-in expressions only, filters and column pruning at the scan."""

import contextlib
import io

import pytest

from linkgraph.plans import graphs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_edge_scan_prunes_and_filters(spark, small):
    text = plan_text(graphs.one_round_pairs(spark, small))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in text
    assert "ReadSchema: struct<graph_id:bigint,src:bigint,dst:bigint>" in text


def test_labels_read_written_rounds(spark, small):
    text = plan_text(graphs.graph_components(spark, small))
    assert "edge_pairs.parquet" not in text
