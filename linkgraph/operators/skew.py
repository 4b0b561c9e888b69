"""Joins of rows with a value of their group, for groups of any size.

In a power-law graph one hub can be an endpoint of a large share of all
edges, and one file or log can hold most lines.  Values of such groups are
aggregated with a map-side combine and joined back.  The join also compares a
hash of the keys: neither side is partitioned by that, so Spark shuffles both
for the join, and adaptive execution can split a partition that one group
fills.  The plan is the same for all sizes and any number of large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_group``, which has at most one row per group of ``keys``."""
    spread = F.xxhash64(*keys)
    return (rows.withColumn("_spread", spread)
            .join(per_group.withColumn("_spread", spread), [*keys, "_spread"], how).drop("_spread"))
