"""Top-k rows per group without putting a whole group in one task.

``Window.partitionBy(group)`` sends every row of a group to one task, which
fails when one group holds a large share of the rows.  Ranking first inside
``buckets`` hash buckets of each group keeps at most ``k`` rows per bucket;
the top k of the group are among those survivors, so a second ranking over
at most ``k * buckets`` rows per group gives the exact answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order``)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (df.withColumn("_bucket", bucket)
                 .withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
