"""Row positions within groups that stay balanced when one group is huge.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` puts a whole group
in one task.  Here the order is cut into blocks (any column that grows with
the order, such as ``line_no div 65536``): rows are counted per block, the
counts are summed into per-block offsets (one small window over blocks, not
rows), and rows are numbered inside their block only.  No task ever holds
more than one block of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


def line_block(col: Column, block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block of a positive integer ordering column (such as a line number)."""
    return F.floor(col / F.lit(block_rows)).cast("long")


def position_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      block: Column, name: str = "pos", flags: dict[str, Column] | None = None
                      ) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order_cols``.

    ``block`` must not decrease along the order within a group.  ``flags``
    maps output names to boolean columns; for each, a running count of the
    true rows up to and including the current row is added as well.
    """
    flags = flags or {}
    blocked = df.withColumn("_block", block)
    for fname, fcol in flags.items():
        blocked = blocked.withColumn("_f_" + fname, fcol.cast("long"))
    sums = [F.count(F.lit(1)).alias("_n")] + [F.sum("_f_" + f).alias("_s_" + f) for f in flags]
    per_block = blocked.groupBy(*group_cols, "_block").agg(*sums)
    over_blocks = (Window.partitionBy(*group_cols).orderBy("_block")
                   .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select(
        *group_cols, "_block",
        F.coalesce(F.sum("_n").over(over_blocks), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum("_s_" + f).over(over_blocks), F.lit(0)).alias("_off_" + f) for f in flags])
    inside = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = blocked.join(offsets, [*group_cols, "_block"], "inner")
    out = out.withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("long"))
    for f in flags:
        out = out.withColumn(f, (F.col("_off_" + f) + F.sum("_f_" + f).over(running)).cast("long"))
    drop = ["_block", "_off"] + ["_f_" + f for f in flags] + ["_off_" + f for f in flags]
    return out.drop(*drop)
