"""Point-in-interval joins as equi-joins on buckets.

Spark has no interval join; a join on a coarse key (an application) plus a
``between`` condition puts every point and interval of one key in one task.
Here the value axis is cut into buckets of ``width``: each interval is
copied into every bucket it overlaps and each point goes to its own bucket,
so the join key is (keys, bucket) and the condition is checked within a
bucket only.  An interval spanning b buckets costs b rows; choose ``width``
near the typical interval length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(col: Column, width: int) -> Column:
    return F.floor(col.cast("double") / F.lit(float(width))).cast("long")


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], point: Column,
                  lo: Column, hi: Column, width: int) -> DataFrame:
    """Pairs (point row, interval row) with equal ``keys`` and ``lo <= point <= hi``.

    ``point``, ``lo`` and ``hi`` are numeric columns of the two inputs (cast
    timestamps with ``unix_micros`` first).  Intervals with ``hi < lo`` match
    nothing.  Column names of the two inputs other than ``keys`` must differ.
    """
    pts = points.withColumn("_p", point).withColumn("_b", _bucket(F.col("_p"), width))
    ivs = (intervals.withColumn("_lo", lo).withColumn("_hi", hi)
           .where(F.col("_hi") >= F.col("_lo"))
           .withColumn("_b", F.explode(F.sequence(_bucket(F.col("_lo"), width),
                                                   _bucket(F.col("_hi"), width)))))
    joined = pts.join(ivs, [*keys, "_b"], "inner")
    return (joined.where((F.col("_p") >= F.col("_lo")) & (F.col("_p") <= F.col("_hi")))
            .drop("_p", "_b", "_lo", "_hi"))
