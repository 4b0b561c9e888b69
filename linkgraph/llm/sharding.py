"""Assign rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
table of ranges.  One more shard takes its even share of rows from all others,
and no row moves between the shards that were there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.session import join_path

# Jumps tried before the rare long tail is worked off.  A key makes ln(shards)
# jumps on average.
_JUMPS = 64
# Rows of a shard are numbered in so many blocks, each sorted by one task.
NUMBER_BLOCKS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type; null is a key like others."""
    seed = F.xxhash64(key)

    def jump(state: Column, step: Column) -> Column:
        # A uniform number in (0, 1] for this key and step decides how far it jumps.
        share = (F.shiftrightunsigned(F.xxhash64(seed, step), 33) + 1) / F.lit(float(1 << 31))
        following = F.floor((state["next"] + 1) / share)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), following.alias("next")))

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    first = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _JUMPS))), start, jump)
    if shards <= _JUMPS:
        return first["shard"].cast("int")
    rest = F.aggregate(F.sequence(F.lit(_JUMPS + 1), F.lit(shards)), first, jump)
    return F.when(first["next"] >= shards, first["shard"]).otherwise(rest["shard"]).cast("int")


def number_in_shards(rows: DataFrame, order: list[str], shard: str = "shard", slot: str = "slot",
                     blocks: int = NUMBER_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows fall into blocks by a hash of ``order``; blocks are counted first, so
    each block can be numbered by itself from the sum of those before it.
    Rows that are equal in ``order`` get neighbouring numbers in any order.
    """
    block = F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("_block")
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(shard, block).agg(F.count(F.lit(1)).alias("_rows"))
               .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(shard, "_block").orderBy(*order)
    return (rows.select("*", block).withColumn("_row", F.row_number().over(inside))
            .join(offsets, [shard, "_block"])
            .withColumn(slot, (F.col("_before") + F.col("_row") - 1).cast("long"))
            .drop("_block", "_row", "_before"))


def shard_rows(rows: DataFrame, key: str, shards: int, shard: str = "shard") -> DataFrame:
    """Add each row's shard; a column of the same name is replaced.

    Equal keys, null ones among them, share a shard.  An empty table stays empty.
    """
    return rows.withColumn(shard, jump_shard(F.col(key), shards))


def write_shards(rows: DataFrame, path: str, key: str, shards: int, pieces: int = 1) -> None:
    """Write one folder per shard, each in at most ``pieces`` files written side by side."""
    placed = shard_rows(rows, key, shards)
    piece = F.pmod(F.xxhash64(F.lit(1), key), F.lit(pieces))
    placed.repartition(shards * pieces, "shard", piece).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place all documents in shards by id, with each one's slot and its shard if one more is added."""
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = number_in_shards(shard_rows(sized, "doc_id", shards), ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                         jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
