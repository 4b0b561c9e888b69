"""Count tokens exactly and answer totals for every context limit.

Documents are encoded once and counted by encoded length.  Suffix sums over
that histogram tell, for any limit, how many documents and tokens lie above it
and how many tokens remain when longer documents are cut.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.session import join_path, saved

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's makers split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neighbouring lengths that are summed by one task.
BLOCK = 1024


def count_tokens(documents: DataFrame, rank_file: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens; null and empty texts have none.

    ``rank_file`` is a byte-pair vocabulary in base64 and ranks, read here and
    sent to all tasks.  Marks of special tokens count as ordinary text.  A
    column of the same name is replaced.
    """
    with open(rank_file, "rb") as lines:
        shared = documents.sparkSession.sparkContext.broadcast(lines.read())
    keep = [f for f in documents.schema if f.name not in (text, tokens)]
    schema = T.StructType([*keep, T.StructField(tokens, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(value.as_py() or "")) for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), pa.array(sizes, pa.int64())],
                                             names=schema.names)

    return documents.mapInArrow(count, schema)


def length_histogram(counted: DataFrame, tokens: str = "n_tokens", block: int = BLOCK) -> DataFrame:
    """Totals for every encoded length that occurs.

    Per length: ``documents`` of that length; ``documents_from`` and
    ``tokens_from``, those of at least that length; ``truncated_tokens``, all
    tokens if each document is cut to this length; and ``share_up_to``, the
    share of documents that are no longer, from which quantiles follow.
    Lengths are summed in blocks, then the blocks' sums are added up.  An empty
    table gives no rows; rows with a null length don't count.
    """
    # Written, since it is read twice and the texts should be encoded only once.
    lengths = saved(counted.where(F.col(tokens).isNotNull()).groupBy(F.col(tokens).alias("length"))
                    .agg(F.count(F.lit(1)).alias("documents"))
                    .withColumn("part", F.floor(F.col("length") / block)), "length-histogram")
    size = F.col("length") * F.col("documents")
    longer = Window.orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lengths.groupBy("part").agg(F.sum("documents").alias("d"), F.sum(size).alias("t"))
              .select("part", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(Window.partitionBy()).alias("all_documents"),
                      F.sum("t").over(Window.partitionBy()).alias("all_tokens")))
    down = Window.partitionBy("part").orderBy(F.col("length").desc())
    summed = (lengths.withColumn("d", F.sum("documents").over(down)).withColumn("t", F.sum(size).over(down))
              .join(blocks, "part"))
    documents_from, tokens_from = F.col("d") + F.col("later_documents"), F.col("t") + F.col("later_tokens")
    return summed.select(
        "length", "documents", documents_from.alias("documents_from"), tokens_from.alias("tokens_from"),
        (F.col("all_tokens") - tokens_from + documents_from * F.col("length")).alias("truncated_tokens"),
        ((F.col("all_documents") - documents_from + F.col("documents")) / F.col("all_documents")).alias("share_up_to"))


def document_lengths(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of all documents under a public byte-pair vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("text")
    return length_histogram(count_tokens(documents, os.path.join(folder, RANK_FILE)))
