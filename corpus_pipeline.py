"""Prepare a document table for training, from raw texts to shards.

Each stage takes the documents that the one before has kept, and its result is
written and read again, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.decontamination import remove_overlaps
from linkgraph.llm.language_id import keep_known_languages, train_language_model
from linkgraph.llm.mixing import mix_sources, word_count
from linkgraph.llm.near_duplicates import drop_near_duplicates
from linkgraph.llm.sharding import shard_rows
from linkgraph.session import join_path, scratch_dir

SHARDS = 24
MAX_REPEATS = 2.0


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs, train_language_model(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact or near copies."""
    return drop_near_duplicates(spark, docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    items = spark.read.parquet(join_path(sf_dir, "benchmark.parquet"))
    return remove_overlaps(spark, docs, items).withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that no source outweighs them as much as before."""
    mixed = mix_sources(spark, docs, word_count(), max_repeats=MAX_REPEATS)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return shard_rows(docs, "doc_id", SHARDS)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate tables go to the shared scratch folder."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    folder = scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
