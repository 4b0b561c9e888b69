"""Mix sources to target weights by temperature.

A source's weight is its token share raised to an exponent and normalised.  An
exponent of 1 keeps the corpus as it is, 0 makes all sources equal; bisection
finds the one that meets a target entropy or a limit on repetition.  Weights
turn into whole rows through a random permutation of blocks: full rounds of a
source, then a prefix of the permutation up to its token budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.session import join_path, scratch_dir

# Blocks per source, each put in order by one task.
BLOCKS = 1024
# Exponents tried per pass over the source totals; each pass is worth five bisections.
_STEPS = 32


def solve_exponent(totals: DataFrame, *, entropy: float | None = None, max_repeats: float | None = None,
                   passes: int = 6) -> float:
    """The largest or smallest exponent in 0 to 1 that meets the target.

    ``entropy`` is a share (0 to 1) of the entropy of equal weights: the
    largest exponent whose weights reach it.  ``max_repeats`` bounds how often
    the rarest source is read when the most frequent one is read once: the
    smallest exponent within it.  Only one row of sums per pass reaches the driver.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    size = totals.agg(F.sum("tokens"), F.count(F.lit(1)), F.min("tokens"), F.max("tokens")).first()
    if not size[1] or size[2] == size[3]:
        return 1.0
    share = F.log(F.col("tokens") / size[0])
    low, high = 0.0, 1.0
    for _ in range(passes):
        tries = [low + (high - low) * k / _STEPS for k in range(1, _STEPS)]
        if entropy is not None:
            sums = totals.agg(*(F.sum(f(a)) for a in tries for f in (
                lambda a: F.exp(share * a), lambda a: F.exp(share * a) * share * a))).first()
            meets = [math.log(s) - t / s >= entropy * math.log(size[1]) for s, t in zip(sums[::2], sums[1::2])]
            met = sum(meets)  # entropy falls as the exponent grows
        else:
            # Weight per token is share ** (a - 1), so repeats differ by the ratio of totals to 1 - a.
            met = sum((size[3] / size[2]) ** (1 - a) > max_repeats for a in tries)
        low, high = [low, *tries, high][met:met + 2]
    return low if entropy is not None else high


def _keyed(rows: DataFrame, source: str, key: str) -> DataFrame:
    """Add a join key per source (null included), and each row's random place and its block."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mixture order"), F.col(key)), 1)
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    return rows.withColumns({"_source": name, "_draw": draw}).withColumn("_block", F.shiftright("_draw", 53))


def mix_sources(spark: SparkSession, rows: DataFrame, tokens: Column, *, source: str = "source",
                key: str = "doc_id", entropy: float | None = None, max_repeats: float | None = None,
                budget: float | None = None) -> DataFrame:
    """Add each source's ``weight`` in the mixture and how many ``copies`` of each row it takes.

    ``budget`` is the mixture's size in tokens; by default the smallest that
    keeps every row at least once.  A source that is not read in whole rounds
    takes the rows that come first in ``place``, a random order fixed by
    ``key``, up to the row that crosses its budget.

    Rows without a source are a source of their own.  Rows with equal keys
    share a place and are taken together.  A source without any tokens (null
    or empty texts) has weight 0 and is taken once.  New columns replace those
    of the same name.
    """
    rows = _keyed(rows.drop("weight", "copies", "place"), source, key)
    measured = rows.select("_source", "_block", "_draw", tokens.cast("long").alias("tokens"))
    folder = scratch_dir(spark, "mixing")
    measured.groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")).write.parquet(join_path(folder, "blocks"))
    blocks = spark.read.parquet(join_path(folder, "blocks"))
    totals = blocks.groupBy("_source").agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
    exponent = solve_exponent(totals, entropy=entropy, max_repeats=max_repeats)
    norm, needed = totals.agg(F.sum(F.pow("tokens", F.lit(exponent))),
                              F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    size = budget if budget is not None else (norm or 0) * (needed or 0)
    weight = F.pow("tokens", F.lit(exponent)) / F.lit(norm or 1.0)
    rounds = F.round(weight * F.lit(float(size)) / F.col("tokens"), 9)
    wanted = totals.select("_source", weight.alias("weight"), F.floor(rounds).alias("whole"),
                           ((rounds - F.floor(rounds)) * F.col("tokens")).alias("rest"))
    # The block in which a source's last round ends follows from the block totals;
    # only that block's rows are put in order to find the last place taken.
    upto = Window.partitionBy("_source").orderBy("_block")
    ends = (blocks.withColumn("upto", F.sum("tokens").over(upto)).join(wanted.where("rest > 0"), "_source")
            .where("upto >= rest and upto - tokens < rest")
            .select("_source", "_block", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    running = F.sum("tokens").over(Window.partitionBy("_source", "_block").orderBy("_draw"))
    last = (measured.join(ends, ["_source", "_block"]).withColumn("running", running)
            .where("running >= left").groupBy("_source").agg(F.min("_draw").alias("last")))
    wanted.join(last, "_source", "left").select("_source", "weight", "whole", "last").write.parquet(join_path(folder, "mixture"))
    # The rows' own columns may have the same names.
    helpers = {name: f"_mixture_{name}" for name in ("weight", "whole", "last")}
    mixture = spark.read.parquet(join_path(folder, "mixture")).withColumnsRenamed(helpers)
    partial = F.when(F.col("_draw") <= F.col("_mixture_last"), 1).otherwise(0)
    return (rows.join(mixture, "_source", "left")
            .withColumns({"weight": F.coalesce("_mixture_weight", F.lit(0.0)), "place": F.col("_draw"),
                          "copies": F.coalesce(F.col("_mixture_whole") + partial, F.lit(1)).cast("int")})
            .drop("_source", "_draw", "_block", *helpers.values()))


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def document_mixture(spark: SparkSession, data_dir: str, max_repeats: float = 2.0) -> DataFrame:
    """How often the mixture takes each document, with no source read over ``max_repeats`` times as often as another."""
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "source", "text")
    mixed = mix_sources(spark, documents, word_count(), max_repeats=max_repeats)
    return mixed.select("doc_id", "source", "weight", "copies", "place")
