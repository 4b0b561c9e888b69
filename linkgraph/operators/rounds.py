"""Written tables that cut the lineage of iterative jobs and let them resume.

Each round of an iterative job is written as Parquet to its own folder under
one state folder.  A round counts as finished only when the writer's commit
marker (``_SUCCESS``) exists, so a job restarted with the same state folder
picks up after the last finished round instead of starting over.  A
half-written round is left as it is and written anew beside it.

The state folder defaults to a fresh folder under the cluster's checkpoint
directory (see :func:`linkgraph.session.scratch_dir`); pass a fixed folder to
make a job resumable across restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkgraph.session import find_paths, freed_shuffles, join_path, read_parquet_if_exists, remove_written, scratch_dir

# Rows with one number here lie in a folder of their own, which can be read and removed without the others.
SHARE = "share"
# A large table that is written in several runs: what each of them wrote, by its key.
Runs = dict[str, DataFrame]


def whole(table: Runs) -> DataFrame:
    return reduce(DataFrame.unionByName, table.values())


def share_of(table: Runs, share: int) -> DataFrame:
    return whole({key: rows.where(F.col(SHARE) == share) for key, rows in table.items()})


class RoundStore:
    """Folder of per-round tables for one iterative job."""

    def __init__(self, spark: SparkSession, state_dir: str | None = None, name: str = "rounds"):
        self.spark = spark
        # A fresh folder cannot hold finished rounds, so only a folder given
        # by the caller is probed for them.
        self.resumable = state_dir is not None
        self.dir = state_dir or scratch_dir(spark, name)
        self.written: dict[str, str] = {}

    def path(self, key: str) -> str:
        return join_path(self.dir, key)

    def load(self, key: str, schema: StructType | None = None) -> DataFrame | None:
        """The finished table ``key``, or None if it was never finished; only with a ``schema`` can it be one without rows."""
        if not self.resumable:
            return None
        done = find_paths(self.spark, join_path(self.path(key), "*", "_SUCCESS"))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(done[0].rpartition("/")[0]) if done else None

    def claim(self, rows: DataFrame) -> None:
        """Tie a resumable folder to its input; refuse one that belongs to other rows.

        The input is described by its row count and the sum and exclusive or
        of its row hashes, so the order of rows doesn't matter.
        """
        if not self.resumable:
            return
        row = F.xxhash64(*rows.columns)
        now = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).cast("string").alias("total"),
                       F.bit_xor(row).alias("mixed"))
        before = read_parquet_if_exists(self.spark, self.path("input"))
        if before is None:
            now.coalesce(1).write.parquet(self.path("input"))
        elif before.first() != now.first():
            raise ValueError(f"{self.dir} holds the state of a run over other data")

    def save(self, df: DataFrame, key: str) -> DataFrame:
        """Write ``df`` as table ``key``, mark it finished and read it back."""
        attempt = join_path(self.path(key), uuid.uuid4().hex[:8])
        with freed_shuffles(self.spark):
            df.write.partitionBy([name for name in df.columns if name == SHARE]).parquet(attempt, compression="zstd")
        self.written[key] = attempt
        return self.spark.read.schema(df.schema).parquet(attempt)

    def save_runs(self, key: str, build: Callable[[int], DataFrame], shares: int, *spent: Runs) -> Runs:
        """Table ``key`` written in one run for each share of what it is built from.

        So only the shuffle files of one run are on disk at a time, and each run
        removes its share of the ``spent`` tables, which nothing else reads.
        """
        runs = {}
        for share in range(shares):
            name, rows = key if shares == 1 else join_path(key, str(share)), build(share)
            done = self.load(name, rows.schema)
            runs[name] = done if done is not None else self.save(rows, name)
            for old in (name for table in spent for name in table):
                self.drop(old, share if share < shares - 1 else None)
        return runs

    def drop(self, key: str, share: int | None = None) -> None:
        """Remove table ``key``, or one share of it, if this job wrote it and no later run can resume from it."""
        if not self.resumable and key in self.written:
            path = self.written.pop(key) if share is None else join_path(self.written[key], f"{SHARE}={share}")
            remove_written(self.spark, path)

    def save_observed(self, df: DataFrame, key: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
        """Write ``df`` like :meth:`save` and return aggregates observed while writing.

        The metrics are computed by the write job itself (an ``Observation``),
        so they cost no extra pass over the data.
        """
        obs = Observation(f"{key}-{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, *[col.alias(name) for name, col in metrics.items()])
        saved = self.save(observed, key)
        values = obs.get
        return saved, {name: values.get(name) for name in metrics}

    def load_observed(self, key: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict] | None:
        """A finished table with the same aggregates :meth:`save_observed` gives."""
        done = self.load(key)
        if done is None:
            return None
        row = done.agg(*[col.alias(name) for name, col in metrics.items()]).first()
        return done, {name: row[name] for name in metrics}

    def load_or_save(self, key: str, build) -> DataFrame:
        """The finished table ``key``, building and saving it when missing."""
        done = self.load(key)
        return done if done is not None else self.save(build(), key)
