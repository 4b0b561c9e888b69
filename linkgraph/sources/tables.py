"""Loading the Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.session import join_path, pin_utc


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the data folder ``root``."""
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``root``.

    The session zone is pinned to UTC, the zone of all stored times.
    """
    pin_utc(spark)
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Table ``name`` as a file-stream path.

    A file stream reads a folder or a glob; a one-character glob class also
    matches the table when it is stored as a single file.
    """
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"
