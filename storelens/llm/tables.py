"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import fresh_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Writes ``frame`` as a table that every executor can read, and reads it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_side(frame: DataFrame, name: str, rows: int = 1_000_000) -> DataFrame:
    """The saved table with a broadcast hint if it has at most ``rows`` rows; a larger one is left to a shuffled join."""
    table = saved(frame, name)
    return F.broadcast(table) if table.count() <= rows else table
