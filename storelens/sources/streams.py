"""Streaming inputs: Kafka topics or folders of files as streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest") -> DataFrame:
    """Kafka values as text with their topic position; null payloads skipped.
    Needs the Spark Kafka connector on the cluster."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
    )
    return raw.where(F.col("value").isNotNull()).select(
        F.col("value").cast("string").alias("payload"), "partition", "offset", F.col("timestamp").alias("arrival_time")
    )


def read_folder(spark: SparkSession, path: str, schema, files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """New files of a folder as a stream, oldest first, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).format(fmt).load(path)
