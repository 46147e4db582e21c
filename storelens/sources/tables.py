"""Readers for the shop's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "click_logs", "order_feed", "change_feed", "ip_ranges", "lexicon", "provinces",
    "sku_info", "order_info", "order_detail", "shop_actions", "app_logs", "rate_snapshots",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; Parquet carries the schema, so column pruning and
    filter pushdown reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).click_logs``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
