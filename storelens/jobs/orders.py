"""Order-feed jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import orders as plan
from storelens.sinks.keyed import kept, newest
from storelens.sources import orders as src
from storelens.sources.tables import read_table

# Parts of the table of order lines; an update rewrites only those it touches.
LINE_BUCKETS = 16


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def gmv_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.gmv_dashboard(_feed(spark, tables_dir))


def cumulative_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cumulative_gmv(_feed(spark, tables_dir))


def cumulative_top_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cumulative_top_orders(_feed(spark, tables_dir))


def cumulative_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cumulative_top_products(_feed(spark, tables_dir))


def parse_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.parse_order_feed(_feed(spark, tables_dir))


def order_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.order_feed_rejects(_feed(spark, tables_dir))


def order_line_latest(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Brings the table of order lines at ``table``, by default a new one, up to date and returns it.

    Messages that were read before, or that are older than what is stored, change nothing."""
    lines = plan.order_line_latest(_feed(spark, tables_dir))
    return kept(lines, "order-lines", ["id"], table, buckets=LINE_BUCKETS, merge=newest(["id"], "feed_offset"))


def late_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.late_order_messages(_feed(spark, tables_dir))


def gmv_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.gmv_reconciliation(_feed(spark, tables_dir))
