"""Decoding of the raw order-line message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens import BUSINESS_TZ
from storelens.functions.text import clean_order_product_id, strip_ws
from storelens.functions.times import epoch_orders, local_date

# Fields of one order-line message; all arrive as text (``ts`` may be a
# number or a quoted number and is kept as its text).
ORDER_FIELDS = [
    "id", "order_id", "user_id", "user_name", "phone_number", "product_link", "product_id",
    "color", "size", "item_id", "material", "sale_num", "sale_amount", "total_amount",
    "product_name", "is_online_sales", "shipping_address", "recommendations_product_ids",
    "ds", "ts", "insert_time", "table_name", "op",
]
CORRUPT = "_corrupt_record"
ORDER_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ORDER_FIELDS] + [T.StructField(CORRUPT, T.StringType())]
)


def decode_order_feed(feed: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """All feed rows with a ``readable`` flag and typed order fields.

    A payload is readable when it is a JSON object.  ``event_time`` follows
    the order rule (below 1e11 seconds, else milliseconds); ``ds`` is its
    local date.
    """
    parsed = F.from_json("payload", ORDER_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    df = feed.select("feed_offset", "feed_partition", "arrival_time", "payload", parsed.alias("m"))
    readable = F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull()
    event_time = epoch_orders(F.col("m.ts"))
    return df.select(
        "feed_offset",
        "feed_partition",
        "arrival_time",
        "payload",
        readable.alias("readable"),
        *[F.col(f"m.{f}").alias(f) for f in ORDER_FIELDS if f not in ("sale_num", "sale_amount", "total_amount", "ds", "ts")],
        F.col("m.ts").alias("ts_text"),
        F.col("m.ds").alias("ds_text"),
        strip_ws(F.col("m.sale_num")).try_cast("bigint").alias("sale_num"),
        strip_ws(F.col("m.sale_amount")).try_cast("decimal(18,2)").alias("sale_amount"),
        strip_ws(F.col("m.total_amount")).try_cast("decimal(18,2)").alias("total_amount"),
        event_time.alias("event_time"),
        local_date(event_time, tz).alias("ds"),
    )


def parse_order_feed(feed: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Typed order lines of readable payloads, one per feed row."""
    d = decode_order_feed(feed, tz).where("readable")
    return d.select(
        "feed_offset", "id", "order_id", "user_id", "product_id", "sale_num", "sale_amount",
        "total_amount", "op", "event_time", "ds",
    )


def order_feed_rejects(feed: DataFrame) -> DataFrame:
    """Rows whose payload is null, blank or not a JSON object."""
    d = decode_order_feed(feed).where(~F.col("readable"))
    return d.select("feed_offset", "feed_partition", "arrival_time", "payload")


def gmv_lines(feed: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Order lines that count towards GMV: readable, a numeric time and a
    numeric amount.  Re-deliveries and updates all count."""
    d = decode_order_feed(feed, tz)
    return d.where(F.col("readable") & F.col("event_time").isNotNull() & F.col("total_amount").isNotNull()).select(
        "feed_offset",
        "id",
        clean_order_product_id("product_id").alias("product"),
        "total_amount",
        "event_time",
        "ds",
    )
