"""Order-feed jobs: day-to-date GMV, top order lines and products, the
dashboard, latest line state and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.text import not_blank
from storelens.functions.times import format_local, seconds_between
from storelens.operators.cumulative import cumulative_top, cumulative_totals, with_slice
from storelens.operators.ordered import prefix_max
from storelens.sources.orders import gmv_lines, parse_order_feed

STEP_MINUTES = 10
TOP_N = 5


def _sliced_lines(feed: DataFrame, step: int, tz: str) -> DataFrame:
    return with_slice(gmv_lines(feed, tz).drop("ds"), "event_time", step, tz).select(
        "ds", "slice", "id", "product", F.col("total_amount").cast("decimal(18,2)").alias("amount")
    )


def cumulative_gmv(feed: DataFrame, step: int = STEP_MINUTES, tz: str = BUSINESS_TZ) -> DataFrame:
    """Day-to-date GMV at every ``step``-minute mark of each day with lines."""
    totals = cumulative_totals(_sliced_lines(feed, step, tz), "amount", step, tz)
    return totals.select(
        "ds", "window_start", "window_end", F.col("total").cast("decimal(18,2)").alias("gmv")
    )


def cumulative_top_orders(feed: DataFrame, n: int = TOP_N, step: int = STEP_MINUTES, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per window, the ``n`` (order line id, product) pairs with the largest
    day-to-date amount; ties by id then product."""
    top = cumulative_top(_sliced_lines(feed, step, tz), ["id", "product"], "amount", n, step, tz)
    return top.select(
        "ds", "window_end", "rank", "id", F.col("product").alias("product_id"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )


def cumulative_top_products(feed: DataFrame, n: int = TOP_N, step: int = STEP_MINUTES, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per window, the ``n`` cleaned products with the largest day-to-date amount."""
    top = cumulative_top(_sliced_lines(feed, step, tz), ["product"], "amount", n, step, tz)
    return top.select(
        "ds", "window_end", "rank", F.col("product").alias("product_id"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )


def _ranked_list(top: DataFrame, col: str, name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("rank", col)))
    return top.groupBy("ds", "mark").agg(F.concat_ws(",", F.transform(ordered, lambda s: s[col])).alias(name))


def gmv_dashboard_from_lines(
    sliced: DataFrame, n: int = TOP_N, step: int = STEP_MINUTES, tz: str = BUSINESS_TZ, closed_until_us: int | None = None
) -> DataFrame:
    """Dashboard rows from sliced lines (ds, slice, id, product, amount).

    ``closed_until_us`` keeps only windows ending at or before that instant
    (epoch microseconds), the windows a stream may publish."""
    totals = cumulative_totals(sliced, "amount", step, tz)
    if closed_until_us is not None:
        totals = totals.where(F.unix_micros("window_end") <= F.lit(closed_until_us))
    orders = _ranked_list(cumulative_top(sliced, ["id", "product"], "amount", n, step, tz), "id", "top5_ids")
    products = _ranked_list(cumulative_top(sliced, ["product"], "amount", n, step, tz), "product", "top5_product_ids")
    joined = totals.join(orders, ["ds", "mark"], "left").join(products, ["ds", "mark"], "left")
    return joined.select(
        "ds",
        format_local("window_start", "yyyy-MM-dd HH:mm:ss", tz).alias("window_start"),
        format_local("window_end", "yyyy-MM-dd HH:mm:ss", tz).alias("window_end"),
        F.col("total").cast("decimal(18,2)").alias("gmv"),
        F.coalesce("top5_ids", F.lit("")).alias("top5_ids"),
        F.coalesce("top5_product_ids", F.lit("")).alias("top5_product_ids"),
    )


def gmv_dashboard(feed: DataFrame, n: int = TOP_N, step: int = STEP_MINUTES, tz: str = BUSINESS_TZ) -> DataFrame:
    """Day-to-date GMV every ``step`` minutes with the top order lines and products."""
    return gmv_dashboard_from_lines(_sliced_lines(feed, step, tz), n, step, tz)


def order_line_latest(feed: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The message with the highest feed offset for every order line id."""
    lines = parse_order_feed(feed, tz).where(not_blank("id"))
    fields = ["order_id", "user_id", "product_id", "total_amount", "op", "event_time", "feed_offset"]
    latest = lines.groupBy("id").agg(F.max_by(F.struct(*fields), "feed_offset").alias("m"))
    return latest.select("id", *[F.col(f"m.{f}").alias(f) for f in fields])


def late_order_messages(feed: DataFrame, allowance_seconds: float = 1.0, tz: str = BUSINESS_TZ) -> DataFrame:
    """Readable order messages that arrive, in feed order, more than the
    allowance behind the highest event time seen before them; a stream with
    that watermark would drop them.  Includes the watermark and how far
    behind it each message was."""
    lines = parse_order_feed(feed, tz).where(F.col("event_time").isNotNull())
    with_max = prefix_max(lines, "feed_offset", "event_time", "max_before")
    watermark = F.col("max_before") - F.make_dt_interval(secs=F.lit(allowance_seconds))
    return with_max.where(F.col("event_time") < watermark).select(
        "feed_offset", "id", "order_id", "event_time", "ds",
        watermark.alias("watermark"),
        seconds_between(watermark, "event_time").alias("behind_s"),
    )


def gmv_reconciliation(feed: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per day, GMV over all messages beside GMV that counts each order line
    once, by its last message.  A line without an id can't be matched and
    counts with every message."""
    known = not_blank("id")
    lines = gmv_lines(feed, tz).select(
        "ds", "feed_offset", F.col("total_amount").alias("amount"),
        F.when(known, F.col("id")).alias("line"), F.when(known, None).otherwise(F.col("feed_offset")).alias("alone"),
    )
    days = lines.groupBy("line", "alone", "ds").agg(
        F.sum("amount").alias("published"), F.count(F.lit(1)).alias("messages"), F.max(F.struct("feed_offset", "amount")).alias("last")
    )
    newest = F.max("last.feed_offset").over(Window.partitionBy("line", "alone"))
    days = days.withColumn("counts", F.col("last.feed_offset") == newest)
    latest = F.coalesce(F.sum(F.when(F.col("counts"), F.col("last.amount"))), F.lit(0))
    return days.groupBy("ds").agg(
        F.sum("published").cast("decimal(18,2)").alias("published_gmv"),
        latest.cast("decimal(18,2)").alias("latest_gmv"),
        (F.sum("published") - latest).cast("decimal(18,2)").alias("overcount"),
        F.sum("messages").alias("message_count"),
        F.count_if("counts").alias("line_count"),
    )
