"""What shoppers do around a purchase: carts, baskets, channels, searches and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.terms import search_terms
from storelens.functions.text import clean_log_product_id, clean_order_product_id, not_blank
from storelens.functions.times import local_date, parse_local_time, with_epoch
from storelens.operators.lexicon import match_words
from storelens.plans.clickstream import BUSINESS_PAGES
from storelens.sources.warehouse import dated_orders, parse_app_logs

PAID = "1002"
HOUR = 3_600_000_000


def abandoned_carts(actions: DataFrame, order_detail: DataFrame, order_info: DataFrame, sku: DataFrame, as_of: str, wait_hours: int = 24) -> DataFrame:
    """Products on sale that lie in a user's cart for ``wait_hours`` or more at the local time ``as_of``, not ordered since."""
    now = parse_local_time(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")
    carts = actions.where((F.col("action_type") == "cart") & F.col("user_id").isNotNull() & F.col("sku_id").isNotNull() & (F.col("action_time") <= now))
    carts = carts.groupBy("user_id", "sku_id").agg(F.max(F.struct("action_time", "action_id", "quantity")).alias("last"))
    carts = carts.where(F.col("last.action_time") <= now - F.make_dt_interval(hours=F.lit(wait_hours)))
    carts = carts.join(sku.where("is_sale = 1").select(F.col("id").alias("sku_id"), "sku_name", "price"), "sku_id")
    lines = order_detail.where(F.col("create_time") <= now).select("order_id", "sku_id", "create_time")
    bought = lines.join(order_info.select(F.col("id").alias("order_id"), "user_id"), "order_id")
    bought = bought.groupBy("user_id", "sku_id").agg(F.max("create_time").alias("ordered_at"))
    left = carts.join(bought, ["user_id", "sku_id"], "left").where("ordered_at is null or ordered_at < last.action_time")
    return left.select("user_id", "sku_id", F.col("last.action_time").alias("carted_at"), "last.quantity", "sku_name", "price")


def bought_together(order_detail: DataFrame, min_orders: int = 2) -> DataFrame:
    """Ordered pairs of products that share ``min_orders`` orders or more, with confidence and lift.

    A product in fewer orders is in no such pair, so it is left out before products are paired."""
    items = order_detail.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    total = items.agg(F.count_distinct("order_id")).scalar()
    sold = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    often = items.join(sold, "sku_id")
    side = lambda name: often.select("order_id", F.struct("sku_id", "orders").alias(name))
    pairs = side("a").join(side("b"), "order_id").where("a.sku_id < b.sku_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("order_count"))
    pairs = pairs.where(F.col("order_count") >= min_orders).withColumn("total", total)
    both = pairs.select("order_count", "total", F.inline(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))))
    return both.select(
        F.col("x.sku_id").alias("sku_id"), F.col("y.sku_id").alias("companion_sku_id"), "order_count",
        (F.col("order_count") / F.col("x.orders")).alias("confidence"),
        (F.col("order_count") * F.col("total") / (F.col("x.orders") * F.col("y.orders"))).alias("lift"),
    )


def channel_attribution(app_logs: DataFrame, order_info: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Paid orders by the channel of their buyer's latest visit before them; null without a visit.

    Visits are looked up within the hour of the sale first, then in the last of the
    earlier hours with visits, so a busy account is spread over its hours."""
    sales = dated_orders(order_info.where(F.col("order_status") == PAID), tz).select(
        "user_id", F.unix_micros("created").alias("at"), F.coalesce(F.col("final_total_amount").cast("decimal(16,2)"), F.lit(0)).alias("amount")
    )
    visits = parse_app_logs(app_logs, tz=tz).where(not_blank("common.ch") & F.col("event_time").isNotNull())
    visits = visits.select(F.col("common.uid").try_cast("bigint").alias("user_id"), F.unix_micros("event_time").alias("at"), "common.ch")
    visits = visits.where("user_id is not null").groupBy("user_id", "at").agg(F.min("ch").alias("ch"))
    hour = F.floor(F.col("at") / HOUR).alias("hour")
    visits, sales = visits.select("*", hour), sales.select("*", hour)
    hours = visits.groupBy("user_id", "hour").agg(F.max_by("ch", "at").alias("ch")).unionByName(sales.select("user_id", "hour", F.lit(None).cast("string").alias("ch")).distinct())
    hours = hours.groupBy("user_id", "hour").agg(F.max("ch").alias("ch"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("user_id", "hour", F.last("ch", ignorenulls=True).over(earlier).alias("before"))
    events = visits.withColumn("amount", F.lit(None).cast("decimal(16,2)")).unionByName(sales.withColumn("ch", F.lit(None).cast("string")))
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("amount").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sold = events.withColumn("ch", F.last("ch", ignorenulls=True).over(so_far)).where("amount is not null").join(before, ["user_id", "hour"])
    return sold.groupBy(F.coalesce("ch", "before").alias("channel")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_distinct("user_id").alias("buyer_count"), F.sum("amount").cast("decimal(16,2)").alias("order_amount")
    )


def search_conversion(logs: DataFrame, gap_seconds: int = 7200, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per search term, the searches that a product view or a payment followed in the same session.

    A session ends with a gap of more than ``gap_seconds``, so it can't end within a block
    of half that length.  Sessions are therefore runs of blocks, and one short row per
    block says when its last view and payment were."""
    events = with_epoch(logs.where(F.col("log_type").isin(BUSINESS_PAGES) & not_blank("user_id")).distinct(), "floor").where("event_time is not null")
    time = F.unix_micros("event_time")
    events = events.select("user_id", local_date("event_time", tz).alias("ds"), "log_type", "keywords", time.alias("at"), F.floor(time / (gap_seconds * 500_000)).alias("block"))
    block = ["user_id", "ds", "block"]
    last = lambda page: F.max(F.when(F.col("log_type") == page, F.col("at")))
    blocks = events.groupBy(*block).agg(F.min("at").alias("first"), F.max("at").alias("last"), last("product_detail").alias("viewed"), last("payment").alias("paid"))
    day = Window.partitionBy("user_id", "ds").orderBy("block")
    begins = F.coalesce((F.col("first") - F.lag("last").over(day) > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    blocks = blocks.withColumn("begins", begins).withColumn("session", F.sum("begins").over(day))
    session = Window.partitionBy("user_id", "ds", "session")
    blocks = blocks.select(*block, F.max("viewed").over(session).alias("viewed"), F.max("paid").over(session).alias("paid"))
    searches = events.where("log_type = 'search'").join(blocks, block)
    terms = searches.select(F.explode(search_terms(F.col("keywords"), F.lit(None).cast("string"))).alias("keyword"), "at", "viewed", "paid")
    return terms.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("search_count"), F.count_if(F.col("viewed") > F.col("at")).alias("view_count"), F.count_if(F.col("paid") > F.col("at")).alias("payment_count"),
    ).withColumn("payment_rate", F.col("payment_count") / F.col("search_count"))


def product_feedback(lines: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Orders, comments and abusive comments per product, from the latest order lines and the comments as they stand."""
    product = clean_log_product_id(clean_order_product_id("product_id"))
    sold = lines.where(not_blank("order_id")).select(product.alias("product_id"), "order_id").where("product_id is not null").distinct()
    texts = comments.where(not_blank("user_comment") & F.col("order_id").isNotNull()).select("id", "order_id", "user_comment")
    verdicts = match_words(texts.select("id", "user_comment"), lexicon, "id", "user_comment").select("id", "level")
    per_order = texts.select("id", "order_id").join(verdicts, "id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("level") != "CLEAN").alias("abusive")
    )
    counts = sold.join(per_order, "order_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.count("comments").alias("commented_order_count"),
        F.coalesce(F.sum("comments"), F.lit(0)).alias("comment_count"), F.coalesce(F.sum("abusive"), F.lit(0)).alias("abusive_count"),
    )
    rate = F.when(F.col("comment_count") > 0, F.col("abusive_count") / F.col("comment_count")).otherwise(0.0)
    return counts.withColumn("abusive_rate", rate)
