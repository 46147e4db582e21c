"""Ad hoc warehouse questions: sessions per user, popular SKUs, cart-to-order
rate, unique and n-th highest order amounts, malformed area codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.sources.warehouse import lines_once, orders_once, parse_app_logs

AS_OF = "2026-04-14"


def _round2(num, den):
    q = F.round(num.cast("decimal(17,2)") / den.cast("decimal(17,2)"), 2)  # the quotient has 20 decimals
    return F.when(den > 0, q).otherwise(F.lit(0)).cast("decimal(10,2)")


def sessions_per_user(app_logs: DataFrame, as_of: str = AS_OF, days: int = 30, tz: str = BUSINESS_TZ) -> DataFrame:
    """Distinct sessions over distinct users from ``days`` days before ``as_of`` on."""
    logs = parse_app_logs(app_logs, False, tz).where(F.col("common.uid").isNotNull() & F.col("common.sid").isNotNull())
    logs = logs.where(F.col("log_date") >= F.date_sub(F.lit(as_of).cast("date"), days - 1))
    agg = logs.agg(F.count_distinct("common.sid").alias("s"), F.count_distinct("common.uid").alias("u"))
    return agg.select(_round2(F.col("s"), F.col("u")).alias("average_sessions_per_user"))


def skus_with_many_fans(actions: DataFrame, k: int = 5) -> DataFrame:
    fav = actions.where((F.col("action_type") == "favor") & F.col("sku_id").isNotNull() & F.col("user_id").isNotNull())
    per = fav.groupBy("sku_id").agg(F.count_distinct("user_id").alias("num"))
    return per.where(F.col("num") >= k)


def cart_order_rate(actions: DataFrame, order_detail: DataFrame, order_info: DataFrame) -> DataFrame:
    carts = actions.where((F.col("action_type") == "cart") & F.col("user_id").isNotNull() & F.col("sku_id").isNotNull())
    requested = carts.select("user_id", "sku_id").distinct()
    ordered = (
        lines_once(order_detail).select("order_id", "sku_id")
        .join(orders_once(order_info).select(F.col("id").alias("order_id"), "user_id"), "order_id")
        .select("user_id", "sku_id")
        .distinct()
    )
    accepted = requested.join(ordered, ["user_id", "sku_id"], "left_semi")
    # Two one-row counts combined in one aggregation over the tagged union.
    tagged = requested.select(F.lit(1).alias("req"), F.lit(0).alias("acc")).unionByName(
        accepted.select(F.lit(0).alias("req"), F.lit(1).alias("acc"))
    )
    agg = tagged.agg(F.sum("req").alias("r"), F.sum("acc").alias("a"))
    return agg.select(_round2(F.coalesce("a", F.lit(0)), F.coalesce("r", F.lit(0))).alias("rate"))


def largest_unique_order_amount(order_info: DataFrame) -> DataFrame:
    amounts = orders_once(order_info).where(F.col("final_total_amount").isNotNull())
    once = amounts.groupBy("final_total_amount").count().where(F.col("count") == 1)
    return once.agg(F.max("final_total_amount").alias("num"))


def second_highest_order_amount(order_info: DataFrame, n: int = 2) -> DataFrame:
    """The n-th largest distinct amount, or one null row.  A bounded
    take-ordered of ``n`` values replaces a global sort."""
    top = order_info.where(F.col("final_total_amount").isNotNull()).select("final_total_amount").distinct()
    top = top.orderBy(F.col("final_total_amount").desc()).limit(n)
    return top.agg(F.when(F.count(F.lit(1)) == n, F.min("final_total_amount")).alias("amount"))


def invalid_area_codes(provinces: DataFrame, digits: int = 6) -> DataFrame:
    bad = F.col("area_code").isNull() | ~F.col("area_code").rlike(f"^[0-9]{{{digits}}}\\z")
    return provinces.where(bad).select("province_id", "province_name", "area_code")
