"""Period reports over the warehouse: traffic, transitions, retention,
funnels, buyers, brands, categories, provinces, carts, favourites and
coupons.  Each takes the business date ``dt`` (yyyy-MM-dd); "periods" are
the last 1, 7 and 30 days ending on it.

Rows are tagged with every period they fall in (at most three) by one
``explode``, so each report aggregates all periods in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.times import local_date, seconds_between
from storelens.operators.ranking import smaller_counts
from storelens.sources.warehouse import actions_once, dated_orders, lines_once, page_logs, parse_app_logs

PERIODS = [1, 7, 30]
PAID_STATUS = "1002"
# Business date of the reports when none is given.
REPORT_DATE = "2026-04-14"
FUNNEL_PAGES = [("home_count", "home"), ("good_detail_count", "good_detail"), ("cart_count", "cart"),
                ("order_count", "trade"), ("payment_count", "payment")]


def _days_before(dt: str, day: Column) -> Column:
    return F.datediff(F.lit(dt).cast("date"), day)


def with_periods(df: DataFrame, day_col: str, dt: str, periods: list[int] = PERIODS) -> DataFrame:
    """Adds ``recent_days``: one row per period (ending on ``dt``) holding the day."""
    age = _days_before(dt, F.col(day_col))
    tags = F.array(*[F.when((age >= 0) & (age < n), F.lit(n)) for n in periods])
    return df.withColumn("recent_days", F.explode(F.array_compact(tags)))


# -------------------------------------------------------------- app traffic

def traffic_by_channel(app_logs: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    logs = page_logs(app_logs, tz).select(
        F.col("common.sid").alias("sid"), F.col("common.mid").alias("mid"), F.col("common.ch").alias("ch"),
        F.col("page.during_time").alias("during"), "ts", "log_date",
    )
    sessions = logs.groupBy("sid").agg(
        F.min(F.struct("ts", "log_date", "ch")).alias("first"),
        F.sum("during").alias("during"),
        F.count(F.lit(1)).alias("pages"),
    ).select("sid", F.col("first.log_date").alias("sdate"), F.col("first.ch").alias("channel"), "during", "pages")
    tagged = with_periods(sessions, "sdate", dt)
    per_session = tagged.groupBy("recent_days", "channel").agg(
        F.count(F.lit(1)).alias("sv_count"),
        F.avg(F.coalesce("during", F.lit(0)) / 1000.0).alias("avg_duration_sec"),
        F.avg("pages").cast("double").alias("avg_page_count"),
        (F.count_if(F.col("pages") == 1) / F.count(F.lit(1))).alias("bounce_rate"),
    )
    visitors = (
        tagged.select("sid", "recent_days", "channel")
        .join(logs.select("sid", "mid").where(F.col("mid").isNotNull()).distinct(), "sid")
        .groupBy("recent_days", "channel")
        .agg(F.count_distinct("mid").alias("uv_count"))
    )
    visitors = visitors.select(F.col("recent_days").alias("period"), F.col("channel").alias("of"), "uv_count")
    j = per_session.join(visitors, (F.col("recent_days") == F.col("period")) & F.col("channel").eqNullSafe(F.col("of")), "left")
    return j.select(
        F.lit(dt).alias("dt"), F.col("recent_days").cast("int").alias("recent_days"), "channel",
        F.coalesce("uv_count", F.lit(0)).cast("long").alias("uv_count"), "avg_duration_sec", "avg_page_count",
        "sv_count", F.col("bounce_rate").cast("double").alias("bounce_rate"),
    )


def page_transitions(app_logs: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    logs = page_logs(app_logs, tz).where(F.col("log_date") == F.lit(dt).cast("date"))
    logs = logs.select(F.col("common.sid").alias("sid"), "ts", F.col("page.page_id").alias("source"))
    w = Window.partitionBy("sid").orderBy("ts", "source")
    steps = logs.withColumn("target", F.lead("source").over(w))
    return steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count")).select(
        F.lit(dt).alias("dt"), "source", "target", "path_count"
    )


def _active_days(app_logs: DataFrame, tz: str) -> DataFrame:
    logs = parse_app_logs(app_logs, False, tz).where(F.col("common.uid").isNotNull())
    return logs.select(F.col("common.uid").alias("uid"), F.col("log_date").alias("d")).distinct()


def user_churn_return(app_logs: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    days = _active_days(app_logs, tz)
    day = F.lit(dt).cast("date")
    per_user = days.groupBy("uid").agg(
        F.max("d").alias("last"),
        F.max(F.when(F.col("d") < day, F.col("d"))).alias("before"),
        F.bool_or(F.col("d") == day).alias("today"),
    )
    out = per_user.agg(
        F.count_if(F.col("last") == F.date_sub(day, 7)).alias("user_churn_count"),
        F.count_if(F.col("today") & (F.col("before") <= F.date_sub(day, 8))).alias("user_back_count"),
    )
    return out.select(F.lit(dt).alias("dt"), "user_churn_count", "user_back_count")


def user_retention(app_logs: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    days = _active_days(app_logs, tz)
    day = F.lit(dt).cast("date")
    per_user = days.groupBy("uid").agg(F.min("d").alias("first"), F.bool_or(F.col("d") == day).alias("today"))
    cohorts = per_user.where(F.col("first").between(F.date_sub(day, 7), F.date_sub(day, 1))).groupBy("first").agg(
        F.count(F.lit(1)).alias("new_user_count"), F.count_if("today").alias("retention_count")
    )
    grid = per_user.sparkSession.range(1, 8).select(F.date_sub(day, F.col("id").cast("int")).alias("first"))
    j = grid.join(cohorts, "first", "left")
    new = F.coalesce("new_user_count", F.lit(0)).cast("long")
    kept = F.coalesce("retention_count", F.lit(0)).cast("long")
    return j.select(
        F.lit(dt).alias("dt"),
        F.date_format("first", "yyyy-MM-dd").alias("create_date"),
        F.datediff(day, F.col("first")).cast("int").alias("retention_day"),
        kept.alias("retention_count"),
        new.alias("new_user_count"),
        F.when(new > 0, kept / new).otherwise(F.lit(0.0)).cast("double").alias("retention_rate"),
    )


def _period_grid(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([(n,) for n in PERIODS], "recent_days int")


def user_stats(app_logs: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    days = _active_days(app_logs, tz)
    active = with_periods(days, "d", dt).groupBy("recent_days").agg(F.count_distinct("uid").alias("active_user_count"))
    first = days.groupBy("uid").agg(F.min("d").alias("first"))
    new = with_periods(first, "first", dt).groupBy("recent_days").agg(F.count(F.lit(1)).alias("new_user_count"))
    j = _period_grid(days).join(active, "recent_days", "left").join(new, "recent_days", "left")
    return j.select(
        F.lit(dt).alias("dt"), F.col("recent_days").cast("int"),
        F.coalesce("new_user_count", F.lit(0)).cast("long").alias("new_user_count"),
        F.coalesce("active_user_count", F.lit(0)).cast("long").alias("active_user_count"),
    )


def user_funnel(app_logs: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    logs = parse_app_logs(app_logs, False, tz).where(F.col("page").isNotNull() & (F.col("log_date") == F.lit(dt).cast("date")))
    mid, page = F.col("common.mid"), F.col("page.page_id")
    return logs.agg(*[F.count_distinct(F.when(page == p, mid)).alias(name) for name, p in FUNNEL_PAGES]).select(
        F.lit(dt).alias("dt"), *[F.col(name).cast("long") for name, _ in FUNNEL_PAGES]
    )


# ------------------------------------------------------------------- orders

def _buyer_orders(order_info: DataFrame, tz: str, last: str | None = None, days: int | None = None) -> DataFrame:
    return dated_orders(order_info.where(F.col("user_id").isNotNull()), tz, last, days)


def new_buyers(order_info: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    first = _buyer_orders(order_info, tz).groupBy("user_id").agg(F.min("order_date").alias("first"))
    per = with_periods(first, "first", dt).groupBy("recent_days").agg(F.count(F.lit(1)).alias("new_order_user_count"))
    j = _period_grid(first).join(per, "recent_days", "left")
    return j.select(
        F.lit(dt).alias("dt"), F.col("recent_days").cast("int"),
        F.coalesce("new_order_user_count", F.lit(0)).cast("long").alias("new_order_user_count"),
    )


def consecutive_buyers(order_info: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    days = _buyer_orders(order_info, tz, dt, 7).select("user_id", "order_date").distinct()
    w = Window.partitionBy("user_id").orderBy("order_date")
    runs = days.withColumn("third", F.lead("order_date", 2).over(w)).where(F.datediff("third", "order_date") == 2)
    count = runs.agg(F.count_distinct("user_id").alias("n"))
    return count.select(F.lit(dt).alias("dt"), F.lit(7).alias("recent_days"), F.col("n").cast("long").alias("order_continuously_user_count"))


def _brand_lines(order_detail: DataFrame, order_info: DataFrame, sku: DataFrame, dt: str, tz: str) -> DataFrame:
    """Order lines of the longest period up to ``dt`` with their buyer, brand and categories."""
    orders = _buyer_orders(order_info, tz, dt, max(PERIODS)).select(F.col("id").alias("order_id"), "user_id", "order_date")
    dims = sku.select(
        F.col("id").alias("sku_id"), "tm_id", "tm_name", "category1_id", "category1_name",
        "category2_id", "category2_name", "category3_id", "category3_name",
    )
    return lines_once(order_detail).select("order_id", "sku_id").join(dims, "sku_id").join(orders, "order_id")


def brand_repeat_rate(order_detail, order_info, sku, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    lines = _brand_lines(order_detail, order_info, sku, dt, tz)
    per_buyer = lines.groupBy("tm_id", "tm_name", "user_id").agg(F.count_distinct("order_id").alias("orders"))
    per_brand = per_buyer.groupBy("tm_id", "tm_name").agg(
        (F.count_if(F.col("orders") >= 2) / F.count(F.lit(1))).alias("order_repeat_rate")
    )
    return per_brand.select(F.lit(dt).alias("dt"), F.lit(30).alias("recent_days"), "tm_id", "tm_name",
                            F.col("order_repeat_rate").cast("double"))


def orders_by_brand(order_detail, order_info, sku, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    lines = with_periods(_brand_lines(order_detail, order_info, sku, dt, tz), "order_date", dt)
    per = lines.groupBy("recent_days", "tm_id", "tm_name").agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("order_user_count")
    )
    return per.select(F.lit(dt).alias("dt"), F.col("recent_days").cast("int"), "tm_id", "tm_name", "order_count", "order_user_count")


def orders_by_category(order_detail, order_info, sku, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    lines = with_periods(_brand_lines(order_detail, order_info, sku, dt, tz), "order_date", dt)
    cats = ["category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name"]
    per = lines.groupBy("recent_days", *cats).agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("order_user_count")
    )
    return per.select(F.lit(dt).alias("dt"), F.col("recent_days").cast("int"), *cats, "order_count", "order_user_count")


def orders_by_province(order_info: DataFrame, provinces: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    orders = dated_orders(order_info, tz, dt, max(PERIODS))
    # The province table is a fixed-size dimension; its size is checked before broadcasting.
    prov = provinces.select("province_id", "province_name", "area_code", "iso_code", F.col("iso_3166_2").alias("iso_code_3166_2"))
    prov = F.broadcast(prov) if provinces.count() <= 1_000_000 else prov
    tagged = with_periods(orders.join(prov, "province_id"), "order_date", dt)
    per = tagged.groupBy("recent_days", "province_id", "province_name", "area_code", "iso_code", "iso_code_3166_2").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(F.col("final_total_amount").cast("decimal(16,2)")), F.lit(0)).cast("decimal(16,2)").alias("order_total_amount"),
    )
    return per.select(F.lit(dt).alias("dt"), F.col("recent_days").cast("int"), "province_id", "province_name", "area_code",
                      "iso_code", "iso_code_3166_2", "order_count", "order_total_amount")


def order_to_pay_interval(order_info: DataFrame, actions: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    pays = actions.where((F.col("action_type") == "payment") & F.col("order_id").isNotNull())
    first_pay = pays.groupBy("order_id").agg(F.min("action_time").alias("paid"))
    first_pay = first_pay.where(local_date("paid", tz) == F.lit(dt).cast("date"))
    orders = dated_orders(order_info, tz).select(F.col("id").alias("order_id"), "created")
    j = first_pay.join(orders, "order_id")
    out = j.agg(F.floor(F.avg(seconds_between("paid", "created"))).cast("long").alias("order_to_pay_interval_avg"))
    return out.select(F.lit(dt).alias("dt"), "order_to_pay_interval_avg")


def high_value_users(order_info: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    """Buyers scored 1 to 5 by how recently, how often and for how much they
    bought up to ``dt``; those with at least 4 in all three are of high value.

    A score is the fifth of all buyers that a buyer is in, equal values alike."""
    paid = _buyer_orders(order_info.where(F.col("order_status") == PAID_STATUS), tz, dt)
    users = paid.groupBy("user_id").agg(
        F.min(_days_before(dt, F.col("order_date"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(F.col("final_total_amount").cast("decimal(16,2)")), F.lit(0)).cast("decimal(16,2)").alias("total_amount"),
    ).withColumn("freshness", -F.col("recency_days"))
    everyone = users.agg(F.count(F.lit(1)).alias("n")).scalar()
    scored = users
    for measure, score in (("freshness", "recency_score"), ("order_count", "frequency_score"), ("total_amount", "amount_score")):
        below = smaller_counts(users, measure).select(measure, (1 + F.floor(5 * F.col("smaller") / everyone)).cast("int").alias(score))
        scored = scored.join(below, measure)
    scores = ["recency_score", "frequency_score", "amount_score"]
    return scored.select("user_id", "recency_days", "order_count", "total_amount", *scores, (F.least(*scores) >= 4).alias("is_high_value"))


# ------------------------------------------------------------------ actions

def cart_top_by_category(actions: DataFrame, sku: DataFrame, dt: str = REPORT_DATE, n: int = 3, tz: str = BUSINESS_TZ) -> DataFrame:
    carts = actions_once(actions.where((F.col("action_type") == "cart") & (local_date("action_time", tz) <= F.lit(dt).cast("date"))))
    per = carts.groupBy("sku_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("cart_num"))
    dims = sku.select(
        F.col("id").alias("sku_id"), "sku_name", "category1_id", "category1_name", "category2_id", "category2_name",
        "category3_id", "category3_name",
    )
    j = per.join(dims, "sku_id")
    w = Window.partitionBy("category3_id").orderBy(F.col("cart_num").desc(), F.col("sku_id").asc())
    ranked = j.withColumn("rk", F.row_number().over(w).cast("int")).where(F.col("rk") <= n)
    return ranked.select(F.lit(dt).alias("dt"), "category1_id", "category1_name", "category2_id", "category2_name",
                         "category3_id", "category3_name", "sku_id", "sku_name", "cart_num", "rk")


def favorites_top_by_brand(actions: DataFrame, sku: DataFrame, dt: str = REPORT_DATE, n: int = 3, tz: str = BUSINESS_TZ) -> DataFrame:
    chosen = (F.col("action_type") == "favor") & ~F.col("is_cancel") & (local_date("action_time", tz) == F.lit(dt).cast("date"))
    fav = actions_once(actions.where(chosen))
    per = fav.groupBy("sku_id").agg(F.count(F.lit(1)).alias("favor_count"))
    dims = sku.select(F.col("id").alias("sku_id"), "sku_name", "tm_id", "tm_name")
    j = per.join(dims, "sku_id")
    w = Window.partitionBy("tm_id").orderBy(F.col("favor_count").desc(), F.col("sku_id").asc())
    ranked = j.withColumn("rk", F.row_number().over(w).cast("int")).where(F.col("rk") <= n)
    return ranked.select(F.lit(dt).alias("dt"), "tm_id", "tm_name", "sku_id", "sku_name", "favor_count", "rk")


def coupon_stats(actions: DataFrame, dt: str = REPORT_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    uses = actions_once(actions.where((F.col("action_type") == "coupon") & (local_date("action_time", tz) == F.lit(dt).cast("date"))))
    per = uses.groupBy("coupon_id").agg(
        F.min("coupon_name").alias("coupon_name"),
        F.count(F.lit(1)).alias("used_count"),
        F.count_distinct("user_id").alias("used_user_count"),
    )
    return per.select(F.lit(dt).alias("dt"), "coupon_id", "coupon_name", "used_count", "used_user_count")
