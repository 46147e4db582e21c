"""Click-log jobs: validation, page views, search terms, devices, paths,
behaviour profiles and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.terms import keyword_array_terms
from storelens.functions.text import clean_log_product_id, device_brand, device_version, is_blank, not_blank, os_type
from storelens.functions.times import (
    epoch_floor,
    epoch_integer,
    epoch_logs,
    epoch_strict,
    local_date,
    local_hour,
    seconds_between,
    with_epoch,
)
from storelens.operators.ordered import chunked_running_sums
from storelens.operators.sessions import session_paths as fold_session_paths

# The six business pages, matched exactly (case-sensitive).
BUSINESS_PAGES = ["search", "home", "product_list", "login", "product_detail", "payment"]


# --------------------------------------------------------------------- times

def log_event_times(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Each click log's ``ts`` under the three reading rules, with local days."""
    t_logs, t_strict, t_floor = epoch_logs("ts"), epoch_strict("ts"), epoch_floor("ts")
    return logs.select(
        "log_id",
        F.trim("ts").alias("ts"),
        t_logs.alias("time_logs"),
        t_strict.alias("time_strict"),
        t_floor.alias("time_floor"),
        local_date(t_logs, tz).alias("ds_logs"),
        local_date(t_strict, tz).alias("ds_strict"),
        local_date(t_floor, tz).alias("ds_floor"),
    )


def with_log_time(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Adds ``event_time`` (click-log rule) and its local day ``ds``."""
    return with_epoch(logs, "logs").withColumn("ds", local_date("event_time", tz))


def _validity(df: DataFrame) -> Column:
    return not_blank("log_id") & not_blank("opa") & F.col("event_time").isNotNull()


def valid_click_logs(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Logs with a non-blank id and action and a positive time."""
    df = with_log_time(logs, tz)
    return df.where(_validity(df)).select("log_id", "user_id", "log_type", "opa", "product_id", "event_time", "ds")


def invalid_click_logs(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The logs that validation rejects, with the first failing check."""
    df = with_log_time(logs, tz)
    reason = (
        F.when(is_blank("log_id"), "missing_log_id")
        .when(is_blank("opa"), "missing_action")
        .otherwise("invalid_ts")
    )
    return df.where(~_validity(df)).select("log_id", "user_id", "ts", "log_type", "opa", reason.alias("reject_reason"))


def late_click_logs(logs: DataFrame, delay_seconds: float = 5.0) -> DataFrame:
    """Logs whose arrival is more than ``delay_seconds`` after their event time."""
    df = with_epoch(logs, "logs").where(F.col("event_time").isNotNull())
    lateness = seconds_between("arrival_time", "event_time")
    return df.where(lateness > delay_seconds).select("log_id", "event_time", "arrival_time", lateness.alias("lateness_s"))


# ---------------------------------------------------------------- page views

def business_page_events(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Logs on the six business pages with a time on or after 2020-01-01 (UTC+8)."""
    df = with_epoch(logs.where(F.col("log_type").isin(BUSINESS_PAGES)), "floor").where(F.col("event_time").isNotNull())
    return df.select(
        "log_id", "user_id", "log_type", "event_time", local_date("event_time", tz).alias("ds"),
        not_blank("user_id").alias("for_paths"),
    )


def page_views(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily views per business page."""
    return (
        business_page_events(logs, tz)
        .groupBy("ds", F.col("log_type").alias("page_name"))
        .agg(F.count(F.lit(1)).alias("pv"))
    )


# -------------------------------------------------------------- search terms

def _search_term_rows(logs: DataFrame) -> DataFrame:
    """One row per kept element of a search log's JSON-array keywords."""
    return logs.where(F.col("log_type") == "search").select(
        "ts", "arrival_time", F.explode(keyword_array_terms("keywords")).alias("keyword")
    )


def daily_keyword_counts(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    rows = with_epoch(_search_term_rows(logs), "integer", "ts", "t").where(F.col("t").isNotNull())
    return rows.groupBy(local_date("t", tz).alias("ds"), "keyword").agg(F.count(F.lit(1)).alias("search_count"))


def total_keyword_counts(logs: DataFrame) -> DataFrame:
    return _search_term_rows(logs).groupBy("keyword").agg(F.count(F.lit(1)).alias("search_count"))


def _top(df: DataFrame, part: list[str], n: int, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_keywords(logs: DataFrame, n: int = 10, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily top terms and the overall top terms (with a null day)."""
    order = [F.col("search_count").desc(), F.col("keyword").asc()]
    daily = _top(daily_keyword_counts(logs, tz), ["ds"], n, order)
    # The overall ranking is a global top-n: Spark plans it as a bounded
    # take-ordered over the per-keyword counts.
    overall = total_keyword_counts(logs).orderBy(*order).limit(n)
    overall = _top(overall.withColumn("ds", F.lit(None).cast("date")), ["ds"], n, order)
    cols = ["ds", "rank", "keyword", "search_count"]
    return daily.select(*cols).unionByName(overall.select(*cols))


def keyword_windows(logs: DataFrame, minutes: int = 5, tz: str = BUSINESS_TZ) -> DataFrame:
    """Term counts per tumbling arrival-time window, with the event day."""
    rows = with_epoch(_search_term_rows(logs), "integer", "ts", "t").where(F.col("t").isNotNull())
    w = F.window("arrival_time", f"{minutes} minutes")
    agg = rows.groupBy(w.alias("w"), local_date("t", tz).alias("ds"), "keyword").agg(F.count(F.lit(1)).alias("search_count"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ds", "keyword", "search_count"
    )


def trending_keywords(logs: DataFrame, minutes: int = 2, n: int = 10) -> DataFrame:
    """Top terms of every tumbling arrival-time window."""
    w = F.window("arrival_time", f"{minutes} minutes")
    counts = _search_term_rows(logs).groupBy(w.alias("w"), "keyword").agg(F.count(F.lit(1)).alias("search_count"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "keyword", "search_count")
    ranked = _top(counts, ["window_start"], n, [F.col("search_count").desc(), F.col("keyword").asc()])
    return ranked.select("window_start", "window_end", "rank", "keyword", "search_count")


# ------------------------------------------------------------------- devices

def normalize_devices(logs: DataFrame) -> DataFrame:
    """Canonical operating system, brand and version of each log's device."""
    return _device_rows(logs).select("log_id", "os_type", "brand", "version")


def _device_rows(logs: DataFrame) -> DataFrame:
    df = logs.where(F.col("device").isNotNull() & F.col("device.plat").isNotNull() & F.col("device.brand").isNotNull())
    return df.select(
        "log_id",
        os_type("device.plat").alias("os_type"),
        device_brand("device.brand").alias("brand"),
        device_version("device.platv").alias("version"),
        "ts",
        "arrival_time",
    )


_LEVELS = [("os", ["os_type"]), ("brand", ["os_type", "brand"]), ("version", ["os_type", "brand", "version"])]


def _device_levels(df: DataFrame, extra: list[str]) -> DataFrame:
    """Counts at three levels in one pass: grouping sets share one scan and
    one shuffle instead of three aggregations."""
    sets = [[*extra, *cols] for _, cols in _LEVELS]
    g = df.groupingSets(sets, *extra, "os_type", "brand", "version").agg(
        F.count(F.lit(1)).alias("device_count"), (F.grouping("brand") * 2 + F.grouping("version")).alias("gid")
    )
    stats_type = F.when(F.col("gid") == 3, "os").when(F.col("gid") == 1, "brand").otherwise("version")
    return g.select(
        *extra,
        stats_type.alias("stats_type"),
        "os_type",
        F.when(F.col("gid") == 3, F.lit("all")).otherwise(F.col("brand")).alias("brand"),
        F.when(F.col("gid") >= 1, F.lit("all")).otherwise(F.col("version")).alias("version"),
        "device_count",
    )


def device_stats(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    df = with_epoch(_device_rows(logs), "logs", "ts", "t").where(F.col("t").isNotNull())
    df = df.withColumn("ds", local_date("t", tz))
    return _device_levels(df, ["ds"])


def device_windows(logs: DataFrame, seconds: int = 30, tz: str = BUSINESS_TZ) -> DataFrame:
    df = with_epoch(_device_rows(logs), "logs", "ts", "t").where(F.col("t").isNotNull())
    df = df.withColumn("ds", local_date("t", tz)).withColumn("w", F.window("arrival_time", f"{seconds} seconds"))
    df = df.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
    out = _device_levels(df, ["window_start", "window_end", "ds"])
    return out.select("window_start", "window_end", "ds", "stats_type", "os_type", "brand", "version", "device_count")


# --------------------------------------------------------------------- paths

def session_paths(logs: DataFrame, gap_seconds: int = 7200, max_pages: int = 15, tz: str = BUSINESS_TZ) -> DataFrame:
    """Page path so far on every event of each user's day, split by gaps."""
    events = business_page_events(logs, tz).where("for_paths")
    return fold_session_paths(events, gap_seconds, max_pages).drop("event_time")


def path_counts(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    return counts_of_paths(session_paths(logs, tz=tz))


def counts_of_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("ds", "path_sequence").agg(
        F.count(F.lit(1)).alias("visit_count"),
    ).withColumn("path_length", (F.size(F.split("path_sequence", " -> ", -1))).cast("int"))


def top_paths(logs: DataFrame, n: int = 10, tz: str = BUSINESS_TZ) -> DataFrame:
    """The ``n`` (day, path) pairs with most emitted visits across all days."""
    order = [F.col("visit_count").desc(), F.col("ds").asc(), F.col("path_sequence").asc()]
    best = path_counts(logs, tz).orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ds", "path_sequence", "visit_count")


# ------------------------------------------------------------------ profiles

DAY_PARTS = ["afternoon", "evening", "morning", "night", "noon"]


def day_part(ts, tz: str = BUSINESS_TZ) -> Column:
    h = local_hour(ts, tz)
    return (
        F.when((h >= 6) & (h < 12), "morning")
        .when((h >= 12) & (h < 14), "noon")
        .when((h >= 14) & (h < 18), "afternoon")
        .when((h >= 18) & (h < 22), "evening")
        .otherwise("night")
    )


def classify_behavior(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Behaviour flags and day part of each log with a user and a valid time."""
    df = with_epoch(logs, "logs").where(not_blank("user_id") & F.col("event_time").isNotNull())
    opa = F.col("opa")
    is_pageview = opa.isin("pageinfo", "pageview")
    is_product_view = (opa == "product") & F.col("product_id").isNotNull()
    return df.select(
        "log_id",
        "user_id",
        "event_time",
        F.coalesce((F.col("log_type") == "search") | F.col("keywords").isNotNull(), F.lit(False)).alias("is_search"),
        F.col("order_id").isNotNull().alias("is_purchase"),
        F.coalesce(is_pageview, F.lit(False)).alias("is_pageview"),
        F.coalesce(is_product_view, F.lit(False)).alias("is_product_view"),
        F.coalesce(is_pageview | is_product_view, F.lit(False)).alias("is_browse"),
        F.coalesce(opa == "click", F.lit(False)).alias("is_click"),
        F.coalesce(opa == "cart", F.lit(False)).alias("is_cart"),
        day_part("event_time", tz).alias("day_part"),
    )


def behavior_tags(has_purchase: Column, has_search: Column, has_browse: Column, login_days: Column) -> Column:
    loyalty = F.when(login_days >= 7, "loyal_user").when(login_days >= 3, "regular_user").otherwise("new_user")
    return F.array_compact(
        F.array(
            F.when(has_purchase, F.lit("active_buyer")),
            F.when(has_search, F.lit("frequent_searcher")),
            F.when(has_browse, F.lit("active_browser")),
            loyalty,
        )
    )


def _busiest_part(counts: list[Column]) -> Column:
    """Day part with most rows, ties by name; ``counts`` follow DAY_PARTS."""
    pairs = F.array(*[F.struct((-c).alias("neg"), F.lit(p).alias("part")) for c, p in zip(counts, DAY_PARTS)])
    return F.array_sort(pairs)[0]["part"]


def user_profiles(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One behaviour profile per user."""
    b = classify_behavior(logs, tz).withColumn("ds", local_date("event_time", tz))
    part_counts = [F.count_if(F.col("day_part") == p) for p in DAY_PARTS]
    agg = b.groupBy("user_id").agg(
        F.array_sort(F.collect_set("ds")).alias("login_dates"),
        F.bool_or("is_purchase").alias("has_purchase"),
        F.bool_or("is_search").alias("has_search"),
        F.bool_or("is_browse").alias("has_browse"),
        F.bool_or("is_pageview").alias("has_pageview"),
        F.count_if("is_purchase").alias("purchase_count"),
        F.count_if("is_search").alias("search_count"),
        F.count_if("is_browse").alias("browse_count"),
        F.count(F.lit(1)).alias("total_events"),
        _busiest_part(part_counts).alias("login_time_period"),
        F.max("event_time").alias("last_login_time"),
    )
    days = F.size("login_dates").cast("int")
    return agg.select(
        "user_id",
        "login_dates",
        days.alias("login_days_count"),
        "has_purchase",
        "has_search",
        "has_browse",
        "has_pageview",
        "purchase_count",
        "search_count",
        "browse_count",
        "total_events",
        "login_time_period",
        "last_login_time",
        behavior_tags(F.col("has_purchase"), F.col("has_search"), F.col("has_browse"), days).alias("behavior_tags"),
    )


def profile_updates(logs: DataFrame, every: int = 5, tz: str = BUSINESS_TZ) -> DataFrame:
    """Running profile at each user's 5th, 10th, ... event (event time, then log id).

    Running counts are computed per (user, hour) chunk on top of per-chunk
    totals, so a user with a large share of all events is not folded by a
    single task."""
    b = classify_behavior(logs, tz).withColumn("ds", local_date("event_time", tz))
    b = b.withColumn("_hour", F.floor(F.unix_micros("event_time") / 3_600_000_000))
    by_day = Window.partitionBy("user_id").orderBy("ds")
    days = b.select("user_id", "ds").distinct().withColumn("login_days_count", F.row_number().over(by_day))
    values = {
        "purchase_count": F.col("is_purchase").cast("long"),
        "search_count": F.col("is_search").cast("long"),
        "browse_count": F.col("is_browse").cast("long"),
        **{f"_n_{p}": (F.col("day_part") == p).cast("long") for p in DAY_PARTS},
    }
    df = chunked_running_sums(b, "user_id", "_hour", ["event_time", "log_id"], values, "event_number")
    df = df.where(F.col("event_number") % every == 0).join(days, ["user_id", "ds"])
    tags = behavior_tags(F.col("purchase_count") > 0, F.col("search_count") > 0, F.col("browse_count") > 0, F.col("login_days_count"))
    return df.select(
        "user_id",
        "event_number",
        "login_days_count",
        "purchase_count",
        "search_count",
        "browse_count",
        _busiest_part([F.col(f"_n_{p}") for p in DAY_PARTS]).alias("login_time_period"),
        F.col("event_time").alias("last_login_time"),
        tags.alias("behavior_tags"),
    )


def profile_documents(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """(_id, doc): one JSON document per user profile."""
    p = user_profiles(logs, tz)
    doc = F.to_json(F.struct(*p.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"})
    return p.select(F.col("user_id").alias("_id"), doc.alias("doc"))


# --------------------------------------------------------------- product ids

def clean_product_ids(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("product_id").isNotNull()).select(
        "log_id", F.col("product_id").alias("raw_product_id"), clean_log_product_id("product_id").alias("product_id")
    )
