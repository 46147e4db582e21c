"""Warehouse inputs: de-duplicated fact tables, typed order times and parsed
app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens import BUSINESS_TZ
from storelens.functions.times import local_date, parse_local_time

CORRUPT = "_corrupt_record"

# Numbers are read as text first, so that one odd value doesn't cost the whole line.
APP_LOG_SCHEMA = T.StructType(
    [
        T.StructField(
            "common",
            T.StructType([T.StructField(f, T.StringType()) for f in ("mid", "uid", "sid", "ch", "ar", "os", "ba", "vc", "is_new")]),
        ),
        T.StructField(
            "page",
            T.StructType(
                [
                    T.StructField("page_id", T.StringType()),
                    T.StructField("last_page_id", T.StringType()),
                    T.StructField("during_time", T.StringType()),
                    T.StructField("item", T.StringType()),
                    T.StructField("item_type", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "displays",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("item", T.StringType()),
                        T.StructField("item_type", T.StringType()),
                        T.StructField("pos_id", T.StringType()),
                        T.StructField("order", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("ts", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def orders_once(order_info: DataFrame) -> DataFrame:
    """One row per order id (repeated loads are identical copies)."""
    return order_info.dropDuplicates(["id"])


def lines_once(order_detail: DataFrame) -> DataFrame:
    return order_detail.dropDuplicates(["id"])


def actions_once(shop_actions: DataFrame) -> DataFrame:
    return shop_actions.dropDuplicates(["action_id"])


def dated_orders(order_info: DataFrame, tz: str = BUSINESS_TZ, last: str | None = None, days: int | None = None) -> DataFrame:
    """Orders (one per id) with a parseable create time, its instant
    ``created`` and local ``order_date``.

    With ``last``, only orders up to that date, and with ``days`` only those of
    so many days ending on it; others are dropped before repeated loads are
    looked for."""
    o = order_info.withColumn("created", parse_local_time("create_time", tz=tz)).where(F.col("created").isNotNull())
    o = o.withColumn("order_date", local_date("created", tz))
    if last is not None:
        age = F.datediff(F.lit(last).cast("date"), "order_date")
        o = o.where((age >= 0) & (age < days) if days else age >= 0)
    return orders_once(o)


def parse_app_logs(app_logs: DataFrame, distinct_lines: bool = False, tz: str = BUSINESS_TZ) -> DataFrame:
    """Readable app log lines as (common, page, displays, ts, event_time, log_date).

    ``distinct_lines`` counts identical lines once."""
    src = app_logs.select("log").distinct() if distinct_lines else app_logs.select("log")
    parsed = src.select(F.from_json("log", APP_LOG_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}).alias("j"))
    ok = parsed.where(F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull())
    number = lambda c: F.coalesce(c.try_cast("long"), c.try_cast("double").try_cast("long"))
    page = F.when(F.col("j.page").isNotNull(), F.col("j.page").withField("during_time", number(F.col("j.page.during_time"))))
    displays = F.transform("j.displays", lambda d: F.when(d.isNotNull(), d.withField("pos_id", number(d["pos_id"])).withField("order", number(d["order"]))))
    read = ok.select("j.common", page.alias("page"), displays.alias("displays"), number(F.col("j.ts")).alias("ts"))
    time = F.timestamp_millis("ts")
    return read.select("*", time.alias("event_time"), local_date(time, tz).alias("log_date"))


def page_logs(app_logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Distinct readable lines with a page object and a session id."""
    return parse_app_logs(app_logs, True, tz).where(F.col("page").isNotNull() & F.col("common.sid").isNotNull())


def explode_impressions(app_logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """(product_id, mid, log_date): one row per SKU impression in display lists."""
    logs = parse_app_logs(app_logs, False, tz)
    d = logs.select(F.col("common.mid").alias("mid"), "log_date", F.explode("displays").alias("d"))
    d = d.where((F.col("d.item_type") == "sku_id") & F.col("d.item").rlike(r"^[0-9]+$"))
    return d.select(F.col("d.item").try_cast("bigint").alias("product_id"), "mid", "log_date").where(F.col("product_id").isNotNull())
