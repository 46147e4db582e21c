"""Exchange-rate boards polled as JSON snapshots: change detection,
per-snapshot summaries, stale quotes and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
MAJOR_CURRENCIES = ["USD", "EUR", "JPY"]
# Reference time of the freshness checks when none is given (UTC+8 midnight).
AS_OF = "2026-04-15 00:00:00"
INTERVAL_HOURS = 24

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("currencyCode", T.StringType()),
                        # Read as text: a rate that isn't a number is null and doesn't cost the snapshot.
                        T.StructField("buyRate", T.StringType()),
                        T.StructField("sellRate", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def _as_of_instant(as_of: str):
    from storelens.functions.times import parse_local_time

    return parse_local_time(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")


def snapshot_content(payload) -> "F.Column":
    """Canonical JSON of a payload object without its ``timestamp`` field
    (sorted keys, numbers by value); null when not a JSON object."""
    as_map = F.try_variant_get(F.try_parse_json(payload), "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: k != "timestamp")
    text = F.to_json(F.parse_json(F.to_json(kept)))
    parts = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'), F.lit(0))
    return F.array_join(F.transform(parts, _by_value), "")


def _by_value(part) -> "F.Column":
    """A number in one spelling for all that equal it (1e-5 and 0.00001); other parts stay."""
    number = F.concat_ws("~", part.try_cast("decimal(38,18)").cast("string"), part.try_cast("double").cast("string"))
    return F.when(part.rlike("^-?[0-9]"), number).otherwise(part)


def changed_snapshots(snapshots: DataFrame) -> DataFrame:
    s = snapshots.withColumn("content", snapshot_content(F.col("payload"))).where(F.col("content").isNotNull())
    w = Window.partitionBy("feed").orderBy("polled_at", "snapshot_id")
    s = s.withColumn("_prev", F.lag("content").over(w))
    return s.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("content"))).select("snapshot_id", "feed", "polled_at")


def _parsed(snapshots: DataFrame) -> DataFrame:
    j = F.from_json("payload", QUOTE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    s = snapshots.withColumn("j", j)
    return s.withColumn("readable", F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull())


def quote_summary(snapshots: DataFrame) -> DataFrame:
    s = _parsed(snapshots).where(F.col("readable") & F.col("j.data").isNotNull())
    data = F.col("j.data")
    cols = []
    for cur in MAJOR_CURRENCIES:
        first = F.get(F.filter(data, _is(cur)), 0)
        cols += [first[f"{side}Rate"].try_cast("double").alias(f"{cur.lower()}_{side}") for side in ("buy", "sell")]
    codes = F.array_distinct(F.filter(F.transform(data, lambda q: q["currencyCode"]), lambda c: c.isNotNull()))
    return s.select(
        "snapshot_id", "feed", "polled_at",
        F.size(data).cast("int").alias("quote_count"),
        F.size(codes).cast("int").alias("currency_count"),
        *cols,
    )


def _is(cur: str):
    return lambda q: q["currencyCode"] == cur


def stale_quotes(snapshots: DataFrame, as_of: str = AS_OF, interval_hours: int = INTERVAL_HOURS) -> DataFrame:
    s = _parsed(snapshots)
    quotes = s.where("readable").select("feed", "polled_at", F.explode("j.data").alias("q"))
    quotes = quotes.select("feed", "polled_at", F.col("q.currencyCode").alias("currency"), F.col("q.buyRate").try_cast("double").alias("buy"))
    # Keys: every board times every currency seen.  Boards and currency
    # codes are small domains; one aggregation collects both sets into a
    # single row, which is expanded into the pairs.
    names = snapshots.select(F.col("feed").alias("v"), F.lit("feed").alias("kind")).unionByName(
        quotes.where(F.col("currency").isNotNull()).select(F.col("currency").alias("v"), F.lit("code").alias("kind"))
    )
    sets = names.agg(
        F.collect_set(F.when(F.col("kind") == "feed", F.col("v"))).alias("feeds"),
        F.collect_set(F.when(F.col("kind") == "code", F.col("v"))).alias("codes"),
    )
    keys = sets.select(F.explode("feeds").alias("feed"), "codes").select("feed", F.explode("codes").alias("currency"))
    limit = _as_of_instant(as_of)
    last = (
        quotes.where(F.col("buy").isNotNull() & (F.col("polled_at") <= limit))
        .groupBy("feed", "currency")
        .agg(F.max("polled_at").alias("last_quoted"))
    )
    j = keys.join(last, ["feed", "currency"], "left")
    stale = F.col("last_quoted").isNull() | (F.col("last_quoted") <= limit - F.make_dt_interval(hours=F.lit(interval_hours)))
    return j.where(stale).select("feed", "currency", "last_quoted")


def freshness_stats(snapshots: DataFrame, as_of: str = AS_OF, interval_hours: int = INTERVAL_HOURS) -> DataFrame:
    limit = _as_of_instant(as_of)
    s = _parsed(snapshots).where(F.col("polled_at") <= limit)
    obj = F.try_variant_get(F.try_parse_json("payload"), "$", "map<string,variant>").isNotNull()
    fresh = F.col("polled_at") >= limit - F.make_dt_interval(hours=F.lit(interval_hours))
    return s.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("feed").alias("covered_feeds"),
        F.count_if(fresh).alias("fresh_rows"),
        F.count_if(~obj).alias("fallback_rows"),
    )
