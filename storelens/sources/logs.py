"""Decoding of raw click-log messages (JSON text, as read from a topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Fields of one click-log message; ``ts`` and ``keywords`` stay text because
# they arrive as numbers or strings and as arrays or delimited strings.
CLICK_LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("log_id", "user_id", "ts", "log_type", "opa", "product_id", "order_id", "keywords", "user_comment")]
    + [
        T.StructField("device", T.StructType([T.StructField(c, T.StringType()) for c in ("plat", "platv", "brand", "device")])),
        T.StructField("network", T.StructType([T.StructField("network_type", T.StringType())])),
        T.StructField("gis", T.StructType([T.StructField("ip", T.StringType())])),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def parse_click_logs(raw: DataFrame, text_col: str = "payload", arrival_col: str = "arrival_time") -> DataFrame:
    """Click logs from JSON text with an explicit schema; malformed and empty
    messages are dropped (see ``unreadable_click_logs``)."""
    j = F.from_json(text_col, CLICK_LOG_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    parsed = raw.select(j.alias("m"), F.col(arrival_col).alias("arrival_time"))
    ok = parsed.where(F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull())
    return ok.select(*[F.col(f"m.{f.name}").alias(f.name) for f in CLICK_LOG_SCHEMA.fields if f.name != CORRUPT], "arrival_time")


def unreadable_click_logs(raw: DataFrame, text_col: str = "payload") -> DataFrame:
    j = F.from_json(text_col, CLICK_LOG_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    return raw.where(j.isNull() | j[CORRUPT].isNotNull())
