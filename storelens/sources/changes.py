"""Change-capture envelopes: comment rows, member rows and flattened rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
ACCEPTED_OPS = ["c", "u", "r"]

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_comment", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("ds", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

MEMBER_COLUMNS = ["uname", "birthday", "age", "constellation", "gender", "year_best", "address", "phone_num"]
MEMBER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in MEMBER_COLUMNS]
    + [T.StructField(CORRUPT, T.StringType())]
)

_JSON_OPTS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def distinct_envelopes(changes: DataFrame, table: str | None = None) -> DataFrame:
    """One envelope per ``seq`` (repeated envelopes are identical copies)."""
    df = changes if table is None else changes.where(F.col("source.table") == table)
    return df.dropDuplicates(["seq"])


def comment_envelopes(changes: DataFrame, repeated: bool = False) -> DataFrame:
    """Comment envelopes with the parsed row ``c`` and a ``reject_reason``
    (null when the comment can be moderated); with ``repeated`` also those
    that came again."""
    env = changes.where(F.col("source.table") == "user_comment") if repeated else distinct_envelopes(changes, "user_comment")
    env = env.withColumn("c", F.from_json("after", COMMENT_SCHEMA, _JSON_OPTS))
    readable = F.col("c").isNotNull() & F.col(f"c.{CORRUPT}").isNull()
    text = F.col("c.user_comment")
    reason = (
        F.when(~F.col("op").isin(ACCEPTED_OPS) | F.col("after").isNull() | ~readable, "op_not_accepted")
        .when(text.isNull() | (F.regexp_replace(text, r"^\s+|\s+$", "") == ""), "blank_comment")
        .when(F.col("c.id").try_cast("bigint").isNull(), "missing_id")
        .when(F.col("c.user_id").isNull(), "missing_user")
    )
    # The amount field may arrive as a JSON number or as text; only the raw
    # row tells them apart.
    amount_is_number = F.coalesce(F.col("after").rlike(r'"total_amount"\s*:\s*-?[0-9]'), F.lit(False))
    return env.withColumn("reject_reason", reason).withColumn("amount_is_number", amount_is_number)


def comment_rejects(changes: DataFrame) -> DataFrame:
    env = comment_envelopes(changes)
    return env.where(F.col("reject_reason").isNotNull()).select("seq", "op", "reject_reason")


def accepted_comments(changes: DataFrame, repeated: bool = False) -> DataFrame:
    """(seq, source, id, order_id, user_id, user_comment, total_amount text,
    amount_is_number, ds, ts) of comments that can be moderated."""
    env = comment_envelopes(changes, repeated).where(F.col("reject_reason").isNull())
    return env.select(
        "seq", "source", "amount_is_number",
        F.col("c.id").try_cast("bigint").alias("id"), *[F.col(f"c.{f}").alias(f) for f in ("order_id", "user_id", "user_comment", "total_amount", "ds", "ts")],
    )


def member_changes(changes: DataFrame) -> DataFrame:
    """Member rows of snapshot, insert and update envelopes with a user id."""
    env = distinct_envelopes(changes, "user_info").where(F.col("op").isin(ACCEPTED_OPS) & F.col("after").isNotNull())
    env = env.withColumn("m", F.from_json("after", MEMBER_SCHEMA, _JSON_OPTS))
    env = env.where(F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull() & F.col("m.user_id").isNotNull())
    # A cell that isn't the number it should be is null; it doesn't cost the row.
    cells = {c: F.col(f"m.{c}") for c in ["user_id", *MEMBER_COLUMNS]}
    cells["age"] = cells["age"].try_cast("double").try_cast("int")
    return env.select("seq", "op", "ts_ms", *[cell.alias(c) for c, cell in cells.items()])


def flatten_changes(changes: DataFrame) -> DataFrame:
    """(seq, op, table_name, data): each row image with ``op`` and the
    qualified table name added as fields; they replace fields of these names.
    Deletes have no row image."""
    env = distinct_envelopes(changes).where(F.col("after").isNotNull())
    env = env.where(F.col("after").rlike(r"^\s*\{[\s\S]*\}\s*$"))
    table_name = F.concat_ws(".", "source.db", "source.schema", "source.table")
    extra = F.to_json(F.struct(F.col("op").alias("op"), table_name.alias("table_name")))
    added = F.array(F.lit("op"), F.lit("table_name"))
    others = F.map_filter(F.from_json("after", "map<string,variant>"), lambda name, _: ~F.array_contains(added, name))
    image = F.when(F.arrays_overlap(F.json_object_keys("after"), added), F.to_json(others, {"ignoreNullFields": "false"})).otherwise(F.col("after"))
    body = F.regexp_replace(image, r"\}\s*$", "")
    empty = F.regexp_replace(body, r"^\s*\{\s*", "") == ""
    data = F.concat(body, F.when(empty, F.lit("")).otherwise(F.lit(",")), F.expr("substring(extra_json, 2)"))
    return env.withColumn("extra_json", extra).select("seq", "op", table_name.alias("table_name"), data.alias("data"))
