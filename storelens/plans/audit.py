"""Checks of the warehouse tables that reports rely on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.times import format_local, parse_local_time

REFERENCES = ["missing_order", "missing_sku"]
#: The checks of each table.
CHECKS = {
    "order_info": ["repeated_load", "bad_create_time", "wrong_day", "missing_province"],
    "order_detail": ["repeated_load", *REFERENCES],
    "shop_actions": ["repeated_load", *REFERENCES],
}


def _finding(table: str, check: str, rows: DataFrame, bad: Column, checked: Column | None = None) -> DataFrame:
    """How many rows each of ``rows`` stands for, how many of them fail, and the row itself if any does."""
    row = F.when(bad > 0, F.to_json("row", {"ignoreNullFields": "false"}))
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        (F.lit(1) if checked is None else checked).cast("long").alias("checked"), bad.cast("long").alias("bad"), row.alias("row"),
    )


def _missing(table: str, check: str, once: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """Rows with a value in ``column``; those whose value isn't a ``key`` of ``known`` fail.

    Rows without a value are left out before the join, where they would all meet in one task."""
    keys = known.select(F.col(key).alias("key"), F.lit(True).alias("found")).distinct()
    rows = once.where(F.col(f"row.{column}").isNotNull()).join(keys, F.col(f"row.{column}") == F.col("key"), "left")
    return _finding(table, check, rows, F.col("found").isNull().cast("int"))


def audit_findings(order_info, order_detail, shop_actions, sku_info, provinces, tz: str = BUSINESS_TZ) -> DataFrame:
    """(table_name, check_name, checked, bad, row) of every checked row.  Apart from the
    check for repeated loads, each id is checked once."""
    found, once = [], {}
    for name, table, key in (("order_info", order_info, "id"), ("order_detail", order_detail, "id"), ("shop_actions", shop_actions, "action_id")):
        once[name] = table.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*table.columns)).alias("row"))
        found.append(_finding(name, "repeated_load", once[name], F.col("copies") - 1, F.col("copies")))
    orders = once["order_info"].withColumn("created", parse_local_time("row.create_time", tz=tz))
    found.append(_finding("order_info", "bad_create_time", orders, F.col("created").isNull().cast("int")))
    same_day = F.col("row.ds").eqNullSafe(format_local("created", "yyyyMMdd", tz))
    found.append(_finding("order_info", "wrong_day", orders.where("created is not null"), (~same_day).cast("int")))
    found.append(_missing("order_info", "missing_province", once["order_info"], "province_id", provinces, "province_id"))
    for name in ("order_detail", "shop_actions"):
        found.append(_missing(name, "missing_order", once[name], "order_id", order_info, "id"))
        found.append(_missing(name, "missing_sku", once[name], "sku_id", sku_info, "id"))
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole


def failing_rows(findings: DataFrame) -> DataFrame:
    """Each failing row as JSON with the check it fails; of a row that was loaded n times, n - 1 copies."""
    copies = findings.where("bad > 0").select("table_name", "check_name", "row", F.explode(F.sequence(F.lit(1), "bad")))
    return copies.drop("col")


def audit_counts(findings: DataFrame) -> DataFrame:
    """One row per check, also where there was nothing to check."""
    names = [(table, check) for table, checks in CHECKS.items() for check in checks]
    listed = findings.sparkSession.createDataFrame(names, "table_name string, check_name string")
    counts = findings.groupBy("table_name", "check_name").agg(F.sum("checked").alias("checked_count"), F.sum("bad").alias("bad_count"))
    return listed.join(counts, ["table_name", "check_name"], "left").fillna(0, ["checked_count", "bad_count"])
