"""Order storage jobs: salted wide-column cells, range scans and key
lookups over them, keyed deletes, the typed order table and the
pipe-separated partition export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.text import hash_bucket
from storelens.functions.times import parse_local_time
from storelens.session import fresh_dir
from storelens.sinks.keyed import KeyedTable

SALT_BUCKETS = 4
CELL_QUALIFIERS = ["order_id", "create_time", "amount", "status"]
AMOUNT_COLUMNS = ["final_total_amount", "original_total_amount", "benefit_reduce_amount", "feight_fee"]


def salted_order_cells(order_info: DataFrame, buckets: int = SALT_BUCKETS, tz: str = BUSINESS_TZ) -> DataFrame:
    """(bucket, row_key, qualifier, value) string cells under salted row keys
    ``hash_NN|epoch_ms|order_id``; a null value gives no cell."""
    o = order_info.distinct().withColumn("created", parse_local_time("create_time", tz=tz)).where(F.col("created").isNotNull())
    oid = F.col("id").cast("string")
    o = o.withColumn("oid", oid).withColumn("bucket", hash_bucket("oid", buckets))
    row_key = F.format_string("hash_%02d|%d|%s", F.col("bucket"), F.unix_millis("created"), F.col("oid"))
    cells = F.array(
        F.struct(F.lit("order_id").alias("q"), F.col("oid").alias("v")),
        F.struct(F.lit("create_time").alias("q"), F.col("create_time").alias("v")),
        F.struct(F.lit("amount").alias("q"), F.when(F.col("final_total_amount").isNotNull(), F.format_string("%.2f", F.col("final_total_amount"))).alias("v")),
        F.struct(F.lit("status").alias("q"), F.col("order_status").alias("v")),
    )
    out = o.select("bucket", row_key.alias("row_key"), F.explode(cells).alias("c"))
    out = out.select("bucket", "row_key", F.col("c.q").alias("qualifier"), F.col("c.v").alias("value"))
    out = out.where(F.col("value").isNotNull())
    return out.dropDuplicates(["row_key", "qualifier"])


def pivot_cells(cells: DataFrame) -> DataFrame:
    """Rows back from cells: one column per qualifier, missing cells null."""
    return cells.groupBy("row_key").pivot("qualifier", CELL_QUALIFIERS).agg(F.first("value"))


def salted_range_scan(cells: DataFrame, bucket: int, lo: str, hi: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Cells of one salt bucket whose epoch_ms lies in the local times [lo, hi]."""
    lo_ms = F.unix_millis(parse_local_time(F.lit(lo), "yyyy-MM-dd HH:mm:ss", tz))
    hi_ms = F.unix_millis(parse_local_time(F.lit(hi), "yyyy-MM-dd HH:mm:ss", tz))
    epoch = F.split("row_key", r"\|").getItem(1).try_cast("long")
    picked = cells.where((F.col("bucket") == bucket) & F.col("row_key").startswith(f"hash_{bucket:02d}|") & epoch.between(lo_ms, hi_ms))
    return pivot_cells(picked).select("row_key", *CELL_QUALIFIERS)


def order_cells_lookup(cells: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Stored rows whose order_id cell is in ``order_ids`` (column ``order_id``,
    text), with the number of stored row keys on every row."""
    keys = cells.where(F.col("qualifier") == "order_id").join(
        order_ids.select(F.col("order_id").cast("string").alias("value")), "value", "left_semi"
    ).select("row_key")
    rows = pivot_cells(cells.join(keys, "row_key", "left_semi"))
    total = cells.agg(F.count_distinct("row_key").alias("total_rows"))
    tagged = rows.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return tagged.select("row_key", *CELL_QUALIFIERS, "total_rows")


def delete_by_keys(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The table without rows whose key is in ``keys``."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


def delete_from_table(table: DataFrame, keys: DataFrame, key: str = "id", path: str | None = None, buckets: int = 16) -> DataFrame:
    """Stores ``table`` by key at ``path``, by default a new folder, deletes ``keys`` there and returns what is left.

    Only the buckets that hold deleted keys are written again."""
    stored = KeyedTable(table.sparkSession, path or fresh_dir(table.sparkSession, "orders"), [key], buckets=buckets)
    stored.upsert(table)
    stored.delete(keys)
    left = stored.read()
    return table.limit(0) if left is None else left


def typed_orders(order_info: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """All distinct orders with parsed times (create time may be null) and typed money."""
    o = order_info.dropDuplicates(["id"])
    return o.select(
        "id", "order_status", "user_id", "province_id",
        *[F.col(c).cast("decimal(16,2)").alias(c) for c in AMOUNT_COLUMNS],
        *[parse_local_time(c, tz=tz).alias(c) for c in ("create_time", "operate_time", "expire_time")],
        F.try_to_timestamp(F.col("ds"), F.lit("yyyyMMdd")).cast("date").alias("ds"),
        F.col("create_time").alias("raw_create_time"),
    )


def order_info_typed(order_info: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    return typed_orders(order_info, tz).where(F.col("create_time").isNotNull()).drop("raw_create_time")


def order_info_rejects(order_info: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Orders whose create time does not parse, as stored."""
    bad = typed_orders(order_info, tz).where(F.col("create_time").isNull()).select("id")
    return order_info.dropDuplicates(["id"]).join(bad, "id", "left_semi")


EXPORT_COLUMNS = ["id", "order_status", "user_id", "final_total_amount", "create_time", "order_comment", "ds"]


def load_order_partition(order_info: DataFrame, ds: str) -> DataFrame:
    """Rows of one load-day partition, repeated loads kept."""
    return order_info.where(F.col("ds") == ds).select(*EXPORT_COLUMNS)


def export_order_partition(spark, order_info: DataFrame, table_path: str, export_path: str, ds: str) -> DataFrame:
    """Store the order table partitioned by load day, scan one partition
    (pruned at planning time) and write it as a pipe-separated export;
    returns the export read back with the same format."""
    from pyspark.sql import types as T

    from storelens.sinks.files import read_delimited, read_partition, write_delimited, write_partitioned_table

    write_partitioned_table(order_info, table_path, "ds")
    part = read_partition(spark, table_path, "ds", ds, order_info.schema).select(*EXPORT_COLUMNS)
    write_delimited(part, export_path)
    schema = T.StructType([part.schema[c] for c in EXPORT_COLUMNS])
    return read_delimited(spark, export_path, schema)


def rebuild_typed_orders(spark, order_info: DataFrame, table_root: str, version: int, tz: str = BUSINESS_TZ) -> DataFrame:
    """Publish the typed order table as a new version partitioned by day.

    Earlier versions stay in place as the backup of the table being
    replaced; rows whose create time does not parse go to the version's
    quarantine folder.  Rerunning a version rewrites the same folders."""
    typed = order_info_typed(order_info, tz)
    typed.write.mode("overwrite").partitionBy("ds").parquet(f"{table_root}/version={version}/table")
    order_info_rejects(order_info, tz).write.mode("overwrite").parquet(f"{table_root}/version={version}/quarantine")
    return spark.read.parquet(f"{table_root}/version={version}/table")
