"""Odd values cost a cell, never a row; unreadable tables are errors."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storelens.plans.adhoc import invalid_area_codes
from storelens.sinks.keyed import KeyedTable, read_batches
from storelens.sources.changes import member_changes
from storelens.sources.warehouse import parse_app_logs


def test_member_with_age_as_text_stays(spark):
    source = "named_struct('db', 'shop', 'schema', 'public', 'table', 'user_info')"
    rows = [(1, "c", 0, json.dumps({"user_id": "a", "age": "31"})), (2, "c", 0, json.dumps({"user_id": "b", "age": "old"}))]
    changes = spark.createDataFrame(rows, "seq long, op string, ts_ms long, after string").withColumn("source", F.expr(source))
    assert {r.user_id: r.age for r in member_changes(changes).collect()} == {"a": 31, "b": None}


def test_app_log_with_fractional_duration_stays(spark):
    line = json.dumps({"common": {"mid": "m"}, "page": {"page_id": "home", "during_time": 12.5}, "ts": 1775000000000})
    (row,) = parse_app_logs(spark.createDataFrame([(line,)], "log string")).collect()
    assert (row.page.during_time, row.ts) == (12, 1775000000000)


def test_area_code_with_line_end_is_invalid(spark):
    rows = spark.createDataFrame([(1, "x", "123456\n"), (2, "y", "123456")], "province_id long, province_name string, area_code string")
    assert [r.province_id for r in invalid_area_codes(rows).collect()] == [1]


def test_keyed_table_matches_null_keys_and_missing_folders(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    assert table.read() is None and read_batches(spark, str(tmp_path / "none")) is None
    for version, value in enumerate(("old", "new")):
        table.upsert(spark.createDataFrame([(None, value)], "k string, v_text string"), version)
    assert [r.v_text for r in table.read().collect()] == ["new"]


def test_unreadable_folder_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_batches(spark, str(tmp_path), fmt="parquet", schema="a int, a int").select("a").collect()


def test_snapshots_compare_numbers_by_value(spark):
    from storelens.plans.quotes import changed_snapshots, quote_summary

    texts = ['{"a": 0.00001, "s": "1e-5 \\" 1"}', '{"s": "1e-5 \\" 1", "a": 1e-5, "timestamp": 2}', '{"a": 1.0, "s": ""}', '{"a": 1, "s": ""}', '{"a": -1, "s": ""}']
    rows = spark.createDataFrame([(n, "f", n, text) for n, text in enumerate(texts)], "snapshot_id long, feed string, polled_at long, payload string")
    assert sorted(r.snapshot_id for r in changed_snapshots(rows).collect()) == [0, 2, 4]
    odd = '{"timestamp": "soon", "data": [{"currencyCode": "USD", "buyRate": "7.1", "sellRate": "n/a"}]}'
    (row,) = quote_summary(rows.limit(1).withColumn("payload", F.lit(odd))).collect()
    assert (row.usd_buy, row.usd_sell) == (7.1, None)


def test_profile_updates_where_midnight_falls_inside_an_hour(spark):
    from storelens.plans.clickstream import profile_updates

    # 18:10 to 18:50 UTC spans midnight in India.
    logs = spark.createDataFrame(
        [(str(n), "u", str(1775067000 + 600 * n)) for n in range(5)], "log_id string, user_id string, ts string"
    ).selectExpr("*", "'click' AS opa", "'home' AS log_type", "cast(null AS string) AS keywords", "cast(null AS string) AS order_id", "cast(null AS string) AS product_id")
    assert [r.login_days_count for r in profile_updates(logs, tz="Asia/Kolkata").collect()] == [2]
