import tempfile

from pyspark.sql import functions as F

from storelens.plans import storage
from storelens.sources.tables import read_table


def test_export_round_trip(spark, sf001, odd):
    for folder, ds in ((sf001, "20260310"), (odd, None)):
        orders = read_table(spark, folder, "order_info")
        day = ds or orders.select("ds").first()["ds"]
        work = tempfile.mkdtemp(prefix="export-")
        back = storage.export_order_partition(spark, orders, work + "/table", work + "/export", day)
        want = storage.load_order_partition(orders, day)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_rebuild_keeps_previous_version(spark, sf001):
    orders = read_table(spark, sf001, "order_info")
    root = tempfile.mkdtemp(prefix="rebuild-")
    first = storage.rebuild_typed_orders(spark, orders, root, 1)
    second = storage.rebuild_typed_orders(spark, orders, root, 2)
    assert first.count() == second.count() == storage.order_info_typed(orders).count()
    assert spark.read.parquet(root + "/version=1/table").count() == first.count()
    quarantined = spark.read.parquet(root + "/version=2/quarantine").count()
    assert quarantined == storage.order_info_rejects(orders).count()


def test_click_log_json_round_trip(spark, sf001):
    from storelens.sources.logs import CLICK_LOG_SCHEMA, parse_click_logs, unreadable_click_logs

    logs = read_table(spark, sf001, "click_logs")
    fields = [f.name for f in CLICK_LOG_SCHEMA.fields if f.name != "_corrupt_record"]
    raw = logs.select(F.to_json(F.struct(*fields)).alias("payload"), "arrival_time")
    # made-up broken messages for the test
    bad = spark.createDataFrame([("{\"log_id\": ", None), ("", None)], "payload string, arrival_time timestamp")
    back = parse_click_logs(raw.unionByName(bad))
    assert back.count() == logs.count()
    assert back.exceptAll(logs.select(*fields, "arrival_time")).count() == 0
    assert unreadable_click_logs(bad).count() == 2
