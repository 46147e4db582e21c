"""Rules of the shopper and audit jobs on small rows made up for the tests."""

import datetime as dt
import json

import pytest

from storelens.plans import audit, shoppers


def test_baskets(spark):
    # Of 10 orders, 4 hold product 1, 5 hold product 2 and 2 hold both.
    items = [(o, 1) for o in range(4)] + [(o, 2) for o in range(2, 7)] + [(o, 3) for o in range(7, 10)] + [(0, 1), (20, None)]
    rows = {(r.sku_id, r.companion_sku_id): r for r in shoppers.bought_together(spark.createDataFrame(items, "order_id long, sku_id long")).collect()}
    assert {k: (r.order_count, r.confidence, r.lift) for k, r in rows.items()} == {(1, 2): (2, 0.5, 1.0), (2, 1): (2, 0.4, 1.0)}


def test_search_leads_to_a_view_but_not_to_a_payment_after_a_pause(spark):
    start = 1772330400  # 10:00 in the shop
    visits = [("search", 0), ("search", 300), ("product_detail", 300), ("payment", 300 + 7201), ("search", 300 + 7201), ("payment", 300 + 14401)]
    rows = [(f"l{n}", "u", str(start + at), page, '["coat", "coat"]' if page == "search" else None, None) for n, (page, at) in enumerate(visits)]
    logs = spark.createDataFrame(rows + rows, "log_id string, user_id string, ts string, log_type string, keywords string, user_comment string")
    found = shoppers.search_conversion(logs).collect()
    assert [tuple(r) for r in found] == [("coat", 3, 1, 1, pytest.approx(1 / 3))]


def test_sales_go_to_the_latest_channel_before_them(spark):
    def visit(user, time, channel):
        ms = int(dt.datetime(2026, 3, 1, *time, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp() * 1000)
        return (json.dumps({"common": {"uid": user, "ch": channel}, "ts": ms}),)

    logs = [visit("1", (8, 0), "web"), visit("1", (8, 0), "app"), visit("1", (12, 30), "shop"), visit("2", (9, 0), " "), visit("x", (9, 0), "app")]
    orders = [(1, 1, "03/01/2026 08:00:00", 1.005), (2, 1, "03/01/2026 12:29:59", None), (3, 1, "03/01/2026 12:30:00", 2.0), (4, 2, "03/01/2026 10:00:00", 3.0), (5, 2, "soon", 3.0)]
    orders = [(i, u, t, a, "1002") for i, u, t, a in orders]
    found = shoppers.channel_attribution(
        spark.createDataFrame(logs + logs, "log string"),
        spark.createDataFrame(orders + orders, "id long, user_id long, create_time string, final_total_amount double, order_status string"),
    )
    assert {r.channel: (r.order_count, r.buyer_count, float(r.order_amount)) for r in found.collect()} == {"app": (2, 1, 1.01), "shop": (1, 1, 2.0), None: (1, 1, 3.0)}


def test_loading_again_changes_only_the_count_of_repeated_loads(spark, odd):
    from storelens.sources.tables import Tables

    t = Tables(spark, odd)
    counts = lambda found: {(r.table_name, r.check_name): (r.checked_count, r.bad_count) for r in audit.audit_counts(found).collect()}
    findings = audit.audit_findings(t.order_info, t.order_detail, t.shop_actions, t.sku_info, t.provinces)
    once = counts(findings)
    twice = counts(audit.audit_findings(*[x.unionAll(x) for x in (t.order_info, t.order_detail, t.shop_actions)], t.sku_info, t.provinces))
    assert {k for k in once if once[k] != twice[k]} == {(table, "repeated_load") for table in audit.CHECKS}
    failing = audit.failing_rows(findings)
    assert failing.count() == sum(bad for _, bad in once.values()) > 0
    assert all(json.loads(r.row) for r in failing.limit(50).collect())
    empty = audit.audit_findings(*[x.limit(0) for x in (t.order_info, t.order_detail, t.shop_actions)], t.sku_info, t.provinces)
    assert set(counts(empty).values()) == {(0, 0)} and len(counts(empty)) == 10
