import datetime as dt
from decimal import Decimal

import pytest
from storelens.plans import orders as plan
from tests.compare import assert_same


def _feed(spark, rows):
    import json

    payloads = [(i, 0, dt.datetime(2026, 1, 1), json.dumps(p) if isinstance(p, dict) else p) for i, p in enumerate(rows)]
    return spark.createDataFrame(payloads, "feed_offset long, feed_partition int, arrival_time timestamp, payload string")


def _at(hh, mm, ss=0):
    # 2025-10-27 local (UTC+8) clock time as epoch seconds
    return int(dt.datetime(2025, 10, 27, hh, mm, ss, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp())


def test_dashboard_hand_case(spark):
    rows = [
        {"id": "a", "product_id": "p1", "total_amount": "10.00", "ts": _at(0, 3)},
        {"id": "b", "product_id": "p2\n", "total_amount": " 30.00 ", "ts": str(_at(0, 10) * 1000)},
        {"id": "c", "product_id": "p1\\n", "total_amount": "25.00", "ts": _at(0, 35)},
        {"id": "d", "product_id": "p3", "total_amount": "n/a", "ts": _at(0, 1)},
        "{truncated",
        "",
        None,
    ]
    out = {r["window_end"]: r for r in plan.gmv_dashboard(_feed(spark, rows)).collect()}
    assert len(out) == 144
    assert out["2025-10-27 00:10:00"]["gmv"] == Decimal("10.00")
    assert out["2025-10-27 00:10:00"]["top5_ids"] == "a"
    assert out["2025-10-27 00:20:00"]["gmv"] == Decimal("40.00")
    assert out["2025-10-27 00:30:00"]["top5_ids"] == "b,a"
    assert out["2025-10-27 00:30:00"]["top5_product_ids"] == "p2,p1"
    assert out["2025-10-27 00:40:00"]["gmv"] == Decimal("65.00")
    assert out["2025-10-27 00:40:00"]["top5_ids"] == "b,c,a"
    assert out["2025-10-27 00:40:00"]["top5_product_ids"] == "p1,p2"
    assert out["2025-10-28 00:00:00"]["gmv"] == Decimal("65.00")


def test_top_with_negative_amounts_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append({
            "id": str(rnd.randint(1, 30)),
            "product_id": f"p{rnd.randint(1, 8)}",
            "total_amount": str(round(rnd.uniform(-50, 200), 2)),
            "ts": _at(rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(0, 59)),
        })
    feed = _feed(spark, rows)
    got = {(r["window_end"], r["rank"]): (r["product_id"], r["amount"]) for r in plan.cumulative_top_products(feed, n=3).collect()}
    # brute force in plain Python
    start = dt.datetime(2025, 10, 26, 16, 0)
    for j in range(1, 145):
        end = start + dt.timedelta(minutes=10 * j)
        sums = {}
        for r in rows:
            t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r["ts"])
            if t < end:
                sums[r["product_id"]] = sums.get(r["product_id"], Decimal(0)) + Decimal(r["total_amount"])
        best = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for rank, (p, amount) in enumerate(best, 1):
            assert got[(end, rank)] == (p, amount), (end, rank)


def test_parse_and_reject(spark):
    rows = [{"id": "1", "ts": "1761494400", "total_amount": "x", "sale_num": " 3 "}, "[1,2]", "null", "  "]
    feed = _feed(spark, rows)
    parsed = plan.parse_order_feed(feed) if hasattr(plan, "parse_order_feed") else None
    from storelens.sources.orders import order_feed_rejects, parse_order_feed

    good = parse_order_feed(feed).collect()
    assert len(good) == 1 and good[0]["total_amount"] is None and good[0]["sale_num"] == 3
    assert good[0]["ds"] == dt.date(2025, 10, 27)
    assert sorted(r["feed_offset"] for r in order_feed_rejects(feed).collect()) == [1, 2, 3]


def test_latest_line_is_idempotent(spark):
    rows = [
        {"id": "1", "total_amount": "10", "op": "c", "ts": 1761494400},
        {"id": "1", "total_amount": "12", "op": "u", "ts": 1761494460},
        {"id": " ", "total_amount": "5", "op": "c", "ts": 1761494400},
    ]
    feed = _feed(spark, rows)
    once = plan.order_line_latest(feed).collect()
    twice = plan.order_line_latest(feed.unionByName(feed)).collect()
    assert once == twice
    assert [(r["id"], r["total_amount"], r["op"]) for r in once] == [("1", Decimal("12.00"), "u")]
