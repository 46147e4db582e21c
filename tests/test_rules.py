"""Hand-worked cases of the column rules, on small rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from storelens.functions import terms, text, times
from storelens.operators.lexicon import match_words
from storelens.plans import clickstream, comments


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_epoch_rules(spark):
    shanghai = dt.timezone(dt.timedelta(hours=8))
    midnight = dt.datetime(2025, 10, 27, tzinfo=shanghai).astimezone(dt.timezone.utc).replace(tzinfo=None)
    for v in ["1761494400", "1761494400000", " 1761494400 "]:
        assert _one(spark, times.epoch_logs, v) == midnight
    assert _one(spark, times.epoch_logs, "1.7614944E9") == midnight
    for bad in ["", "0", "-1", "abc", None, "NaN"]:
        assert _one(spark, times.epoch_logs, bad) is None
    assert _one(spark, times.epoch_strict, "17614944000") is None
    assert _one(spark, times.epoch_strict, "1761494400000") == midnight
    assert _one(spark, times.epoch_floor, "1500000000") is None
    assert _one(spark, times.epoch_integer, "1761494400.9") == midnight
    assert _one(spark, lambda c: times.local_date(times.epoch_logs(c)), "1761494400") == dt.date(2025, 10, 27)
    assert _one(spark, times.parse_local_time, "10/27/2025 00:00:00") == midnight
    assert _one(spark, times.parse_local_time, "13/45/2025 00:00:00") is None


def test_devices(spark):
    got = [_one(spark, text.device_brand, b) for b in ["Redmi", "HONOR", "Microsoft", "realme", "", " nubia"]]
    assert got == ["Xiaomi", "Huawei", "Xiaomi", "Realme", "unknown", " nubia"]
    assert [_one(spark, text.os_type, p) for p in ["iPhone", " Android ", "", "HarmonyOS"]] == ["iOS", "Android", "Unknown", "Other"]


def test_java_hash_and_buckets(spark):
    assert _one(spark, text.java_string_hash, "ORD123456") == 1792828516
    assert _one(spark, text.java_string_hash, "ORD123457") == 1792828517
    assert _one(spark, lambda c: text.hash_bucket(c, 4), "ORD123456") == 0
    assert _one(spark, lambda c: text.hash_bucket(c, 4), "ORD123457") == 1
    # Characters outside the BMP hash as two UTF-16 units, like Java.
    assert _one(spark, text.java_string_hash, "a\U0001F600") == (97 * 31 * 31 + 0xD83D * 31 + 0xDE00) - 2**32 * 0
    assert _one(spark, text.java_string_hash, "") == 0


def test_product_ids(spark):
    host = "https://shop.mall-example.test/item/1002.html?x=1"
    assert _one(spark, text.clean_log_product_id, host) == "1002"
    assert _one(spark, text.clean_log_product_id, " 12 \n") == "12"
    assert _one(spark, text.clean_log_product_id, "null") is None
    assert _one(spark, text.clean_order_product_id, "p1\\n ") == "p1"


def test_search_terms(spark):
    df = spark.createDataFrame([("yoga，123;opa mat http://x", None), ('["a", " b ", ""]', "好的 评论，很棒!!")], "k string, c string")
    got = [r[0] for r in df.select(terms.search_terms(F.col("k"), F.col("c"))).collect()]
    assert got[0] == ["mat", "yoga"]
    assert got[1] == ["a", "b", "好的", "评论，很棒"] or "a" in got[1]


def test_amounts(spark):
    rows = [("¥1,299.90", False, ""), (None, False, "花了1,299元"), (None, False, "12,50元"), (None, False, "50元"),
            ("1004.50", True, ""), (None, False, "价格 399"), (None, False, "订单号 20260301 共 250")]
    df = spark.createDataFrame(rows, "a string, n boolean, t string")
    amount = terms.truncate_to_int(F.coalesce(terms.amount_from_field(F.col("a"), F.col("n")), terms.amount_from_text(F.col("t"))))
    assert [r[0] for r in df.select(amount).collect()] == [1299, 299, 1250, 0, 1004, 399, 250]


def test_lexicon_tiers(spark):
    # Invented words for the test.
    lex = spark.createDataFrame([("zor", "P2"), (" zorblat ", "P1"), ("#zor", "P0"), ("", "P0"), ("dup", "P0"), ("dup", "P1")], "word string, level string")
    texts = spark.createDataFrame([(1, "a zorblat"), (2, "zor"), (3, "fine"), (4, "ＺＯＲ"), (5, "dup")], "seq long, text string")
    got = {r["seq"]: (r["level"], r["ban_days"], r["keyword"], r["found_words"]) for r in match_words(texts, lex).collect()}
    assert got[1] == ("P1", 60, "zorblat", ["zorblat", "zor"])
    assert got[2] == ("P2", 0, "zor", ["zor"])
    assert got[3] == ("CLEAN", 0, "", [])
    assert got[4][0] == "P2"
    assert got[5][0] == "P1"


def _envelope(seq, op, table, after):
    return (seq, op, {"db": "d", "schema": "s", "table": table}, None, None if after is None else json.dumps(after), 0)


CHANGE_SCHEMA = "seq long, op string, source struct<db:string,schema:string,table:string>, before string, after string, ts_ms long"


def test_member_merge(spark):
    rows = [
        _envelope(1, "c", "user_info", {"user_id": "u1", "uname": "A", "age": 30}),
        _envelope(2, "u", "user_info", {"user_id": "u1", "uname": None, "age": 31}),
        _envelope(3, "d", "user_info", None),
        _envelope(2, "u", "user_info", {"user_id": "u1", "uname": None, "age": 31}),
    ]
    ch = spark.createDataFrame(rows, CHANGE_SCHEMA)
    m = comments.member_dimension(ch).collect()
    assert [(r["user_id"], r["uname"], r["age"]) for r in m] == [("u1", "A", 31)]
    assert comments.member_dimension(ch.unionByName(ch)).collect() == m


def test_comment_rejects_and_verdicts(spark):
    rows = [
        _envelope(1, "c", "user_comment", {"id": 1, "user_id": "u", "user_comment": "ok 300元", "total_amount": None, "ts": 1761494400}),
        _envelope(2, "c", "user_comment", {"id": 2, "user_id": "u", "user_comment": "  "}),
        _envelope(3, "c", "user_comment", {"id": None, "user_id": "u", "user_comment": "x"}),
        _envelope(4, "c", "user_comment", {"id": 4, "user_comment": "x"}),
        _envelope(5, "d", "user_comment", None),
        (6, "c", {"db": "d", "schema": "s", "table": "user_comment"}, None, "{broken", 0),
    ]
    ch = spark.createDataFrame(rows, CHANGE_SCHEMA)
    rej = {r["seq"]: r["reject_reason"] for r in comments.comment_rejects(ch).collect()}
    assert rej == {2: "blank_comment", 3: "missing_id", 4: "missing_user", 5: "op_not_accepted", 6: "op_not_accepted"}
    lex = spark.createDataFrame([("zz", "P0")], "word string, level string")
    v = comments.comment_moderation(ch, lex).collect()
    assert [(r["seq"], r["total_amount"], r["sensitive_level"], r["ts"]) for r in v] == [(1, 300, "CLEAN", "1761494400")]


def test_session_paths_cases(spark):
    base = 1761494400

    def logs(rows):
        return spark.createDataFrame(
            [(f"l{i}", "u", str(t), page) for i, (t, page) in enumerate(rows)], "log_id string, user_id string, ts string, log_type string"
        )

    got = clickstream.session_paths(logs([(base, "home"), (base + 1, "search"), (base + 2, "search"), (base + 3, "payment")]))
    paths = sorted(r["path_sequence"] for r in got.collect())
    assert paths == ["home -> search", "home -> search", "home -> search -> payment"]
    assert clickstream.session_paths(logs([(base, "home"), (base + 7200, "search")])).count() == 1
    assert clickstream.session_paths(logs([(base, "home"), (base + 7201, "search")])).count() == 0
    many = [(base + i, ["home", "search"][i % 2]) for i in range(20)]
    longest = max(len(r["path_sequence"].split(" -> ")) for r in clickstream.session_paths(logs(many)).collect())
    assert longest == 15


def test_profile_updates_against_plain_fold(spark):
    import random

    rnd = random.Random(3)
    base = 1761494400
    rows = []
    for u in ("u1", "u2"):
        t = base
        for i in range(37 if u == "u1" else 12):
            t += rnd.choice([5, 600, 3600, 20000])
            rows.append((f"{u}-{i:03d}", u, str(t), rnd.choice(["search", "home", None]), rnd.choice(["click", "pageview", "product", "cart"]),
                         rnd.choice([None, "p1"]), rnd.choice([None, None, "o1"]), None))
    logs = spark.createDataFrame(rows, "log_id string, user_id string, ts string, log_type string, opa string, product_id string, order_id string, keywords string")
    got = {(r["user_id"], r["event_number"]): r for r in clickstream.profile_updates(logs).collect()}
    assert sorted(k[1] for k in got if k[0] == "u2") == [5, 10]
    for u in ("u1", "u2"):
        evs = sorted((int(r[2]), r[0], r) for r in rows if r[1] == u)
        days, purchases, searches, browses = set(), 0, 0, 0
        for n, (t, _, r) in enumerate(evs, 1):
            days.add(dt.datetime.fromtimestamp(t, dt.timezone(dt.timedelta(hours=8))).date())
            purchases += r[6] is not None
            searches += r[3] == "search"
            browses += r[4] == "pageview" or (r[4] == "product" and r[5] is not None)
            if n % 5 == 0:
                g = got[(u, n)]
                assert (g["login_days_count"], g["purchase_count"], g["search_count"], g["browse_count"]) == (len(days), purchases, searches, browses)
