"""Keyed upserts are idempotent, and the stream jobs equal their batch jobs
on small rows built here, including a replay after a restart."""

import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from storelens.plans import orders as order_plans
from storelens.sinks.keyed import KeyedTable, newest
from storelens.streaming import jobs as streams


def test_upsert_replaces_by_key_and_replays(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    t = KeyedTable(spark, root + "/t", ["k"])
    t.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    t.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), 1)
    first = sorted(map(tuple, t.read().collect()))
    # replaying batch 1 (same rows, same version) leaves the table unchanged
    t.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), 1)
    assert sorted(map(tuple, t.read().collect())) == first == [(1, "a"), (2, "c"), (3, "d")]


FEED_SCHEMA = "feed_offset long, feed_partition int, arrival_time timestamp, payload string"


def _feed_rows(start, n):
    base = int(dt.datetime(2025, 10, 27, tzinfo=dt.timezone.utc).timestamp())
    rows = []
    for i in range(start, start + n):
        p = {"id": str(i % 7), "product_id": f"p{i % 3}", "total_amount": str(10 + i), "ts": base + 97 * i}
        rows.append((i, 0, dt.datetime(2025, 10, 27) + dt.timedelta(seconds=97 * i), json.dumps(p)))
    return rows


def test_gmv_stream_equals_batch_and_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="gmv-stream-")
    src = work + "/source"
    rows = _feed_rows(0, 300) + [(300, 0, dt.datetime(2031, 1, 1), "{broken")]
    # a far-future line closes every earlier day
    far = {"id": "x", "product_id": "x", "total_amount": "0", "ts": 1956528000}
    rows.append((301, 0, dt.datetime(2032, 1, 1), json.dumps(far)))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    for lo, hi in [(0, 150), (150, 302)]:
        feed.where((F.col("feed_offset") >= lo) & (F.col("feed_offset") < hi)).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
        stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(src)
        q = streams.start_gmv_dashboard(stream, work + "/job", lateness_seconds=3 * 3600)
        q.awaitTermination()
    published = streams.gmv_dashboard_table(spark, work + "/job")
    batch = order_plans.gmv_dashboard(feed.where(F.col("feed_offset") < 300))
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, batch.collect()))
    assert spark.read.parquet(work + "/job/quarantine").count() == 1


def test_partitioned_upsert_rewrites_touched_days_only(spark):
    root = tempfile.mkdtemp(prefix="keyed-part-") + "/t"
    t = KeyedTable(spark, root, ["ds", "k"], partition_col="ds")
    schema = "ds date, k int, v string"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    t.upsert(spark.createDataFrame([(d1, 1, "a"), (d2, 1, "b")], schema), 0)
    t.upsert(spark.createDataFrame([(d2, 1, "c"), (d2, 2, "d")], schema), 1)
    t.upsert(spark.createDataFrame([(d2, 1, "c"), (d2, 2, "d")], schema), 1)
    assert sorted(map(tuple, t.read().collect())) == [(d1, 1, "a"), (d2, 1, "c"), (d2, 2, "d")]
    # the first day was written once, by version 0 only
    versions = spark.read.option("basePath", root).parquet(root).select("part", "v").distinct().collect()
    assert sorted((str(r["part"]), r["v"]) for r in versions) == [("2026-03-01", 0), ("2026-03-02", 0), ("2026-03-02", 1)]
    assert sorted(map(tuple, t.read(below=1).collect())) == [(d1, 1, "a"), (d2, 1, "b")]


def test_keyed_table_keeps_the_newest_in_any_order(spark, tmp_path):
    batches = [[("a", 1, "old"), ("b", 5, "new")], [("a", 9, "new"), (None, 2, "n")], [("b", 3, "late"), ("a", 1, "old")]]
    frames = [spark.createDataFrame(b, "k string, at int, v_text string") for b in batches]
    tables = []
    for n, order in enumerate(([0, 1, 2], [2, 0, 1, 0, 2])):
        table = KeyedTable(spark, str(tmp_path / str(n)), ["k"], buckets=3, merge=newest(["k"], "at"))
        for k in order:
            table.upsert(frames[k])
        tables.append(sorted(map(str, table.read().collect())))
    assert tables[0] == tables[1] and len(tables[0]) == 3 and "late" not in str(tables[0])


def test_keyed_table_partitions_with_any_value(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["day", "k"], partition_col="day")
    values = ["01", "1", "a b:c/d", "é%20", None]
    for text in ("old", "new"):
        table.upsert(spark.createDataFrame([(v, 1, text) for v in values], "day string, k int, v_text string"))
    assert {(r.day, r.v_text) for r in table.read().collect()} == {(v, "new") for v in values} and table.read().count() == 5
    table.delete(spark.createDataFrame([("01", 1), (None, 1), ("none", 1)], "day string, k int"))
    assert {r.day for r in table.read().collect()} == {"1", "a b:c/d", "é%20"}
    table.delete(table.read())
    assert table.read() is None
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path / "x"), ["k"], partition_col="day")


def test_members_and_lines_do_not_change_when_batches_come_again(spark, odd, tmp_path):
    from storelens.jobs import comments, orders
    from storelens.plans import comments as plan
    from storelens.sources.tables import read_table

    changes = read_table(spark, odd, "change_feed")
    table = KeyedTable(spark, str(tmp_path / "m"), ["user_id"], buckets=4, merge=plan.newest_cells)
    late_first = [changes.where("seq % 3 = 2"), changes.where("seq % 3 < 2"), changes.where("seq % 3 = 0")]
    for part in late_first:
        table.upsert(plan.member_cells(part))
    whole = plan.member_dimension(changes)
    assert _rows(plan.members_of(table.read()), whole.columns) == _rows(whole, whole.columns)
    for job in (comments.member_dimension, orders.order_line_latest):
        path = str(tmp_path / job.__name__)
        first = job(spark, odd, path)
        rows = _rows(first, first.columns)
        assert rows and _rows(job(spark, odd, path), first.columns) == rows


def _fed(start, parts, work):
    """Runs a stream job over each part in turn, the last part's files read by a resumed run."""
    for part in parts:
        part.write.mode("append").parquet(f"{work}/source")
        stream = part.sparkSession.readStream.schema(part.schema).parquet(f"{work}/source")
        start(stream, f"{work}/job").awaitTermination()
    return f"{work}/job"


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_window_streams_count_logs_in_any_order(spark, sf001):
    from storelens.plans import clickstream
    from storelens.sources.tables import read_table

    logs = read_table(spark, sf001, "click_logs")
    latest_first = [logs.where(F.minute("arrival_time") >= 30), logs.where(F.minute("arrival_time") < 30)]
    for start, table, batch in (
        (streams.start_page_views, streams.page_views_table, clickstream.page_views(logs)),
        (streams.start_keyword_windows, streams.keyword_windows_table, clickstream.keyword_windows(logs)),
        (streams.start_device_windows, streams.device_windows_table, clickstream.device_windows(logs)),
    ):
        job = _fed(start, latest_first, tempfile.mkdtemp(prefix="windows-"))
        assert _rows(table(spark, job), batch.columns) == _rows(batch, batch.columns), start.__name__


def test_trending_keywords_stream_equals_batch(spark, sf001):
    from storelens.plans import clickstream
    from storelens.sources.tables import read_table

    logs = read_table(spark, sf001, "click_logs")
    # Made-up searches without terms, far in the future, close every window of the table.
    cells = {"log_id": "closing", "ts": "1956528000", "log_type": "search", "keywords": "[]"}
    closing = logs.limit(1).select(*[
        F.lit(dt.datetime(2032, 1, 1)).alias(c) if c == "arrival_time" else F.lit(cells.get(c)).cast(logs.schema[c].dataType).alias(c) for c in logs.columns
    ])
    job = _fed(streams.start_trending_keywords, [logs, closing, closing], tempfile.mkdtemp(prefix="trending-"))
    batch = clickstream.trending_keywords(logs)
    assert _rows(spark.read.parquet(f"{job}/ranks"), batch.columns) == _rows(batch, batch.columns)


def test_comment_stream_ignores_repeated_envelopes(spark, odd):
    from storelens.plans import comments
    from storelens.sources.tables import read_table

    changes, lexicon = read_table(spark, odd, "change_feed"), read_table(spark, odd, "lexicon")
    work = tempfile.mkdtemp(prefix="comments-")
    job = _fed(lambda s, at: streams.start_comment_moderation(s, lexicon, at), [changes.where("seq % 2 = 0"), changes], work)
    verdicts, rejects = comments.comment_moderation(changes, lexicon), comments.comment_rejects(changes)
    assert _rows(streams.verdicts_table(spark, job), verdicts.columns) == _rows(verdicts, verdicts.columns)
    assert _rows(streams.comment_rejects_table(spark, job), rejects.columns) == _rows(rejects, rejects.columns)
    published = {json.loads(r.value)["seq"] for r in spark.read.text(f"{job}/published").select("value").collect()}
    assert published == {r.seq for r in verdicts.collect()}


FAR = 1956528000  # 2032-01-01


def _far_log(logs, user):
    """A made-up log of a later time, which lets the watermark pass all others."""
    cells = {"log_id": f"far-{user}", "user_id": user, "ts": str(FAR), "log_type": "home", "opa": "pageview"}
    return logs.limit(1).select(*[
        F.timestamp_seconds(F.lit(FAR)).alias(c) if c == "arrival_time" else F.lit(cells.get(c)).cast(logs.schema[c].dataType).alias(c) for c in logs.columns
    ])


def _stored_rows(query):
    return sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])


def test_stream_join_equals_batch_and_forgets_old_rows(spark, odd, tmp_path):
    from storelens.plans import users
    from storelens.sources.tables import read_table

    logs, changes, lexicon = (read_table(spark, odd, t) for t in ("click_logs", "change_feed", "lexicon"))
    far = '{"id": 1, "user_id": "far", "user_comment": "fine", "ts": %d}' % (FAR + 900)
    comment = changes.where("source.table = 'user_comment'").limit(1).withColumns({"seq": F.lit(10**9), "op": F.lit("c"), "after": F.lit(far)})
    halves = [(logs.where("hash(log_id) % 2 = 0"), changes.where("seq % 2 = 0")), (logs.where("not hash(log_id) % 2 <=> 0"), changes.where("seq % 2 = 1"))]
    before = None
    for part in [*halves, (_far_log(logs, "other"), comment)]:
        streamed = []
        for name, rows, table in zip(("logs", "changes"), part, (logs, changes)):
            rows.write.mode("append").parquet(str(tmp_path / name))
            streamed.append(spark.readStream.schema(table.schema).parquet(str(tmp_path / name)))
        # All rows count, whatever their order: the tables span 45 days.
        query = streams.start_logs_with_comments(*streamed, str(tmp_path / "job"), lateness_seconds=90 * 86400)
        query.awaitTermination()
        before, after = _stored_rows(query) if part in halves else before, _stored_rows(query)
    batch = users.join_logs_comments(logs, changes, lexicon)
    assert _rows(streams.logs_with_comments(spark, str(tmp_path / "job")), batch.columns) == _rows(batch, batch.columns) != []
    assert before > 100 and after < 10


def test_session_path_stream_equals_batch_and_forgets_closed_days(spark, odd, tmp_path):
    from storelens.plans import clickstream
    from storelens.sources.tables import read_table

    logs = read_table(spark, odd, "click_logs")
    stored = []
    for part in (logs.where("hash(log_id) % 2 = 0"), logs.where("not hash(log_id) % 2 <=> 0"), _far_log(logs, "far")):
        part.write.mode("append").parquet(str(tmp_path / "logs"))
        stream = spark.readStream.schema(logs.schema).parquet(str(tmp_path / "logs"))
        query = streams.start_session_paths(stream, str(tmp_path / "job"), lateness_seconds=90 * 86400)
        query.awaitTermination()
        stored.append(_stored_rows(query))
    paths, counts = clickstream.session_paths(logs), clickstream.path_counts(logs)
    assert _rows(streams.emitted_paths(spark, str(tmp_path / "job")), paths.columns) == _rows(paths, paths.columns) != []
    assert _rows(streams.path_counts_table(spark, str(tmp_path / "job")), counts.columns) == _rows(counts, counts.columns)
    assert stored[1] > 10 and stored[2] == 1


def test_session_path_state_is_shared_by_users_of_a_day(spark, tmp_path):
    start = int(dt.datetime(2026, 3, 2, 4, tzinfo=dt.timezone.utc).timestamp())
    rows = [(f"l{n}-{k}", f"u{n}", str(start + 60 * k), page) for n in range(300) for k, page in enumerate(["home", "search"])]
    logs = spark.createDataFrame(rows, "log_id string, user_id string, ts string, log_type string")
    logs.write.parquet(str(tmp_path / "logs"))
    stream = spark.readStream.schema(logs.schema).parquet(str(tmp_path / "logs"))
    query = streams.start_session_paths(stream, str(tmp_path / "job"), lateness_seconds=0)
    query.awaitTermination()
    found = streams.emitted_paths(spark, str(tmp_path / "job")).select("user_id", "path_sequence").collect()
    assert sorted(map(tuple, found)) == sorted((f"u{n}", "home -> search") for n in range(300))
    assert 1 < _stored_rows(query) <= 64


def test_users_of_a_part_walk_as_each_does_alone():
    import random

    import pyarrow as pa

    from storelens.operators.sessions import walk
    from storelens.streaming.paths import EVENTS, _walk

    draw, known, alone = random.Random(5), EVENTS.empty_table(), {}
    for day in range(3):
        rows = [(f"u{draw.randrange(9)}", 4, 1000 * day + draw.randrange(900), draw.choice([None, "a", "b"]), draw.choice("xyz")) for _ in range(200)]
        found, known = _walk(pa.concat_tables([known, pa.table(list(zip(*rows)), schema=EVENTS)]), 30, 4, ">")
        want = []
        for user in sorted({r[0] for r in rows}):
            own = sorted((r[2:] for r in rows if r[0] == user), key=lambda r: (r[0], r[1] or "", r[2]))
            alone[user], paths = walk(alone.get(user), [r[0] for r in own], [r[2] for r in own], 30, 4)
            want += [(user, r[1], ">".join(path)) for r, path in zip(own, paths) if len(path) > 1]
        assert list(found.itertuples(index=False, name=None)) == want != []


def test_counts_are_written_only_for_new_paths(spark, odd, tmp_path):
    from storelens.sources.tables import read_table

    logs = read_table(spark, odd, "click_logs")
    logs.write.parquet(str(tmp_path / "logs"))
    stream = spark.readStream.schema(logs.schema).parquet(str(tmp_path / "logs"))
    streams.start_session_paths(stream, str(tmp_path / "job"), lateness_seconds=900 * 86400).awaitTermination()
    assert streams.emitted_paths(spark, str(tmp_path / "job")).count() == 0
    assert not (tmp_path / "job" / "path_counts").exists()


def test_flattened_changes_have_one_op_and_are_published(spark, tmp_path):
    after = ['{"op": "mine", "n": 1.5, "s": "a\\"b"}', '{"id": 1}', "{}", None, "[1]"]
    schema = "seq long, op string, source struct<db: string, schema: string, table: string>, before string, after string, ts_ms long"
    changes = spark.createDataFrame([(n, "c", ("d", "s", "t"), None, a, 0) for n, a in enumerate(after)], schema)
    job = _fed(streams.start_flattened_changes, [changes], str(tmp_path))
    found = sorted((r.value for r in spark.read.text(f"{job}/published").select("value").collect()), key=len)
    tail = {"op": "c", "table_name": "d.s.t"}
    assert [json.loads(f) for f in found] == [tail, {"id": 1} | tail, {"n": 1.5, "s": 'a"b'} | tail]
    assert all(f.count('"op"') == 1 for f in found)


def test_comment_ids_as_text(spark):
    from storelens.sources.changes import comment_rejects

    after = ['{"id": "12", %s}', '{"id": "x", %s}', '{"id": 3, %s}', "{%s}"]
    rows = [(n, "c", ("d", "s", "user_comment"), a % '"user_id": "u", "user_comment": "fine"') for n, a in enumerate(after)]
    changes = spark.createDataFrame(rows, "seq long, op string, source struct<db: string, schema: string, table: string>, after string")
    assert {r.seq: r.reject_reason for r in comment_rejects(changes).collect()} == {1: "missing_id", 3: "missing_id"}


def test_delete_rewrites_the_table(spark, tmp_path):
    from storelens.plans.storage import delete_from_table

    table = spark.range(100).withColumn("v_text", F.lit("x"))
    left = delete_from_table(table, spark.range(0, 100, 7), path=str(tmp_path / "t"))
    assert sorted(r.id for r in left.collect()) == [n for n in range(100) if n % 7]
    assert delete_from_table(table, table, path=str(tmp_path / "u")).count() == 0
