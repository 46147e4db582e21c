"""The comment table follows its source through a snapshot, late and repeated changes and gaps in the log."""

import json
import random

from storelens.plans import comment_table as plan
from storelens.sinks.keyed import KeyedTable
from storelens.streaming import jobs as streams

CHANGES = "seq long, op string, source struct<db: string, schema: string, table: string>, before string, after string, ts_ms long"
ROW = "id long, order_id string, user_id string, user_comment string, total_amount string, ds string, ts long"


class Source:
    """A made-up comment table that changes all the time and logs what it does."""

    def __init__(self, seed):
        self.random, self.rows, self.log = random.Random(seed), {}, []

    def change(self, times):
        for _ in range(times):
            key = self.random.randrange(60)
            old = self.rows.get(key)
            if old and self.random.random() < 0.4:
                op, new = "d", None
                del self.rows[key]
            else:
                op, new = "u" if old else "c", {"id": key, "user_comment": f"text {len(self.log)}", "ts": len(self.log)}
                self.rows[key] = new
            images = [None if row is None else json.dumps(row) for row in (old, new)]
            self.log.append((len(self.log) + 1, op, ("shop", "dbo", "user_comment"), *images, 0))

    def found(self):
        return {key: row["user_comment"] for key, row in self.rows.items()}


def _table(spark, path):
    return KeyedTable(spark, str(path), ["id"], buckets=4, merge=plan.newest_row)


def _texts(table):
    rows = plan.comments_of(table.read()).collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: r.user_comment for r in rows}


def _snapshot(spark, source, table, busy):
    def read(low, high):
        source.change(busy)  # between the position and the read
        rows = [(k, None, None, r["user_comment"], None, None, r["ts"]) for k, r in source.rows.items() if low <= k < high]
        source.change(busy)  # and before the next range
        return spark.createDataFrame(rows, ROW)

    plan.load_snapshot(table, [(0, 20), (20, 45), (45, 60)], read, lambda: len(source.log))


def test_snapshot_and_log_meet_without_loss(spark, tmp_path):
    source = Source(1)
    source.change(200)
    start = len(source.log)
    table = _table(spark, tmp_path / "t")
    _snapshot(spark, source, table, 25)
    source.change(50)
    late_first = [source.log[start + 100 :], source.log[start : start + 130], source.log[start + 40 : start + 90]]
    for part in late_first:
        table.upsert(plan.comment_states(spark.createDataFrame(part, CHANGES)))
    assert _texts(table) == source.found()


def test_second_snapshot_repairs_a_gap_in_the_log(spark, tmp_path):
    source = Source(2)
    source.change(150)
    table = _table(spark, tmp_path / "t")
    table.upsert(plan.comment_states(spark.createDataFrame(source.log[:90], CHANGES)))
    assert _texts(table) != source.found()
    _snapshot(spark, source, table, 0)
    assert _texts(table) == source.found()


def test_changes_that_cannot_be_applied_are_set_aside(spark, tmp_path):
    table = ("shop", "dbo", "user_comment")
    images = ['{"id": 5, "total_amount": 1.50}', '{"id": 5, "user_comment": null, "total_amount": 20.10}', '{"id": "x"}', "[1]", '{"id": 1.5}', "{broken", None]
    rows = [(n, "c", table, None, image, 0) for n, image in enumerate(images)]
    rows += [(20, "t", table, None, '{"id": 6}', 0), (21, "d", table, None, '{"id": 6}', 0), (22, "c", ("shop", "dbo", "user_info"), None, "{}", 0)]
    changes = spark.createDataFrame(rows + rows, CHANGES)
    for part in (changes, changes):  # the second run gets every change again
        part.write.mode("append").parquet(str(tmp_path / "source"))
        stream = spark.readStream.schema(changes.schema).parquet(str(tmp_path / "source"))
        streams.start_current_comments(stream, str(tmp_path / "job")).awaitTermination()
    left = plan.comments_of(streams.comments_state(spark, str(tmp_path / "job")).read()).collect()
    assert [(r.id, r.user_comment, r.total_amount, r.seq) for r in left] == [(5, None, "20.10", 1)]
    rejected = spark.read.parquet(str(tmp_path / "job" / "rejects"))
    assert {r.seq for r in rejected.collect()} == {2, 3, 4, 5, 6, 20, 21}
    gone = spark.createDataFrame([(30, "d", table, '{"id": 5}', None, 0)], CHANGES)
    assert plan.current_comments(changes.unionByName(gone)).count() == 0
    assert plan.current_comments(changes.limit(0)).count() == 0
