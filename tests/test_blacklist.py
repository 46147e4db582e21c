"""Bans that run at a reference time."""

import datetime as dt

from storelens.jobs import comments as jobs
from storelens.plans.comments import user_blacklist


def test_only_running_bans_count(spark):
    day, now = 86400, 1778774400  # 2026-05-15 00:00 at UTC+8
    # Verdicts made up for the test.
    rows = [
        ("a", now, 60, "P1", "x"), ("a", now - 60 * day, 60, "P0", "ended"), ("a", now - day, 365, "P0", "b"), ("a", now - day, 365, "P0", "B"),
        ("b", now + 1, 365, "P0", "later"), ("c", now - day, 0, "P2", "none"), ("d", "soon", 365, "P0", "y"), ("d", None, 365, "P0", "y"),
        ("e", now - 60 * day + 1, 60, "P1", "z"),
    ]
    rows = [(user, None if ts is None else str(ts), *rest) for user, ts, *rest in rows]
    verdicts = spark.createDataFrame(rows, "user_id string, ts string, blacklist_duration_days int, sensitive_level string, triggered_keyword string")
    got = {r.user_id: tuple(r)[1:] for r in user_blacklist(verdicts).collect()}
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    assert got == {"a": (at(now + 364 * day), "P0", ["B", "b", "x"]), "e": (at(now + 1), "P1", ["z"])}


def test_matches_verdicts_counted_by_hand(spark, sf001):
    now, banned = 1778774400, set()
    for r in jobs.comment_moderation(spark, sf001).collect():
        if r.ts and r.ts.isdigit() and int(r.ts) <= now < int(r.ts) + 86400 * r.blacklist_duration_days:
            banned.add(r.user_id)
    assert banned and {r.user_id for r in jobs.user_blacklist(spark, sf001).collect()} == banned
