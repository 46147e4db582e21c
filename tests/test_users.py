import datetime as dt


def test_association_states_match_a_walk_over_the_pairs(spark, sf001):
    from collections import defaultdict
    from datetime import timedelta

    from storelens.functions.times import with_epoch
    from storelens.plans import comments, users
    from storelens.sources.tables import read_table

    logs, changes, lexicon = (read_table(spark, sf001, t) for t in ("click_logs", "change_feed", "lexicon"))
    verdicts = comments.comment_moderation(changes, lexicon)
    got = {(r.log_id, r.seq, r.log_time): r for r in users.association_states(logs, verdicts).collect()}
    by_seq = {r.seq: r for r in verdicts.collect()}
    seen = defaultdict(list)
    for r in with_epoch(logs, "logs", "ts", "log_time").collect():
        seen[r.user_id, r.log_id, r.log_time].append(r)
    of_user = defaultdict(set)
    for r in users.join_logs_comments(logs, changes, lexicon).collect():
        of_user[r.user_id].add((r.log_time, r.log_id or "", r.log_id, r.seq))
    n = 0
    for user, pairs in of_user.items():
        last, days, devices, products, orders = None, {}, set(), set(), {}
        for time, _, log_id, seq in sorted(pairs, key=lambda p: (p[0], p[1], p[3])):
            days[(time + timedelta(hours=8)).date()] = time
            for r in seen[user, log_id, time]:
                devices |= {r.device} - {None}
                products |= {r.product_id} - {None}
            if by_seq[seq].order_id is not None:
                orders.setdefault(by_seq[seq].order_id, by_seq[seq].total_amount or 0)
            if last is None or time - last >= timedelta(seconds=600):
                last, row = time, got[log_id, seq, time]
                want = (sorted(days.values(), reverse=True), len(devices), sorted(products), sum(orders.values()), by_seq[seq].sensitive_level)
                assert (row.login_time, row.device_count, row.product_ids, row.total_spend, row.sensitive_level) == want
                n += 1
    assert n == len(got) > 0


def test_first_activities_join_the_logs_once(spark, odd, monkeypatch):
    from storelens.plans import comments, users
    from storelens.sources.changes import accepted_comments
    from storelens.sources.tables import read_table

    joins, join = [], users.interval_join
    monkeypatch.setattr(users, "interval_join", lambda *args: joins.append(args) or join(*args))
    logs, changes, lexicon = (read_table(spark, odd, t) for t in ("click_logs", "change_feed", "lexicon"))
    users.first_activities(logs, accepted_comments(changes), comments.comment_moderation(changes, lexicon))
    assert len(joins) == 1
