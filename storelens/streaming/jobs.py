"""Structured Streaming forms of the live jobs.

Each ``start_*`` function takes a streaming DataFrame (a Kafka topic or a
file folder read with ``readStream``), a work folder on shared storage and
a trigger, and returns the running query.  Outputs are keyed tables that
are upserted per micro-batch, so a replayed batch after a restart from the
checkpoint leaves them unchanged.

- Running totals (region drill-down) use Spark's own stateful aggregation
  in update mode.  Page views, search-term windows and device windows append
  each micro-batch's counts, which readers add up.
- Session paths keep each user-day's last pages and waiting events in keyed
  state, which goes once the day is over; logs and comments meet in Spark's
  own stream join.
- GMV windows are built from stored sums of the days that a batch closes.
- Labels, profiles and activity snapshots store what came in by the hash of its
  user, and recompute the users of each batch with the plans of the batch jobs,
  so the stream's final state equals the batch result.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens import BUSINESS_TZ
from storelens.functions.times import with_epoch
from storelens.operators.cumulative import with_slice
from storelens.operators.joins import interval_join
from storelens.plans import clickstream, comment_table, comments, geo, orders, users
from storelens.sinks.files import json_lines
from storelens.sinks.keyed import KeyedTable, read_batches, write_batch
from storelens.sources.changes import accepted_comments
from storelens.sources.orders import decode_order_feed
from storelens.functions.text import clean_order_product_id
from storelens.streaming.history import Progress, UserHistory
from storelens.streaming.paths import session_paths_as_they_close

CATCH_UP = {"availableNow": True}
# Parts of the tables by user; a micro-batch rewrites only those of its users.
USER_BUCKETS = 32


def _start(df: DataFrame, name: str, work_dir: str, handler, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.queryName(name).option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(handler)
    return w.trigger(**(trigger or CATCH_UP)).start()


# ---------------------------------------------------------------- GMV windows

def start_gmv_dashboard(
    feed: DataFrame,
    work_dir: str,
    lateness_seconds: float = 1.0,
    n: int = orders.TOP_N,
    step: int = orders.STEP_MINUTES,
    tz: str = BUSINESS_TZ,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the GMV dashboard from the order feed, publishing windows
    once the watermark passes their end (upserted by ds and bounds).

    What is kept of the lines are their sums by day, slice, line and product.  A
    batch reads those of the days whose windows it closes, and no others."""
    spark = feed.sparkSession
    progress = Progress(spark, f"{work_dir}/progress", lateness_seconds)
    keys = ["ds", "slice", "id", "product"]
    summed = lambda rows: rows.groupBy(*keys).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    sums = KeyedTable(spark, f"{work_dir}/sums", keys, partition_col="ds", merge=summed)
    table = KeyedTable(spark, f"{work_dir}/dashboard", ["ds", "window_start", "window_end"], partition_col="ds")

    def day_of(time_us: int) -> str:
        return (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=time_us)).astimezone(ZoneInfo(tz)).date().isoformat()

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        decoded = decode_order_feed(b, tz)
        write_batch(decoded.where(~F.col("readable")).select("feed_offset", "feed_partition", "arrival_time", "payload"),
                    f"{work_dir}/quarantine", batch_id)
        lines = decoded.where(F.col("readable") & F.col("event_time").isNotNull() & F.col("total_amount").isNotNull()).select(
            "feed_offset", "id", clean_order_product_id("product_id").alias("product"),
            F.col("total_amount").cast("decimal(18,2)").alias("amount"), "event_time",
        )
        before = progress.watermark(batch_id)
        late = F.lit(False) if before is None else F.unix_micros("event_time") < F.lit(before)
        write_batch(lines.where(late), f"{work_dir}/late", batch_id)
        sums.upsert(with_slice(lines.where(~late), "event_time", step, tz).select(*keys, "amount"), batch_id)
        now = progress.advance(lines, "event_time", batch_id)
        b.unpersist()
        if now is None or now == before:
            return
        # Accepted lines lie behind the old watermark, so they change no window that was published.
        first, last = "" if before is None else day_of(before), day_of(now)
        stored = sums.read(batch_id + 1, lambda day: day is not None and first <= day <= last)
        if stored is not None:
            closed = orders.gmv_dashboard_from_lines(stored, n, step, tz, closed_until_us=now)
            table.upsert(closed, batch_id)

    return _start(feed, "gmv_dashboard", work_dir, handle, trigger)


def gmv_dashboard_table(spark, work_dir: str) -> DataFrame | None:
    return KeyedTable(spark, f"{work_dir}/dashboard", ["ds", "window_start", "window_end"], partition_col="ds").read()


# -------------------------------------------------------- regional drill-down

def start_region_drilldown(
    logs: DataFrame, ranges: DataFrame, work_dir: str, tz: str = BUSINESS_TZ, trigger: dict | None = None
) -> StreamingQuery:
    """Running visit totals per (ds, province, city, carrier); each
    micro-batch upserts only the keys it changed."""
    located = geo.domestic(geo.geolocate(geo._timed(logs.select("ts", "gis"), tz), ranges))
    counts = located.groupBy("ds", "province", "city", "isp").agg(F.count(F.lit(1)).alias("visit_count"))
    table = KeyedTable(logs.sparkSession, f"{work_dir}/totals", ["ds", "province", "city", "isp"], partition_col="ds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    w = counts.writeStream.queryName("region_drilldown").outputMode("update")
    w = w.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(handle)
    return w.trigger(**(trigger or CATCH_UP)).start()


def region_drilldown_table(spark, work_dir: str) -> DataFrame | None:
    return KeyedTable(spark, f"{work_dir}/totals", ["ds", "province", "city", "isp"], partition_col="ds").read()


# ---------------------------------------------------------------- page views

def _summed(spark, path: str, count: str) -> DataFrame | None:
    """The counts that all micro-batches added, by the columns beside them."""
    added = read_batches(spark, path)
    if added is None:
        return None
    keys = [c for c in added.columns if c not in (count, "batch_id")]
    return added.groupBy(*keys).agg(F.sum(count).alias(count))


def start_page_views(logs: DataFrame, work_dir: str, tz: str = BUSINESS_TZ, trigger: dict | None = None) -> StreamingQuery:
    """Daily business page views; each micro-batch appends what it adds to
    its days, so a view counts however late it arrives."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clickstream.page_views(batch, tz), f"{work_dir}/page_views", batch_id)

    return _start(logs, "page_views", work_dir, handle, trigger)


def page_views_table(spark, work_dir: str) -> DataFrame | None:
    return _summed(spark, f"{work_dir}/page_views", "pv")


# ------------------------------------------------------------- session paths

TOP_PATHS = 10


def start_session_paths(
    logs: DataFrame, work_dir: str, lateness_seconds: float = 5.0, tz: str = BUSINESS_TZ, trigger: dict | None = None
) -> StreamingQuery:
    """Emit session paths for events the watermark has passed, keep path
    counts per (ds, path) up to date, and log the top paths whenever the
    ranking changes.  Later events are left out; Spark's progress reports count
    them, and the late log job lists them."""
    spark = logs.sparkSession
    counts = _path_counts(spark, work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/paths", batch_id)
        emitted = spark.read.schema(batch.schema).parquet(f"{work_dir}/paths/batch_id={batch_id}")
        # Without new paths, the counts and the ranking stay as they are.
        if not emitted.isEmpty():
            counts.upsert(clickstream.counts_of_paths(emitted), batch_id)
            _log_top_change(spark, counts, work_dir, batch_id)

    events = clickstream.business_page_events(logs, tz).where("for_paths")
    paths = session_paths_as_they_close(events, lateness_seconds, tz=tz)
    return _start(paths, "session_paths", work_dir, handle, trigger)


def _path_counts(spark, work_dir: str) -> KeyedTable:
    """Counts by day and path; a batch adds its own to those of the days it touches."""
    keys = ["ds", "path_sequence", "path_length"]
    summed = lambda rows: rows.groupBy(*keys).agg(F.sum("visit_count").alias("visit_count"))
    return KeyedTable(spark, f"{work_dir}/path_counts", keys, partition_col="ds", merge=summed)


def _log_top_change(spark, counts: KeyedTable, work_dir: str, batch_id: int) -> None:
    current = counts.read(below=batch_id + 1)
    if current is None:
        return
    order = [F.col("visit_count").desc(), F.col("ds").asc(), F.col("path_sequence").asc()]
    top = current.orderBy(*order).limit(TOP_PATHS)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    listing = ranked.agg(F.array_sort(F.collect_list(F.struct("rank", "ds", "path_sequence", "visit_count"))).alias("top"))
    previous = read_batches(spark, f"{work_dir}/top_changes")
    if previous is not None:
        last = previous.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).select("top")
        changed = listing.join(last, listing["top"] == last["top"], "left_anti")
    else:
        changed = listing
    write_batch(changed.withColumn("published_batch", F.lit(batch_id)), f"{work_dir}/top_changes", batch_id)


def path_counts_table(spark, work_dir: str) -> DataFrame | None:
    return _path_counts(spark, work_dir).read()


def emitted_paths(spark, work_dir: str) -> DataFrame | None:
    return read_batches(spark, f"{work_dir}/paths")


def top_path_changes(spark, work_dir: str) -> DataFrame | None:
    """One row per published ranking change: batch and the ranked entries."""
    df = read_batches(spark, f"{work_dir}/top_changes")
    if df is None:
        return None
    entries = df.select("published_batch", F.explode("top").alias("e"))
    return entries.select(
        F.col("published_batch").alias("batch"), F.col("e.rank").alias("rank"), F.col("e.ds").alias("ds"),
        F.col("e.path_sequence").alias("path_sequence"), F.col("e.visit_count").alias("visit_count"),
    )


# ----------------------------------------------------------------- profiles

PROFILE_COLUMNS = ["log_id", "user_id", "ts", "log_type", "opa", "product_id", "order_id", "keywords"]


def start_profiles(
    logs: DataFrame, work_dir: str, every: int = 5, tz: str = BUSINESS_TZ, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each user's running profile at every ``every``-th event and the
    latest full profile.

    Events count at their place in time however late they arrive: the users of
    a batch are folded anew from all their events, and rows that change are
    replaced by their key."""
    spark = logs.sparkSession
    # A user's updates are all replaced together, as later events only add to them.
    updates = KeyedTable(spark, f"{work_dir}/updates", ["user_id"], buckets=USER_BUCKETS)
    profiles = KeyedTable(spark, f"{work_dir}/profiles", ["user_id"], buckets=USER_BUCKETS)
    events = UserHistory(spark, f"{work_dir}/events", logs.select(*PROFILE_COLUMNS).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events.add(batch.where(clickstream.not_blank("user_id")), batch_id)
        users = events.batch(batch_id).select("user_id").distinct()
        whole = events.upto(batch_id, events.parts(batch_id)).join(users, "user_id", "left_semi")
        updates.upsert(clickstream.profile_updates(whole, every, tz), batch_id)
        profiles.upsert(clickstream.user_profiles(whole, tz), batch_id)

    return _start(logs, "profiles", work_dir, handle, trigger)


def profile_update_rows(spark, work_dir: str) -> DataFrame | None:
    return KeyedTable(spark, f"{work_dir}/updates", ["user_id"], buckets=USER_BUCKETS).read()


def profiles_table(spark, work_dir: str) -> DataFrame | None:
    return KeyedTable(spark, f"{work_dir}/profiles", ["user_id"], buckets=USER_BUCKETS).read()


# ------------------------------------------------------------------- labels

LOG_COLUMNS = ["log_id", "user_id", "ts", "log_type", "opa", "product_id", "order_id", "keywords", "user_comment",
               "device", "network", "gis", "arrival_time"]
CHANGE_COLUMNS = ["seq", "op", "source", "before", "after", "ts_ms"]


def start_label_updates(
    logs: DataFrame, changes: DataFrame, lexicon: DataFrame, work_dir: str, tz: str = BUSINESS_TZ, trigger: dict | None = None
) -> StreamingQuery:
    """Keep daily user labels current from both streams: every micro-batch
    stores its rows and re-emits (upserts) the labels of the user-days it
    changed; a member change re-emits all of that member's days."""
    spark = logs.sparkSession
    log_schema = logs.select(*LOG_COLUMNS).schema
    change_schema = changes.select(*CHANGE_COLUMNS).schema
    tagged = logs.select(F.lit("log").alias("kind"), F.to_json(F.struct(*LOG_COLUMNS)).alias("row")).unionByName(
        changes.select(F.lit("change").alias("kind"), F.to_json(F.struct(*CHANGE_COLUMNS)).alias("row"))
    )
    labels = KeyedTable(spark, f"{work_dir}/labels", ["user_id", "ds"], partition_col="ds")
    log_hist = UserHistory(spark, f"{work_dir}/logs", log_schema)
    change_hist = UserHistory(spark, f"{work_dir}/changes", change_schema, F.get_json_object("after", "$.user_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        new_logs = b.where(F.col("kind") == "log").select(F.from_json("row", log_schema).alias("r")).select("r.*")
        new_changes = b.where(F.col("kind") == "change").select(F.from_json("row", change_schema).alias("r")).select("r.*")
        log_hist.add(new_logs, batch_id)
        change_hist.add(new_changes, batch_id)
        parts = log_hist.parts(batch_id) | change_hist.parts(batch_id)
        all_logs, all_changes = log_hist.upto(batch_id, parts), change_hist.upto(batch_id, parts)
        stored_logs, stored_changes = log_hist.batch(batch_id), change_hist.batch(batch_id)
        touched = users.strict_logs(stored_logs, tz).select("user_id", "ds")
        verdicts = users.verdict_times(users.comment_moderation(stored_changes, lexicon)).select("user_id", F.col("cds").alias("ds"))
        from storelens.sources.changes import member_changes

        members = member_changes(stored_changes).select("user_id").distinct()
        keys = touched.unionByName(verdicts).distinct()
        relabel = users.user_labels(all_logs.join(keys.select("user_id").unionByName(members).distinct(), "user_id", "left_semi"),
                                    all_changes, lexicon, "day", tz)
        # Both conditions are checked on the same rows, so that labels are built once.
        marked = relabel.join(keys.withColumn("changed", F.lit(True)), ["user_id", "ds"], "left")
        marked = marked.join(members.withColumn("member", F.lit(True)), "user_id", "left")
        labels.upsert(marked.where("changed or member").select(*relabel.columns), batch_id)
        b.unpersist()

    return _start(tagged, "label_updates", work_dir, handle, trigger)


def labels_table(spark, work_dir: str) -> DataFrame | None:
    return KeyedTable(spark, f"{work_dir}/labels", ["user_id", "ds"], partition_col="ds").read()


# ------------------------------------------------------- arrival-time windows

def _append_windows(counts: DataFrame, name: str, work_dir: str, handler, trigger: dict | None) -> StreamingQuery:
    q = counts.writeStream.queryName(name).outputMode("append").option("checkpointLocation", f"{work_dir}/checkpoint")
    return q.foreachBatch(handler).trigger(**(trigger or CATCH_UP)).start()


def start_keyword_windows(
    logs: DataFrame, work_dir: str, minutes: int = 5, tz: str = BUSINESS_TZ, trigger: dict | None = None
) -> StreamingQuery:
    """Search-term counts per tumbling arrival-time window.  Each micro-batch
    appends what it adds to its windows, so logs count in any order."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clickstream.keyword_windows(batch, minutes, tz), f"{work_dir}/windows", batch_id)

    return _start(logs, "keyword_windows", work_dir, handle, trigger)


def keyword_windows_table(spark, work_dir: str) -> DataFrame | None:
    return _summed(spark, f"{work_dir}/windows", "search_count")


def start_trending_keywords(
    logs: DataFrame, work_dir: str, minutes: int = 2, n: int = 10, delay_seconds: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Top terms of every closed arrival-time window: windows are counted in
    the stream and ranked when they are emitted (each exactly once)."""
    rows = clickstream._search_term_rows(logs.withWatermark("arrival_time", f"{delay_seconds} seconds"))
    counts = rows.groupBy(F.window("arrival_time", f"{minutes} minutes").alias("w"), "keyword").agg(
        F.count(F.lit(1)).alias("search_count")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "keyword", "search_count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranked = clickstream._top(batch, ["window_start"], n, [F.col("search_count").desc(), F.col("keyword").asc()])
        write_batch(ranked.select("window_start", "window_end", "rank", "keyword", "search_count"), f"{work_dir}/ranks", batch_id)

    return _append_windows(counts, "trending_keywords", work_dir, handle, trigger)


def start_device_windows(
    logs: DataFrame, work_dir: str, seconds: int = 30, tz: str = BUSINESS_TZ, trigger: dict | None = None
) -> StreamingQuery:
    """Device counts at the three levels per arrival-time window, appended
    per micro-batch like the search-term windows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clickstream.device_windows(batch, seconds, tz), f"{work_dir}/devices", batch_id)

    return _start(logs, "device_windows", work_dir, handle, trigger)


def device_windows_table(spark, work_dir: str) -> DataFrame | None:
    return _summed(spark, f"{work_dir}/devices", "device_count")


# --------------------------------------------------------- logs with comments

def start_logs_with_comments(
    logs: DataFrame, changes: DataFrame, work_dir: str, within: int = users.JOIN_WITHIN_SECONDS,
    lateness_seconds: float = 5.0, trigger: dict | None = None,
) -> StreamingQuery:
    """Pair click logs and comments of one user as both arrive.

    Spark keeps a row until the watermarks of both streams say that no partner
    can come any more; rows that arrive later than ``lateness_seconds`` are left out."""
    allowed = f"{int(lateness_seconds * 1000)} milliseconds"
    left = with_epoch(logs.where(clickstream.not_blank("user_id")), "logs", "ts", "log_time").where(F.col("log_time").isNotNull())
    left = left.select("user_id", "log_id", "log_time").withWatermark("log_time", allowed)
    right = users.verdict_times(accepted_comments(changes, repeated=True)).where(F.col("comment_time").isNotNull())
    right = right.select("user_id", "seq", "comment_time").withWatermark("comment_time", allowed).dropDuplicatesWithinWatermark(["seq"])
    pairs = interval_join(left, right, "user_id", "log_time", "comment_time", within)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("user_id", "log_id", "log_time", "seq", "comment_time"), f"{work_dir}/pairs", batch_id)

    return _start(pairs, "logs_with_comments", work_dir, handle, trigger)


def logs_with_comments(spark, work_dir: str) -> DataFrame | None:
    """The pairs found so far."""
    return read_batches(spark, f"{work_dir}/pairs")


# ------------------------------------------------------------------- comments

def start_comment_moderation(
    changes: DataFrame, lexicon: DataFrame, work_dir: str, publish=None, trigger: dict | None = None
) -> StreamingQuery:
    """Moderate captured comments as they come.

    Verdicts are stored, then handed to ``publish`` (for example a topic
    writer; without one, they are written as JSON lines to ``published``).  A
    replayed batch publishes its verdicts again.  Rejected envelopes go to
    ``rejects`` with their reason."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        write_batch(comments.comment_moderation(b, lexicon), f"{work_dir}/verdicts", batch_id)
        write_batch(comments.comment_rejects(b), f"{work_dir}/rejects", batch_id)
        b.unpersist()
        stored = b.sparkSession.read.parquet(f"{work_dir}/verdicts/batch_id={batch_id}")
        if publish is None:
            write_batch(json_lines(stored), f"{work_dir}/published", batch_id, "text")
        else:
            publish(stored)

    return _start(changes, "comment_moderation", work_dir, handle, trigger)


def start_current_comments(changes: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the comment table as the changes come; those that can't be applied go to ``rejects``.

    To begin with a copy of the source, let ``comment_table.load_snapshot`` fill ``comments_state``
    first, and read the log from the position noted before that."""
    table = comments_state(changes.sparkSession, work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        write_batch(comment_table.inapplicable_changes(b), f"{work_dir}/rejects", batch_id)
        table.upsert(comment_table.comment_states(b))
        b.unpersist()

    return _start(changes, "current_comments", work_dir, handle, trigger)


def comments_state(spark, work_dir: str) -> KeyedTable:
    """The newest change of each comment.  It may get a change twice, so a replayed batch simply adds a version."""
    return KeyedTable(spark, f"{work_dir}/comments", ["id"], buckets=USER_BUCKETS, merge=comment_table.newest_row)


def start_flattened_changes(changes: DataFrame, work_dir: str, publish=None, trigger: dict | None = None) -> StreamingQuery:
    """Publish captured changes as flat rows: ``publish`` gets each batch's rows
    (for example to write ``data`` to a topic); without one, ``data`` goes to
    ``published`` as JSON lines.  A replayed batch publishes its rows again."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = comments.flatten_change_feed(batch)
        if publish is None:
            write_batch(rows.select("data"), f"{work_dir}/published", batch_id, "text")
        else:
            publish(rows)

    return _start(changes, "flattened_changes", work_dir, handle, trigger)


def _one_per_envelope(spark, path: str) -> DataFrame | None:
    """Stored rows without those of envelopes that came again in a later batch."""
    rows = read_batches(spark, path)
    return None if rows is None else rows.drop("batch_id").dropDuplicates(["seq"])


def verdicts_table(spark, work_dir: str) -> DataFrame | None:
    return _one_per_envelope(spark, f"{work_dir}/verdicts")


def comment_rejects_table(spark, work_dir: str) -> DataFrame | None:
    return _one_per_envelope(spark, f"{work_dir}/rejects")


# ---------------------------------------------------------- joined activities

def start_activity_association(
    logs: DataFrame, changes: DataFrame, lexicon: DataFrame, work_dir: str,
    gap: int = users.THROTTLE_GAP_SECONDS, tz: str = BUSINESS_TZ, trigger: dict | None = None,
) -> StreamingQuery:
    """Join click logs with comments as both arrive and keep each user's
    throttled activity snapshots.

    A late log or comment can change which activities are kept, so the users
    of a micro-batch get all their snapshots anew from their stored logs and
    verdicts; other users are not touched."""
    spark = logs.sparkSession
    log, change = F.struct("log_id", "user_id", "ts", "device", "product_id"), F.struct(*CHANGE_COLUMNS)
    no_log = F.lit(None).cast(logs.select(log.alias("row")).schema["row"].dataType)
    no_change = F.lit(None).cast(changes.select(change.alias("row")).schema["row"].dataType)
    both = logs.select(log.alias("log"), no_change.alias("change")).unionByName(changes.select(no_log.alias("log"), change.alias("change")))
    snapshots = KeyedTable(spark, f"{work_dir}/snapshots", ["user_id"], buckets=USER_BUCKETS)
    stored = [
        UserHistory(spark, f"{work_dir}/logs", logs.select(log.alias("row")).select("row.*").schema),
        UserHistory(spark, f"{work_dir}/verdicts", comments.comment_moderation(changes, lexicon).schema),
    ]

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        stored[0].add(b.where("log is not null").select("log.*"), batch_id)
        stored[1].add(comments.comment_moderation(b.where("change is not null").select("change.*"), lexicon), batch_id)
        b.unpersist()
        touched = stored[0].batch(batch_id).select("user_id").unionAll(stored[1].batch(batch_id).select("user_id")).distinct()
        parts = stored[0].parts(batch_id) | stored[1].parts(batch_id)
        their_logs, verdicts = [rows.upto(batch_id, parts).join(touched, "user_id", "left_semi") for rows in stored]
        snapshots.upsert(users.association_states(their_logs, verdicts.dropDuplicates(["seq"]), gap, tz), batch_id)

    return _start(both, "activity_association", work_dir, handle, trigger)


def activity_snapshots_table(spark, work_dir: str) -> DataFrame | None:
    return KeyedTable(spark, f"{work_dir}/snapshots", ["user_id"], buckets=USER_BUCKETS).read()
