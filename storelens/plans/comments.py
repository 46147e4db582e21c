"""Comment moderation and the member dimension from change capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.terms import amount_from_field, amount_from_text, truncate_to_int
from storelens.functions.text import decade_from_birthday, decade_label, gender_label, hash_bucket
from storelens.functions.times import parse_local_time
from storelens.operators.lexicon import match_words
from storelens.sources.changes import MEMBER_COLUMNS, accepted_comments, comment_rejects, flatten_changes, member_changes

# Fixed fields of every published verdict.
VERDICT_DB, VERDICT_SCHEMA, VERDICT_TABLE = "realtime_v3", "dbo", "oms_order_user_comment"
KEYWORD_SOURCE = "SENSITIVE_WORDS"
# Reference times (local) of the ban list and of the member refresh check when none is given.
BANNED_AT = "2026-05-15 00:00:00"
REFRESHED_BY = "2026-04-15 00:00:00"

__all__ = [
    "comment_rejects", "match_lexicon", "extract_amounts", "comment_moderation", "flatten_change_feed",
    "member_dimension", "member_cells", "newest_cells", "members_of", "member_history", "stale_member_keys", "user_demographics", "member_buckets", "multiplex_json", "user_blacklist",
]


def match_lexicon(changes: DataFrame, lexicon: DataFrame) -> DataFrame:
    texts = accepted_comments(changes).select("seq", F.col("user_comment").alias("text"))
    return match_words(texts, lexicon, "seq", "text")


def _amount(comments: DataFrame):
    field = amount_from_field(F.col("total_amount"), F.col("amount_is_number"))
    return truncate_to_int(F.coalesce(field, amount_from_text(F.col("user_comment"))))


def extract_amounts(changes: DataFrame) -> DataFrame:
    c = accepted_comments(changes)
    return c.select("seq", _amount(c).alias("total_amount"))


def comment_moderation(changes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One verdict per accepted comment envelope."""
    c = accepted_comments(changes)
    verdict = match_words(c.select("seq", F.col("user_comment").alias("text")), lexicon, "seq", "text")
    j = c.join(verdict, "seq")
    flagged = F.col("level") != "CLEAN"
    return j.select(
        "seq",
        "order_id",
        "user_id",
        "ds",
        F.col("ts").alias("ts"),
        flagged.alias("is_insulting"),
        "user_comment",
        F.lit(VERDICT_DB).alias("db"),
        F.lit(VERDICT_SCHEMA).alias("schema"),
        F.lit(VERDICT_TABLE).alias("table"),
        F.col("level").alias("sensitive_level"),
        flagged.alias("is_blocked"),
        F.col("ban_days").alias("blacklist_duration_days"),
        F.col("keyword").alias("triggered_keyword"),
        F.lit(KEYWORD_SOURCE).alias("keyword_source"),
        _amount(j).alias("total_amount"),
    )


def flatten_change_feed(changes: DataFrame) -> DataFrame:
    return flatten_changes(changes)


def member_dimension(changes: DataFrame) -> DataFrame:
    """Current member row per user: per column, the latest non-null value."""
    rows = member_changes(changes)
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in MEMBER_COLUMNS]
    return rows.groupBy("user_id").agg(*latest)


def member_cells(changes: DataFrame) -> DataFrame:
    """Member rows with the log position of each value, for tables that are kept up to date."""
    cell = lambda c: F.when(F.col(c).isNotNull(), F.struct("seq", F.col(c).alias("value"))).alias(c)
    return member_changes(changes).select("user_id", *[cell(c) for c in MEMBER_COLUMNS])


def newest_cells(cells: DataFrame) -> DataFrame:
    """One row per member: of each column the value with the highest log position, in whatever order they came."""
    return cells.groupBy("user_id").agg(*[F.max(c).alias(c) for c in MEMBER_COLUMNS])


def members_of(cells: DataFrame) -> DataFrame:
    return cells.select("user_id", *[F.col(f"{c}.value").alias(c) for c in MEMBER_COLUMNS])


def member_history(changes: DataFrame) -> DataFrame:
    """Every version of each member's row with the time it held.

    A version begins with the member's first envelope and with each later one
    that changes a value; null cells change nothing."""
    in_turn = Window.partitionBy("user_id").orderBy("seq")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = member_changes(changes).select("user_id", "seq", "ts_ms", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in MEMBER_COLUMNS])
    row = F.struct(*MEMBER_COLUMNS)
    begun = rows.withColumn("before", F.lag(row).over(in_turn)).where(~row.eqNullSafe(F.col("before")))
    since = F.timestamp_millis("ts_ms")
    return begun.select(
        "user_id", F.row_number().over(in_turn).alias("version"), *MEMBER_COLUMNS, since.alias("valid_from"), F.lead(since).over(in_turn).alias("valid_to")
    )


def stale_member_keys(changes: DataFrame, as_of: str = REFRESHED_BY, days: int = 30) -> DataFrame:
    """Members last captured ``days`` days or more before ``as_of``; later envelopes are ignored."""
    now = parse_local_time(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")
    refreshed = member_changes(changes).select("user_id", F.timestamp_millis("ts_ms").alias("at")).where(F.col("at") <= now)
    last = refreshed.groupBy("user_id").agg(F.max("at").alias("last_refreshed"))
    return last.where(F.col("last_refreshed") <= now - F.make_dt_interval(hours=F.lit(24 * days)))


def user_blacklist(verdicts: DataFrame, as_of: str = BANNED_AT) -> DataFrame:
    """Users with a ban running at ``as_of``: its latest end, most severe tier and keywords.

    A ban runs from the comment's time for its days of 24 hours, the end not included."""
    now = parse_local_time(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")
    since = F.timestamp_seconds(F.col("ts").try_cast("decimal(18,6)"))
    bans = verdicts.where(F.col("blacklist_duration_days") > 0).withColumn("since", since)
    bans = bans.withColumn("until", F.col("since") + F.make_dt_interval(hours=24 * F.col("blacklist_duration_days")))
    return bans.where((F.col("since") <= now) & (now < F.col("until"))).groupBy("user_id").agg(
        F.max("until").alias("banned_until"),
        F.min("sensitive_level").alias("sensitive_level"),
        F.sort_array(F.collect_set("triggered_keyword")).alias("triggered_keywords"),
    )


def user_demographics(changes: DataFrame) -> DataFrame:
    m = member_dimension(changes)
    return m.select(
        "user_id",
        gender_label("gender").alias("gender"),
        decade_label("year_best").alias("decade"),
        decade_from_birthday("birthday").alias("decade_assoc"),
    )


def member_buckets(changes: DataFrame, buckets: int = 100) -> DataFrame:
    m = member_dimension(changes)
    b = F.coalesce(hash_bucket("user_id", buckets), F.lit(0))
    return m.select("user_id", b.alias("bucket"), F.format_string("pt=%02d", b).alias("pt"))


def multiplex_json(changes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Members and verdicts serialised into one feed tagged by table."""
    members = member_dimension(changes)
    verdicts = comment_moderation(changes, lexicon)
    m = members.select(F.lit("members").alias("table"), F.col("user_id").alias("key"), F.to_json(F.struct(*members.columns), {"ignoreNullFields": "false"}).alias("data"))
    v = verdicts.select(
        F.lit("verdicts").alias("table"), F.col("seq").cast("string").alias("key"), F.to_json(F.struct(*verdicts.columns), {"ignoreNullFields": "false"}).alias("data")
    )
    return m.unionByName(v)
