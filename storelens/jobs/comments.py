"""Change-capture jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import comment_table
from storelens.plans import comments as plan
from storelens.plans import orders, shoppers
from storelens.session import fresh_dir
from storelens.sinks.keyed import kept
from storelens.sources.tables import read_table

# Parts of the member and comment tables; an update rewrites only those it touches.
MEMBER_BUCKETS = 16


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_feed")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def comment_moderation(spark, tables_dir):
    return plan.comment_moderation(_changes(spark, tables_dir), _lexicon(spark, tables_dir))


def comment_rejects(spark, tables_dir):
    return plan.comment_rejects(_changes(spark, tables_dir))


def match_lexicon(spark, tables_dir):
    return plan.match_lexicon(_changes(spark, tables_dir), _lexicon(spark, tables_dir))


def extract_amounts(spark, tables_dir):
    return plan.extract_amounts(_changes(spark, tables_dir))


def flatten_change_feed(spark, tables_dir):
    return plan.flatten_change_feed(_changes(spark, tables_dir))


def member_dimension(spark, tables_dir, table=None):
    """Brings the member table at ``table``, by default a new one, up to date and returns its members."""
    cells = plan.member_cells(_changes(spark, tables_dir))
    return plan.members_of(kept(cells, "members", ["user_id"], table, buckets=MEMBER_BUCKETS, merge=plan.newest_cells))


def multiplex_json(spark, tables_dir):
    return plan.multiplex_json(_changes(spark, tables_dir), _lexicon(spark, tables_dir))


def member_buckets(spark, tables_dir):
    return plan.member_buckets(_changes(spark, tables_dir))


def user_demographics(spark, tables_dir):
    return plan.user_demographics(_changes(spark, tables_dir))


def member_history(spark, tables_dir):
    return plan.member_history(_changes(spark, tables_dir))


def stale_member_keys(spark, tables_dir):
    return plan.stale_member_keys(_changes(spark, tables_dir))


def user_blacklist(spark, tables_dir):
    return plan.user_blacklist(comment_moderation(spark, tables_dir))


def current_comments(spark, tables_dir, table=None, rejects=None):
    """Brings the comment table at ``table``, by default a new one, up to date and returns its rows.

    Changes that can't be applied are stored at ``rejects``, by default a new folder."""
    changes = _changes(spark, tables_dir)
    comment_table.inapplicable_changes(changes).write.mode("append").parquet(rejects or fresh_dir(spark, "rejected-changes"))
    states = comment_table.comment_states(changes)
    return comment_table.comments_of(kept(states, "comments", ["id"], table, buckets=MEMBER_BUCKETS, merge=comment_table.newest_row))


def product_feedback(spark, tables_dir):
    lines = orders.order_line_latest(read_table(spark, tables_dir, "order_feed"))
    return shoppers.product_feedback(lines, comment_table.current_comments(_changes(spark, tables_dir)), _lexicon(spark, tables_dir))
