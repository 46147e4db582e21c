"""Click-log jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import clickstream as plan
from storelens.plans import geo, shoppers
from storelens.session import fresh_dir
from storelens.sinks.keyed import kept
from storelens.sources.tables import read_table


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_logs")


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges")


def valid_click_logs(spark, tables_dir, rejects=None):
    """Returns the logs that pass; the others are stored with the reason at ``rejects``, by default a new folder."""
    logs = _logs(spark, tables_dir)
    plan.invalid_click_logs(logs).write.mode("append").parquet(rejects or fresh_dir(spark, "rejected-logs"))
    return plan.valid_click_logs(logs)


def invalid_click_logs(spark, tables_dir):
    return plan.invalid_click_logs(_logs(spark, tables_dir))


def log_event_times(spark, tables_dir):
    return plan.log_event_times(_logs(spark, tables_dir))


def late_click_logs(spark, tables_dir):
    return plan.late_click_logs(_logs(spark, tables_dir))


def business_page_events(spark, tables_dir):
    return plan.business_page_events(_logs(spark, tables_dir))


def page_views(spark, tables_dir, table=None):
    """Writes the views of each day and page to the table at ``table``, by default a new one, and returns it."""
    return kept(plan.page_views(_logs(spark, tables_dir)), "page-views", ["ds", "page_name"], table, partition_col="ds")


def daily_keyword_counts(spark, tables_dir, table=None):
    """Writes the counts of each day and term to the table at ``table``, by default a new one, and returns it."""
    return kept(plan.daily_keyword_counts(_logs(spark, tables_dir)), "keyword-counts", ["ds", "keyword"], table, partition_col="ds")


def total_keyword_counts(spark, tables_dir):
    return plan.total_keyword_counts(_logs(spark, tables_dir))


def top_keywords(spark, tables_dir):
    return plan.top_keywords(_logs(spark, tables_dir))


def keyword_windows(spark, tables_dir):
    return plan.keyword_windows(_logs(spark, tables_dir))


def trending_keywords(spark, tables_dir):
    return plan.trending_keywords(_logs(spark, tables_dir))


def normalize_devices(spark, tables_dir):
    return plan.normalize_devices(_logs(spark, tables_dir))


def device_stats(spark, tables_dir):
    return plan.device_stats(_logs(spark, tables_dir))


def device_windows(spark, tables_dir):
    return plan.device_windows(_logs(spark, tables_dir))


def session_paths(spark, tables_dir):
    return plan.session_paths(_logs(spark, tables_dir))


def path_counts(spark, tables_dir, table=None):
    """Writes the counts of each day and path to the table at ``table``, by default a new one, and returns it."""
    return kept(plan.path_counts(_logs(spark, tables_dir)), "path-counts", ["ds", "path_sequence"], table, partition_col="ds")


def top_paths(spark, tables_dir):
    return plan.top_paths(_logs(spark, tables_dir))


def classify_behavior(spark, tables_dir):
    return plan.classify_behavior(_logs(spark, tables_dir))


def user_profiles(spark, tables_dir):
    return plan.user_profiles(_logs(spark, tables_dir))


def profile_updates(spark, tables_dir):
    return plan.profile_updates(_logs(spark, tables_dir))


def profile_documents(spark, tables_dir):
    return plan.profile_documents(_logs(spark, tables_dir))


def clean_product_ids(spark, tables_dir):
    return plan.clean_product_ids(_logs(spark, tables_dir))


def geolocate_logs(spark, tables_dir):
    return geo.geolocate_logs(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def classify_carriers(spark, tables_dir):
    return geo.classify_carriers(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def domestic_visits(spark, tables_dir):
    return geo.domestic_visits(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def region_drilldown(spark, tables_dir):
    return geo.region_drilldown(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def city_heat(spark, tables_dir):
    return geo.city_heat(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def province_heat(spark, tables_dir):
    return geo.province_heat(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def carrier_distribution(spark, tables_dir):
    return geo.carrier_distribution(_logs(spark, tables_dir), _ranges(spark, tables_dir))


def search_conversion(spark, tables_dir):
    return shoppers.search_conversion(_logs(spark, tables_dir))
