"""Warehouse jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from storelens.plans import adhoc, audit, products, quotes, reports, shoppers, storage
from storelens.session import fresh_dir
from storelens.sinks.files import read_partition, write_partitioned_table
from storelens.sources.tables import Tables
from storelens.sources.warehouse import explode_impressions as _impressions

# Defaults of the parameterised jobs: report stamp and dates, and the
# partition and scan window of the storage jobs.
SKU_RANKING_DAY = "2026-03-20"
EXPORT_PARTITION = "20260310"
CARTS_AS_OF = "2026-04-14 00:00:00"
SCAN_BUCKET, SCAN_FROM, SCAN_TO = 1, "2026-03-10 00:00:00", "2026-03-20 23:59:59"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def product_detail_wide(spark, tables_dir):
    t = _t(spark, tables_dir)
    return products.product_detail_wide(t.sku_info, t.order_detail, t.order_info, t.shop_actions)


def explode_impressions(spark, tables_dir):
    return _impressions(_t(spark, tables_dir).app_logs).select("product_id", "mid")


def product_traffic(spark, tables_dir):
    t = _t(spark, tables_dir)
    return products.product_traffic(t.sku_info, t.app_logs)


def product_360(spark, tables_dir):
    t = _t(spark, tables_dir)
    return products.product_360(t.sku_info, t.order_detail, t.order_info, t.shop_actions, t.app_logs)


def product_360_flat(spark, tables_dir, table=None):
    """Adds the report to the table at ``table``, by default a new one, as the partition of its day, and returns it."""
    t = _t(spark, tables_dir)
    report = products.product_360_flat(t.sku_info, t.order_detail, t.order_info, t.shop_actions, t.app_logs)
    path = table or fresh_dir(spark, "product-360")
    write_partitioned_table(report, path, "ds")
    return read_partition(spark, path, "ds", products.REPORT_STAMP, report.schema).select(*report.columns)


def reconcile_product_reports(spark, tables_dir):
    return products.reconcile_product_reports(product_360_flat(spark, tables_dir), product_360(spark, tables_dir))


def daily_sku_sales(spark, tables_dir):
    t = _t(spark, tables_dir)
    return products.daily_sku_sales(t.order_detail, t.order_info, t.sku_info)


def sku_sales_top(spark, tables_dir, dt: str = SKU_RANKING_DAY):
    t = _t(spark, tables_dir)
    return products.sku_sales_top(products.daily_sku_sales(t.order_detail, t.order_info, t.sku_info, day=dt), dt).select(
        "dt", "sku_id", "sku_name", "category1_name", "tm_name", "sales_amount", "sales_rank"
    )


def traffic_by_channel(spark, tables_dir):
    return reports.traffic_by_channel(_t(spark, tables_dir).app_logs)


def page_transitions(spark, tables_dir):
    return reports.page_transitions(_t(spark, tables_dir).app_logs)


def user_churn_return(spark, tables_dir):
    return reports.user_churn_return(_t(spark, tables_dir).app_logs)


def user_retention(spark, tables_dir):
    return reports.user_retention(_t(spark, tables_dir).app_logs)


def user_stats(spark, tables_dir):
    return reports.user_stats(_t(spark, tables_dir).app_logs)


def user_funnel(spark, tables_dir):
    return reports.user_funnel(_t(spark, tables_dir).app_logs)


def new_buyers(spark, tables_dir):
    return reports.new_buyers(_t(spark, tables_dir).order_info)


def consecutive_buyers(spark, tables_dir):
    return reports.consecutive_buyers(_t(spark, tables_dir).order_info)


def order_to_pay_interval(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.order_to_pay_interval(t.order_info, t.shop_actions)


def coupon_stats(spark, tables_dir):
    return reports.coupon_stats(_t(spark, tables_dir).shop_actions)


def brand_repeat_rate(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.brand_repeat_rate(t.order_detail, t.order_info, t.sku_info)


def orders_by_brand(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.orders_by_brand(t.order_detail, t.order_info, t.sku_info)


def orders_by_category(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.orders_by_category(t.order_detail, t.order_info, t.sku_info)


def orders_by_province(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.orders_by_province(t.order_info, t.provinces)


def cart_top_by_category(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.cart_top_by_category(t.shop_actions, t.sku_info)


def favorites_top_by_brand(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.favorites_top_by_brand(t.shop_actions, t.sku_info)


def sessions_per_user(spark, tables_dir):
    return adhoc.sessions_per_user(_t(spark, tables_dir).app_logs)


def skus_with_many_fans(spark, tables_dir):
    return adhoc.skus_with_many_fans(_t(spark, tables_dir).shop_actions)


def cart_order_rate(spark, tables_dir):
    t = _t(spark, tables_dir)
    return adhoc.cart_order_rate(t.shop_actions, t.order_detail, t.order_info)


def largest_unique_order_amount(spark, tables_dir):
    return adhoc.largest_unique_order_amount(_t(spark, tables_dir).order_info)


def second_highest_order_amount(spark, tables_dir):
    return adhoc.second_highest_order_amount(_t(spark, tables_dir).order_info)


def invalid_area_codes(spark, tables_dir):
    return adhoc.invalid_area_codes(_t(spark, tables_dir).provinces)


def changed_snapshots(spark, tables_dir):
    return quotes.changed_snapshots(_t(spark, tables_dir).rate_snapshots)


def quote_summary(spark, tables_dir):
    return quotes.quote_summary(_t(spark, tables_dir).rate_snapshots)


def stale_quotes(spark, tables_dir):
    return quotes.stale_quotes(_t(spark, tables_dir).rate_snapshots)


def freshness_stats(spark, tables_dir):
    return quotes.freshness_stats(_t(spark, tables_dir).rate_snapshots)


def salted_order_cells(spark, tables_dir):
    return storage.salted_order_cells(_t(spark, tables_dir).order_info)


def salted_range_scan(spark, tables_dir, bucket: int = SCAN_BUCKET, lo: str = SCAN_FROM, hi: str = SCAN_TO):
    return storage.salted_range_scan(salted_order_cells(spark, tables_dir), bucket, lo, hi)


def order_info_typed(spark, tables_dir):
    return storage.order_info_typed(_t(spark, tables_dir).order_info)


def load_order_partition(spark, tables_dir, ds: str = EXPORT_PARTITION):
    return storage.load_order_partition(_t(spark, tables_dir).order_info, ds)


def approx_product_uv(spark, tables_dir):
    return products.approx_product_uv(_t(spark, tables_dir).app_logs)


def order_info_rejects(spark, tables_dir):
    return storage.order_info_rejects(_t(spark, tables_dir).order_info)


def high_value_users(spark, tables_dir):
    return reports.high_value_users(_t(spark, tables_dir).order_info)


def order_lines_wide(spark, tables_dir):
    """Stores the order lines by order day, those without a day included, and returns the stored table."""
    t = _t(spark, tables_dir)
    lines = products.order_lines_wide(t.order_detail, t.order_info, t.sku_info, t.provinces, t.shop_actions)
    path = fresh_dir(spark, "order-lines-wide")
    write_partitioned_table(lines.hint("rebalance", "order_date"), path, "order_date")
    return spark.read.schema(lines.schema).parquet(path).select(lines.columns)


def warehouse_audit(spark, tables_dir, failing=None):
    """Counts the rows that fail each check and stores them at ``failing``, by default a new folder."""
    t = _t(spark, tables_dir)
    findings = audit.audit_findings(t.order_info, t.order_detail, t.shop_actions, t.sku_info, t.provinces)
    audit.failing_rows(findings).write.mode("append").parquet(failing or fresh_dir(spark, "failing-rows"))
    return audit.audit_counts(findings)


def abandoned_carts(spark, tables_dir, as_of=CARTS_AS_OF):
    t = _t(spark, tables_dir)
    return shoppers.abandoned_carts(t.shop_actions, t.order_detail, t.order_info, t.sku_info, as_of)


def bought_together(spark, tables_dir):
    return shoppers.bought_together(_t(spark, tables_dir).order_detail)


def channel_attribution(spark, tables_dir):
    t = _t(spark, tables_dir)
    return shoppers.channel_attribution(t.app_logs, t.order_info)
