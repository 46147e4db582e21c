from pyspark.sql import functions as F

from storelens.jobs import warehouse
from storelens.sources.tables import read_table
from storelens.sources.warehouse import explode_impressions


def test_approx_uv_against_exact(spark, sf001):
    est = warehouse.approx_product_uv(spark, sf001)
    imp = explode_impressions(read_table(spark, sf001, "app_logs"))
    exact = imp.groupBy(F.col("log_date").alias("ds"), "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("mid").alias("uv")
    )
    rows = est.join(exact, ["ds", "product_id"], "full_outer").collect()
    assert rows and all(r["impressions"] == r["n"] for r in rows)
    for r in rows:
        if r["uv"] < 10:
            assert r["uv_estimate"] == r["uv"]
    close = [abs(r["uv_estimate"] - r["uv"]) <= 0.05 * max(r["uv"], 1) for r in rows]
    assert sum(close) >= 0.95 * len(close)


def test_flat_and_layered_reports_reconcile(spark, sf001):
    rec = warehouse.reconcile_product_reports(spark, sf001)
    assert rec.count() > 0
    assert rec.where(~(F.col("sale_amount_match") & F.col("uv_count_match") & F.col("conversion_rate_match"))).count() == 0
    flat = warehouse.product_360_flat(spark, sf001)
    layered = warehouse.product_360(spark, sf001)
    diff = flat.drop("avg_price").exceptAll(layered.drop("avg_price"))
    assert diff.count() == 0
    unsold = flat.where("sale_count = 0").join(layered.select("product_id", F.col("avg_price").alias("lp")), "product_id")
    assert unsold.where("lp != 0").count() == 0
