"""Places in the order of a whole table, found without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def smaller_counts(rows: DataFrame, column: str) -> DataFrame:
    """(``column``, ``smaller``): for each distinct non-null number, how many rows have a smaller one.

    Distinct numbers are cut into ranges of about equal length.  Each range is
    ordered on its own and starts from the totals of the ranges before it."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx(column, [k / RANGES for k in range(1, RANGES)], 10_000).alias("cuts")).scalar()
    ranged = counts.withColumn("cuts", cuts).withColumn("range", F.expr(f"size(filter(cuts, c -> c < `{column}`))")).drop("cuts")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.sum("n").alias("total")).select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.join(F.broadcast(starts), "range")  # at most one row per range
    return placed.select(column, (F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("smaller"))
