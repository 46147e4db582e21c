"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root).

    ``links`` has the columns ``a`` and ``b``; direction, repeated links and
    self-links don't matter, nulls are ignored.  Nodes without links are not in
    the result.  Works by turns of the large-star and small-star steps, which
    hang neighbours under smaller nodes until each component is one star; the
    rows never outnumber the links, and the turns grow with the logarithm of the
    longest chain.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a")
        small = small.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = saved(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
