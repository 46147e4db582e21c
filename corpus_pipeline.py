"""From raw documents to encoded training text, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.contamination import contamination
from storelens.llm.jaccard import near_duplicates
from storelens.llm.outliers import judge_quality
from storelens.llm.pieces import encoded, model_bytes
from storelens.llm.suffixes import without_repeats
from storelens.llm.tables import saved, small_side

#: Tells the rows apart from the first stage on, as a ``doc_id`` can be null or repeated.
KEY = "row_key"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(small_side(rejected.select(KEY), "rejected"), KEY, "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the text rules or stand out from their language and source.

    Adds the key that the later stages need; it is stored first, so that it stays the same.
    """
    docs = saved(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")
    return _without(docs, judge_quality(docs, KEY).where("not kept"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: that with the smallest id, if any has one."""
    groups = saved(near_duplicates(docs, KEY).join(docs.select(KEY, "doc_id"), KEY), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY))[KEY].alias("first"))
    return _without(docs, groups.join(first, "component_id").where(F.col(KEY) != F.col("first")))


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out that stand in several places; ``n_chars`` follows the text."""
    cut = without_repeats(docs, KEY, whole_characters=True).select(KEY, F.col("kept").cast("string").alias("text"))
    rest = docs.drop("text", "n_chars").join(saved(cut, "cut"), KEY)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark, KEY).where("contaminated"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document with the bytes that each piece covers."""
    return encoded(docs, model_bytes())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeated passage removal", repeated_passage_removal),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
