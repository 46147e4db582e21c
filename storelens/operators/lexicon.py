"""Tiered word-list matching as an equi-join.

A substring test of every text against every word is a theta join.  Words
only come in a few lengths, so each text is cut into its substrings of
those lengths and the pieces are joined to the words by equality: a hash
join whose cost grows with text length, not with lexicon size.  A second,
folded pass (lower case, full-width ASCII to ASCII) runs the same way and
is used only for texts the exact pass did not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import strip_ws

# Tier names, most severe first, and the ban length (days) of each.
TIERS = ["P0", "P1", "P2"]
BAN_DAYS = {"P0": 365, "P1": 60, "P2": 0}
CLEAN = "CLEAN"
BROADCAST_WORD_LIMIT = 1_000_000

_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def fold(c: Column) -> Column:
    """Lower case with full-width ASCII forms mapped to ASCII."""
    return F.lower(F.translate(c, _FULL_WIDTH, _HALF_WIDTH))


def clean_lexicon(lines: DataFrame) -> DataFrame:
    """(word, level, tier): trimmed words, blank and ``#`` lines skipped; a
    word listed under several tiers keeps the last tier in P0, P1, P2 order."""
    words = lines.select(strip_ws("word").alias("word"), strip_ws("level").alias("level"))
    words = words.where((F.col("word") != "") & ~F.col("word").startswith("#") & F.col("level").isin(TIERS))
    return words.groupBy("word").agg(F.max("level").alias("level")).withColumn(
        "tier", F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("level")).cast("int")
    )


def _pieces(text: Column, lengths: list[int]) -> Column:
    """Distinct substrings of the given lengths (in characters).

    A zero-width lookahead that captures ``n`` characters matches at every
    position, so one regular-expression pass per length yields all
    overlapping pieces in linear time."""
    parts = [F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % n), 1) for n in lengths]
    return F.array_distinct(F.flatten(F.array(*parts))) if parts else F.array().cast("array<string>")


def match_words(texts: DataFrame, lexicon_lines: DataFrame, key: str = "seq", text_col: str = "text") -> DataFrame:
    """(key, level, keyword, found_words, ban_days) for every text row."""
    words = clean_lexicon(lexicon_lines).withColumn("fword", fold(F.col("word")))
    lengths = sorted({r[0] for r in words.select(F.length("word")).distinct().collect()})
    flengths = sorted({r[0] for r in words.select(F.length("fword")).distinct().collect()})
    small = words.count() <= BROADCAST_WORD_LIMIT

    def hint(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    base = texts.select(key, F.col(text_col).alias("_t"))
    exact = base.select(key, F.explode(_pieces(F.col("_t"), lengths)).alias("piece")).join(
        hint(words.select(F.col("word").alias("piece"), "word", "tier")), "piece"
    ).select(key, F.lit(1).alias("pass"), "tier", "word")
    folded = base.select(key, F.explode(_pieces(fold(F.col("_t")), flengths)).alias("piece")).join(
        hint(words.select(F.col("fword").alias("piece"), "word", "tier")), "piece"
    ).select(key, F.lit(2).alias("pass"), "tier", "word")
    hits = exact.unionByName(folded).groupBy(key).agg(F.collect_set(F.struct("pass", "tier", "word")).alias("hits"))
    first_pass = F.array_min(F.transform("hits", lambda h: h["pass"]))
    chosen = F.array_sort(F.filter("hits", lambda h: h["pass"] == first_pass))
    found = hits.select(key, F.transform(chosen, lambda h: h["word"]).alias("found_words"), chosen[0]["tier"].alias("top"))
    out = base.select(key).join(found, key, "left")
    level = F.when(F.col("top").isNull(), F.lit(CLEAN)).otherwise(F.element_at(F.array(*[F.lit(t) for t in TIERS]), F.col("top")))
    ban = F.lit(0)
    for t, d in BAN_DAYS.items():
        ban = F.when(level == t, F.lit(d)).otherwise(ban)
    return out.select(
        key,
        level.alias("level"),
        F.coalesce(F.col("found_words")[0], F.lit("")).alias("keyword"),
        F.coalesce("found_words", F.array().cast("array<string>")).alias("found_words"),
        ban.cast("int").alias("ban_days"),
    )
