"""Test passages that occur in training documents, found by an inverted index.

The index holds where the terms of the tests stand in the documents.  For each
run of test words only the postings of its rarest terms are read: shifted by
their place in the test they must agree on one position.  What agrees is then
compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved, small_side

#: ASCII characters that part words; digits, lower-case letters and all of non-ASCII make them.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; empty for null."""
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), BETWEEN), "")


def phrase_matches(documents: DataFrame, tests: DataFrame, id: str = "doc_id", test_id: str = "item_id", text: str = "text", window: int = 13) -> DataFrame:
    """One row per document: id, ``n_words`` and ``matches``, an array of (item, start, length).

    A match is an occurrence of ``window`` consecutive words of a test, or of a
    whole shorter test; ``start`` counts words from 0.  Nulls and texts without
    words match nothing; copies of a test match each on their own; repeated
    documents keep their rows.  Other columns are not read.
    """
    docs = documents.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    items = saved(tests.select(F.col(test_id).alias("item"), terms(F.col(text)).alias("words")).where("size(words) > 0").distinct(), "tests")
    anchors = saved(_anchors(docs, items, window, 2), "anchors")
    hits = _postings(docs, anchors)
    lines = hits.groupBy("doc", "item", "words", "line").agg(F.collect_set("place").alias("places"))
    pairs = anchors.groupBy("item", "words").agg(F.collect_set("pair").alias("pairs"))
    lines = lines.join(F.broadcast(pairs) if pairs.count() <= 1_000_000 else pairs, ["item", "words"])
    lines = lines.where("exists(pairs, p -> size(array_except(p, places)) = 0)")
    found = saved(lines.groupBy(F.col("doc").alias("in_doc")).agg(F.collect_list(F.struct("item", "words", "line")).alias("lines")), "lines")
    read = docs.join(found, F.col("doc").eqNullSafe(F.col("in_doc")), "left").select("doc", terms(F.col("text")).alias("all"), "lines")
    matches = F.expr(f"""
        flatten(transform(lines, l -> transform(
            filter(sequence(0, greatest(size(l.words) - {window}, 0)),
                   s -> l.line + s >= 0 and slice(all, greatest(l.line + s, 0) + 1, least(size(l.words), {window}))
                        = slice(l.words, s + 1, least(size(l.words), {window}))),
            s -> named_struct('item', l.item, 'start', l.line + s, 'length', least(size(l.words), {window})))))""")
    none = "array<struct<item:{},start:int,length:int>>".format(items.schema["item"].dataType.simpleString())
    return read.select(
        F.col("doc").alias(id), F.size("all").cast("long").alias("n_words"), F.coalesce(matches, F.array().cast(none)).alias("matches")
    )


def proximity_matches(documents: DataFrame, tests: DataFrame, id: str = "doc_id", test_id: str = "item_id", text: str = "text", window: int = 13, rarest: int = 3, slack: int = 5) -> DataFrame:
    """Documents that hold the rarest terms of a test's window almost in place: (id, test_id), each pair once.

    The ``rarest`` terms must stand in the document as far apart as in the test,
    give or take ``slack`` words in all, so an edited passage is found too.
    """
    docs = documents.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    items = saved(tests.select(F.col(test_id).alias("item"), terms(F.col(text)).alias("words")).where("size(words) > 0").distinct(), "tests")
    anchors = saved(_anchors(docs, items, window, rarest, whole=False), "anchors")
    # A stretch of ``slack`` lines lies whole in one of two overlapping bands.
    band = F.explode(F.array(F.floor(F.col("line") / (2 * slack)) * 2, F.floor((F.col("line") + slack) / (2 * slack)) * 2 + 1))
    near = _postings(docs, anchors).withColumn("band", band)
    near = near.groupBy("doc", "item", "words", "band").agg(F.collect_set(F.struct("place", "line")).alias("at"))
    pairs = anchors.select("item", "words", "pair").distinct()
    near = near.join(pairs, ["item", "words"]).where(f"""
        exists(at, a -> forall(pair, p -> exists(at, b -> b.place = p and b.line between a.line and a.line + {slack})))""")
    return near.select(F.col("doc").alias(id), F.col("item").alias(test_id)).distinct()


def _anchors(docs: DataFrame, items: DataFrame, window: int, rarest: int, whole: bool = True) -> DataFrame:
    """The places of the rarest terms of every window: (item, words, pair, place, term).

    A ``whole`` window can't occur if no document has one of its terms, so such windows
    are left out; otherwise only those terms are.
    """
    known = small_side(items.select(F.explode("words").alias("term")).distinct(), "terms")
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).join(known, "term").groupBy("term").count()
    counts = small_side(counts, "counts")
    places = items.select("item", "words", F.posexplode("words").alias("place", "term")).join(counts, "term", "left")
    ranked = places.groupBy("item", "words").agg(F.sort_array(F.collect_list(F.struct("place", "count", "term"))).alias("ranked"))
    starts = ranked.select("item", "words", "ranked", F.explode(F.expr(f"sequence(0, greatest(size(words) - {window}, 0))")).alias("s"))
    inside = starts.select("item", "words", F.expr(f"slice(ranked, s + 1, {window})").alias("inside"))
    inside = inside.where("forall(inside, x -> x.count is not null)") if whole else inside.withColumn("inside", F.expr("filter(inside, x -> x.count is not null)"))
    order = "array_sort(transform(inside, x -> struct(x.count as count, x.place as place, x.term as term)))"
    best = inside.select("item", "words", F.expr(f"slice({order}, 1, {rarest})").alias("best")).distinct()
    best = best.select("item", "words", F.expr("array_sort(best.place)").alias("pair"), F.explode("best").alias("b"))
    return best.select("item", "words", "pair", "b.place", "b.term")


def _postings(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Where the anchors' terms stand: (doc, item, words, place, line), line being the position of the test's first word."""
    wanted = small_side(anchors.select("term", "item", "words", "place").distinct(), "wanted")
    index = docs.select("doc", F.posexplode(terms(F.col("text"))).alias("at", "term"))
    return index.join(wanted, "term").select("doc", "item", "words", "place", (F.col("at") - F.col("place")).alias("line"))


def contamination(documents: DataFrame, tests: DataFrame, id: str = "doc_id", test_id: str = "item_id", text: str = "text", window: int = 13, share: float = 0.05) -> DataFrame:
    """Per document how much of it stands in tests: id, ``n_words``, ``n_hit`` (words inside a match), ``items`` and ``contaminated``.

    A document is contaminated when at least ``share`` of its words are hit.
    """
    found = phrase_matches(documents, tests, id, test_id, text, window)
    hit = F.expr("size(array_distinct(flatten(transform(matches, m -> sequence(m.start, m.start + m.length - 1)))))").cast("long")
    counted = found.select(id, "n_words", hit.alias("n_hit"), F.expr("array_sort(array_distinct(transform(matches, m -> string(m.item))))").alias("items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share).cast("decimal(9,6)") * F.col("n_words")))
