"""Search-term and amount extraction expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.text import strip_ws

# Column names of the click-log table; a search term equal to one of them
# (in lower case) is field noise, not a term.
CLICK_LOG_COLUMNS = [
    "log_id", "user_id", "ts", "log_type", "opa", "product_id", "order_id",
    "keywords", "user_comment", "device", "network", "gis", "arrival_time",
]

# Separators of a delimited keyword text: white space, ASCII and full-width
# commas and semicolons.
KEYWORD_SEPARATORS = r"[\s,，;；]+"
# Separators of comment text: white space and ASCII punctuation.
COMMENT_SEPARATORS = r"[\s!-/:-@\[-`{-~]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_array_elements(text) -> Column:
    """Elements of a text holding a JSON array, as strings; null otherwise."""
    t = _col(text)
    return F.when(F.ltrim(t).startswith("["), F.from_json(t, "array<string>"))


def keyword_array_terms(text) -> Column:
    """Trimmed, non-blank elements of a JSON-array keyword text (null if not an array)."""
    elems = json_array_elements(text)
    trimmed = F.transform(elems, lambda e: strip_ws(e))
    return F.filter(trimmed, lambda e: e.isNotNull() & (e != ""))


def _valid_term(t: Column) -> Column:
    low = F.lower(t)
    return (
        (F.length(t) >= 1)
        & (F.length(t) <= 20)
        & ~t.rlike(r"^[0-9]+$")
        & ~low.contains("http")
        & ~t.contains("@")
        & ~low.isin("null", "undefined", *CLICK_LOG_COLUMNS)
    )


def search_terms(keywords, comment) -> Column:
    """Sorted distinct valid terms of a keyword field and a comment text."""
    kw = _col(keywords)
    from_kw = F.coalesce(
        json_array_elements(kw),
        F.when(kw.isNotNull(), F.split(kw, KEYWORD_SEPARATORS)),
        F.array().cast("array<string>"),
    )
    cm = _col(comment)
    from_comment = F.filter(
        F.coalesce(F.split(cm, COMMENT_SEPARATORS), F.array().cast("array<string>")),
        lambda p: (F.length(strip_ws(p)) >= 2) & (F.length(strip_ws(p)) <= 10),
    )
    pieces = F.transform(F.concat(from_kw, from_comment), lambda p: strip_ws(p))
    kept = F.filter(pieces, lambda p: p.isNotNull() & _valid_term(p))
    return F.array_sort(F.array_distinct(kept))


# Amount patterns tried in order on comment text; each pattern's first match
# only.  A number is 1-10 digits, an optional dot or comma and 0-2 digits.
_NUM = r"([0-9]{1,10}[.,]?[0-9]{0,2})"
AMOUNT_PATTERNS = [
    _NUM + r"\s*(?:元|块|人民币|RMB|¥)",
    r"价格.*?" + _NUM,
    r"花了.*?" + _NUM,
    r"买.*?" + _NUM,
    r"(?<![\p{L}\p{N}_])([0-9]{3,5})(?![\p{L}\p{N}_])",
]
STANDALONE_NUMBER = AMOUNT_PATTERNS[-1]
AMOUNT_MIN, AMOUNT_MAX = 100, 100000


def _in_range(v: Column) -> Column:
    return F.when((v >= AMOUNT_MIN) & (v <= AMOUNT_MAX), v)


def amount_from_text(text) -> Column:
    """Amount found in comment text by the ordered cascade, else 0 (double)."""
    t = _col(text)
    tries = []
    for p in AMOUNT_PATTERNS:
        found = F.regexp_extract(t, p, 1)
        value = F.when(found != "", F.replace(found, F.lit(","), F.lit("")).try_cast("double"))
        tries.append(_in_range(value))
    every = F.regexp_extract_all(t, F.lit(STANDALONE_NUMBER), 1)
    in_range = F.filter(F.transform(every, lambda s: s.try_cast("double")), lambda v: (v >= AMOUNT_MIN) & (v <= AMOUNT_MAX))
    tries.append(F.get(in_range, 0))
    return F.coalesce(*tries, F.lit(0.0))


def amount_from_field(value, is_number) -> Column:
    """Field amount: a JSON number as is; a text keeps digits and dots and must
    then read as a plain decimal."""
    v = _col(value)
    digits = F.regexp_replace(strip_ws(v), r"[^0-9.]", "")
    as_text = F.when(digits.rlike(r"^[0-9]+(\.[0-9]+)?$"), digits.try_cast("double"))
    return F.when(is_number, v.try_cast("double")).otherwise(as_text)


def truncate_to_int(v) -> Column:
    x = _col(v)
    return F.when(F.abs(x) < 2147483648.0, x.cast("int"))
