"""Text cleaning expressions: product ids, devices, demographics, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_HOST = "shop.mall-example.test"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of texts: blank, tab, newline, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True for null or all-white-space text."""
    return _col(c).isNull() | (strip_ws(c) == "")


def not_blank(c) -> Column:
    return ~is_blank(c)


def clean_log_product_id(c, host: str = SHOP_HOST) -> Column:
    """Click-log product id: drop CR/LF, trim, reduce shop URLs to the item id,
    null out blanks and the literal text ``null``."""
    s = strip_ws(F.regexp_replace(_col(c), r"[\r\n]", ""))
    s = F.when(s.contains(host), F.substring_index(F.substring_index(s, "/", -1), ".", 1)).otherwise(s)
    return F.when((s != "") & (s != "null"), s)


def clean_order_product_id(c) -> Column:
    """Order-message product id: real newlines and literal backslash-n removed, trimmed."""
    s = F.replace(F.regexp_replace(_col(c), "\n", ""), F.lit("\\n"), F.lit(""))
    return strip_ws(s)


def os_type(plat) -> Column:
    p = F.lower(F.trim(_col(plat)))
    return (
        F.when(p == "", "Unknown")
        .when(p.contains("ios") | p.isin("iphone", "ipad"), "iOS")
        .when(p.contains("android"), "Android")
        .otherwise("Other")
    )


def device_brand(brand) -> Column:
    raw = _col(brand)
    b = F.lower(F.trim(raw))
    capitalised = F.concat(F.upper(F.substring(raw, 1, 1)), F.substring(raw, F.lit(2), F.length(raw)))
    return (
        F.when(b.contains("apple") | b.contains("iphone") | b.contains("ipad"), "Apple")
        .when(b.contains("mi"), "Xiaomi")
        .when(b.contains("huawei") | b.contains("honor"), "Huawei")
        .when(b.contains("samsung"), "Samsung")
        .when(b.contains("oppo"), "OPPO")
        .when(b.contains("vivo"), "VIVO")
        .when(b.contains("oneplus"), "OnePlus")
        .when(b.contains("meizu"), "Meizu")
        .when(b == "", "unknown")
        .otherwise(capitalised)
    )


def device_version(platv) -> Column:
    v = _col(platv)
    return F.when(v.isNull() | (v == ""), "unknown").otherwise(v)


# Gender codes of the member table and their labels.
GENDER_LABELS = {"0": "女", "1": "男", "2": "其他"}


def gender_label(g) -> Column:
    x = _col(g)
    return (
        F.when(x == "0", "女")
        .when(x == "1", "男")
        .when(x == "2", "其他")
        .when(x.isin("女", "男", "其他"), x)
        .otherwise("未知")
    )


def decade_label(year_best, default: str = "90后") -> Column:
    """Birth decade from the two-digit year: ``95`` gives ``95后``."""
    y = _col(year_best)
    return F.when(is_blank(y), F.lit(default)).otherwise(F.concat(F.substring(y, 1, 2), F.lit("后")))


def decade_from_birthday(birthday) -> Column:
    """``1993-05-01`` gives ``1990年代``; missing or short birthdays give ''."""
    b = _col(birthday)
    return F.when(b.isNotNull() & (F.length(b) >= 3), F.concat(F.substring(b, 1, 3), F.lit("0年代"))).otherwise(F.lit(""))


def java_string_hash(c) -> Column:
    """Java ``String.hashCode`` of a text as a signed 32-bit integer.

    Folds ``h = 31*h + unit`` over the UTF-16 code units, read from the
    UTF-16BE encoding, modulo 2^32.
    """
    hexed = F.hex(F.encode(_col(c), "UTF-16BE"))
    units = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 4 - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"),
    )
    folded = F.aggregate(
        F.when(F.length(hexed) > 0, units).otherwise(F.array().cast("array<long>")),
        F.lit(0).cast("long"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)),
    )
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")


def hash_bucket(c, buckets: int) -> Column:
    """``abs(hashCode) mod buckets``; the minimum int (whose abs overflows) maps to 0."""
    h = java_string_hash(c).cast("long")
    return F.when(h == -2147483648, F.lit(0)).otherwise(F.abs(h) % buckets).cast("int")
