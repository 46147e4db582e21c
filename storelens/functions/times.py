"""Event-time expressions: epoch readings, local days and local clock parsing.

Every expression here is independent of the session time zone: local days
and clocks are derived with an explicit business zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ

# Instant of 2020-01-01 00:00 in UTC+8, in epoch seconds; page views and
# paths treat earlier times as invalid.
FLOOR_EPOCH_SECONDS = 1577808000

# Bounds of representable instants in epoch seconds (years 0001 to 9999).
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def local_clock(ts, tz: str = BUSINESS_TZ) -> Column:
    """Wall-clock time of an instant in ``tz`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit(session_tz()), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def local_date(ts, tz: str = BUSINESS_TZ) -> Column:
    """Calendar date of an instant in ``tz``."""
    clock, day = F.unix_micros(F.from_utc_timestamp(_col(ts), tz)), F.lit(86_400_000_000)
    return F.date_from_unix_date(F.call_function("div", clock - F.pmod(clock, day), day).cast("int"))


def local_hour(ts, tz: str = BUSINESS_TZ) -> Column:
    return F.hour(local_clock(ts, tz))


def format_local(ts, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = BUSINESS_TZ) -> Column:
    return F.date_format(local_clock(ts, tz), fmt)


def local_midnight(day, tz: str = BUSINESS_TZ) -> Column:
    """Instant of 00:00 of a DATE column in ``tz``."""
    d = _col(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(tz))


def parse_local_time(text, fmt: str = "MM/dd/yyyy HH:mm:ss", tz: str = BUSINESS_TZ) -> Column:
    """Instant of a local wall-clock text, or null when it does not parse.

    Supports the two layouts used by the shop's tables:
    ``MM/dd/yyyy HH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss``.
    """
    t = _col(text)
    if fmt == "MM/dd/yyyy HH:mm:ss":
        pattern = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
        y, mo, d = F.substring(t, 7, 4), F.substring(t, 1, 2), F.substring(t, 4, 2)
    elif fmt == "yyyy-MM-dd HH:mm:ss":
        pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
        y, mo, d = F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)
    else:
        raise ValueError(f"unsupported layout {fmt}")
    h, mi, s = F.substring(t, 12, 2), F.substring(t, 15, 2), F.substring(t, 18, 2)
    made = F.try_make_timestamp(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int"), F.lit(tz)
    )
    return F.when(t.rlike(pattern), made)


def _number(text) -> Column:
    return F.trim(_col(text)).try_cast("decimal(38,9)")


def _instant(n: Column, millis: Column, valid: Column) -> Column:
    """The instant of a number of milliseconds or seconds; null outside of the years 1 to 9999.

    The number is compared before it is scaled, so scaling can't overflow."""
    return F.when(valid & ~millis & n.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_micros(F.floor(n * 1_000_000).cast("long"))).when(
        valid & millis & n.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000), F.timestamp_micros(F.floor(n * 1000).cast("long"))
    )


def logs_rule(n: Column) -> Column:
    """Click-log rule on a parsed number: above 1e12 milliseconds, else
    seconds with fractions; non-positive gives null."""
    return _instant(n, n > F.lit(10**12), n > 0)


def floor_rule(n: Column, floor_seconds: int = FLOOR_EPOCH_SECONDS) -> Column:
    return _instant(n, n > F.lit(10**12), n.between(floor_seconds, 10**12) | (n >= F.lit(floor_seconds * 1000)))


def integer_rule(n: Column) -> Column:
    whole = F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n))
    return _instant(whole, whole >= F.lit(10**12), F.lit(True))


def orders_rule(n: Column) -> Column:
    return _instant(n, n >= F.lit(10**11), F.lit(True))


def epoch_logs(text) -> Column:
    """Click-log rule: above 1e12 is milliseconds, else seconds with fractions;
    non-positive or non-numeric gives null."""
    return logs_rule(_number(text))


def epoch_floor(text, floor_seconds: int = FLOOR_EPOCH_SECONDS) -> Column:
    """The click-log rule, null before 2020-01-01 00:00 UTC+8."""
    return floor_rule(_number(text), floor_seconds)


def epoch_strict(text) -> Column:
    """Exactly 10 digits is seconds, exactly 13 digits milliseconds, else null."""
    s = F.trim(_col(text))
    return (
        F.when(s.rlike(r"^[0-9]{10}$"), F.timestamp_seconds(s.cast("long")))
        .when(s.rlike(r"^[0-9]{13}$"), F.timestamp_millis(s.cast("long")))
    )


def epoch_integer(text) -> Column:
    """Keyword rule: the number with its fraction dropped; below 1e12 seconds,
    otherwise milliseconds; null when not numeric."""
    return integer_rule(_number(text))


def epoch_orders(text) -> Column:
    """Order-message rule: below 1e11 is seconds, otherwise milliseconds."""
    return orders_rule(_number(text))


_RULES = {"logs": logs_rule, "floor": floor_rule, "integer": integer_rule, "orders": orders_rule}


def with_epoch(df: DataFrame, rule: str, text_col: str = "ts", out: str = "event_time") -> DataFrame:
    """Adds ``out`` by an epoch rule.

    Number and time are made by an ``explode`` of one value: other than a plain
    expression, the optimizer doesn't copy that into every filter and later
    step that uses them, so each text is read once.  Most numbers are whole;
    reckoning with decimals takes much longer and is left to the others."""
    read = df.select("*", F.explode(F.array(F.trim(_col(text_col)).try_cast("bigint"))).alias("_whole"))
    whole = F.col("_whole")
    time = F.when(whole.isNotNull(), _RULES[rule](whole)).otherwise(_RULES[rule](_number(text_col)))
    return read.select(*[c for c in df.columns if c != out], F.explode(F.array(time)).alias(out))


def seconds_between(later, earlier) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
