"""User jobs: activity, member enrichment, search terms, categories, spend,
devices, daily labels, the log/comment interval join and activity snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.terms import search_terms
from storelens.functions.text import clean_log_product_id, decade_label, gender_label, not_blank
from storelens.functions.times import epoch_strict, format_local, local_date, with_epoch
from storelens.operators.joins import interval_join
from storelens.operators.ordered import chunked_running_sums, throttle
from storelens.plans.comments import comment_moderation, member_dimension
from storelens.session import fresh_dir
from storelens.sources.changes import accepted_comments

# Search terms that map to a product category, matched exactly.
CATEGORY_OF_TERM = {
    "休闲衫": "上装",
    "羽绒": "外套",
    "斜挎包": "配饰",
    "运动内衣": "运动服饰",
    "瑜伽服": "运动服饰",
    "瑜伽裤": "运动服饰",
    "运动套装": "运动服饰",
    "背心": "运动服饰",
    "运动": "运动服饰",
    "瑜伽": "运动服饰",
    "健身": "运动服饰",
}
# Categories given to users whose terms match nothing, and to users without terms.
NO_MATCH_CATEGORIES = ["运动服饰", "配饰"]
NO_TERM_CATEGORIES = ["运动服饰", "瑜伽裤"]
NO_TERM_SEARCH_COUNT = 2
# Defaults for users the member dimension has never seen.
DEFAULT_NAME_PREFIX = "用户_"
DEFAULT_BIRTHDAY, DEFAULT_AGE, DEFAULT_GENDER, DEFAULT_DECADE = "1990-01-01", 30, "未知", "90后"


def _str_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _default_name(user_id: Column) -> Column:
    return F.concat(F.lit(DEFAULT_NAME_PREFIX), F.substring(user_id, 1, 8))


# ------------------------------------------------------------------ activity

def strict_logs(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Logs with a non-blank user and a strict (10 or 13 digit) time."""
    t = epoch_strict("ts")
    return logs.where(not_blank("user_id")).withColumn("event_time", t).where(F.col("event_time").isNotNull()).withColumn(
        "ds", F.date_format(local_date("event_time", tz), "yyyy-MM-dd")
    )


def verdict_times(verdicts: DataFrame) -> DataFrame:
    """Verdicts with ``comment_time`` (ts in seconds) and day ``cds`` (first ten characters of ds)."""
    secs = F.trim("ts").try_cast("double")
    return verdicts.withColumn("comment_time", F.when(secs.isNotNull(), F.timestamp_micros(F.floor(secs * 1_000_000)))).withColumn(
        "cds", F.substring("ds", 1, 10)
    )


def user_activity(logs: DataFrame, changes: DataFrame, lexicon: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    log_rows = strict_logs(logs, tz).select(
        "user_id", "ds", F.lit("log").alias("data_type"), "event_time", F.col("log_id").alias("ref")
    )
    v = verdict_times(comment_moderation(changes, lexicon))
    comment_rows = v.select(
        "user_id", F.col("cds").alias("ds"), F.lit("comment").alias("data_type"), F.col("comment_time").alias("event_time"),
        F.col("seq").cast("string").alias("ref"),
    )
    both = log_rows.unionByName(comment_rows)
    return both.withColumn("pt", F.concat_ws("|", "user_id", "ds"))


# ---------------------------------------------------------------- enrichment

def enrich_users(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each log with its member row, or defaults for members never captured."""
    members = member_dimension(changes).withColumn("_matched", F.lit(True))
    df = logs.where(F.col("user_id").isNotNull()).select("log_id", "user_id").join(members, "user_id", "left")
    matched = F.coalesce("_matched", F.lit(False))
    return df.select(
        "log_id",
        "user_id",
        matched.alias("matched"),
        F.when(matched, F.col("uname")).otherwise(_default_name(F.col("user_id"))).alias("uname"),
        F.when(matched, F.col("birthday")).otherwise(F.lit(DEFAULT_BIRTHDAY)).alias("birthday"),
        F.when(matched, F.col("age")).otherwise(F.lit(DEFAULT_AGE)).cast("int").alias("age"),
        F.when(matched, F.col("gender")).otherwise(F.lit(DEFAULT_GENDER)).alias("gender"),
        F.when(matched, decade_label("year_best")).otherwise(F.lit(DEFAULT_DECADE)).alias("decade"),
    )


# -------------------------------------------------------------------- terms

def extract_keywords(logs: DataFrame) -> DataFrame:
    return logs.select("log_id", "user_id", search_terms(F.col("keywords"), F.col("user_comment")).alias("keywords"))


def _category_table(spark) -> DataFrame:
    return spark.createDataFrame(list(CATEGORY_OF_TERM.items()), "term string, category string")


def categories_of(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Two preferred categories per key from (keys..., term) rows of distinct
    terms; keys without a row are not returned."""
    mapping = F.broadcast(_category_table(terms.sparkSession))
    per_cat = terms.join(mapping, "term").groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_cat.withColumn(
        "r", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("category").asc()))
    ).where("r <= 2")
    best = ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("r", "category"))).alias("_c"))
    return best.select(*keys, F.transform("_c", lambda s: s["category"]).alias("matched_categories"))


def pick_categories(has_terms: Column, matched: Column) -> Column:
    return (
        F.when(~has_terms, _str_array(NO_TERM_CATEGORIES))
        .when(matched.isNull(), _str_array(NO_MATCH_CATEGORIES))
        .otherwise(matched)
    )


def preferred_categories(logs: DataFrame) -> DataFrame:
    kw = extract_keywords(logs.where(not_blank("user_id")))
    terms = kw.select("user_id", F.explode("keywords").alias("term")).distinct()
    users = kw.groupBy("user_id").agg(F.max(F.size("keywords") > 0).alias("has_terms"))
    cats = categories_of(terms, ["user_id"])
    j = users.join(cats, "user_id", "left")
    return j.select("user_id", pick_categories(F.col("has_terms"), F.col("matched_categories")).alias("categories"))


# ------------------------------------------------------------------ behaviour

def today_behavior(logs: DataFrame, as_of: str, tz: str = BUSINESS_TZ) -> DataFrame:
    df = strict_logs(logs, tz).where(F.col("ds") == as_of)
    df = df.withColumn("terms", search_terms(F.col("keywords"), F.col("user_comment"))).withColumn(
        "pid", clean_log_product_id("product_id")
    )
    agg = df.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.date_trunc("second", "event_time"))).alias("login_time"),
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("_terms"),
        F.count_distinct("pid").alias("_pids"),
    )
    return agg.select(
        "user_id",
        "login_time",
        F.size("login_time").cast("int").alias("login_count"),
        F.size("_terms").cast("int").alias("search_count"),
        F.col("_pids").cast("int").alias("viewed_products_count"),
    )


def last_login_per_day(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    df = strict_logs(logs, tz)
    daily = df.groupBy("user_id", "ds").agg(F.max("event_time").alias("last"))
    return daily.groupBy("user_id").agg(F.sort_array(F.collect_list("last"), asc=False).alias("login_time"))


def _device_entries(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per keys: devices ordered by first-seen time, then entry text."""
    dev = df.where(F.col("device").isNotNull()).select(
        *keys, "event_time", "log_id", F.col("device.brand").alias("b"), F.col("device.device").alias("d")
    )
    first = dev.groupBy(*keys, "b", "d").agg(F.min(F.struct("event_time", "log_id")).alias("first"))
    entry = F.concat(F.coalesce("b", F.lit("")), F.lit(" "), F.coalesce("d", F.lit("")))
    first = first.select(*keys, F.struct(F.col("first.event_time").alias("t"), entry.alias("e")).alias("x"))
    return first.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list("x")), lambda s: s["e"]).alias("devices"))


def user_devices(logs: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    return _device_entries(strict_logs(logs, tz), ["user_id"])


# --------------------------------------------------------------------- spend

def label_level(total: Column, has_positive: Column) -> Column:
    return (
        F.when(~has_positive, "unknown").when(total < 500, "lower").when(total < 2000, "midia").otherwise("high")
    )


def association_level(total: Column) -> Column:
    return F.when(total < 500, "low").when(total < 2000, "mid").when(total < 5000, "high").otherwise("premium")


def spend_tiers_label(changes: DataFrame, lexicon: DataFrame) -> DataFrame:
    v = comment_moderation(changes, lexicon)
    agg = v.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(F.col("total_amount") > 0, F.col("total_amount"))), F.lit(0)).cast("double").alias("total"),
        F.bool_or(F.col("total_amount") > 0).alias("_pos"),
    )
    return agg.select("user_id", "total", label_level(F.col("total"), F.coalesce("_pos", F.lit(False))).alias("level"))


def spend_tiers_association(changes: DataFrame, lexicon: DataFrame) -> DataFrame:
    v = comment_moderation(changes, lexicon).withColumn("_ts", F.trim("ts").try_cast("double"))
    first = v.groupBy("user_id", "order_id").agg(F.min(F.struct("_ts", "seq", "total_amount")).alias("f"))
    agg = first.groupBy("user_id").agg(F.coalesce(F.sum("f.total_amount"), F.lit(0)).cast("double").alias("total"))
    return agg.select("user_id", "total", association_level(F.col("total")).alias("level"))


# -------------------------------------------------------------------- labels

def user_labels(logs: DataFrame, changes: DataFrame, lexicon: DataFrame, scope: str = "day", tz: str = BUSINESS_TZ) -> DataFrame:
    """One label per user and day (``scope='day'``) or per user (``'history'``)."""
    keys = ["user_id", "ds"] if scope == "day" else ["user_id"]
    lg = strict_logs(logs, tz)
    lg = lg.withColumn("terms", search_terms(F.col("keywords"), F.col("user_comment"))).withColumn(
        "pid", clean_log_product_id("product_id")
    )
    log_agg = lg.groupBy(*keys).agg(
        F.array_sort(F.collect_set("event_time")).alias("login_times"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("keywords"),
        F.array_sort(F.collect_set("pid")).alias("product_ids"),
    )
    devices = _device_entries(lg, keys)
    terms = lg.select(*keys, F.explode("terms").alias("term")).distinct()
    cats = categories_of(terms, keys)
    v = verdict_times(comment_moderation(changes, lexicon)).withColumn("ds", F.col("cds"))
    v_agg = v.groupBy(*keys).agg(
        F.bool_or(F.col("sensitive_level") != "CLEAN").alias("has_violation"),
        F.array_sort(F.collect_set(F.when(F.col("triggered_keyword") != "", F.col("triggered_keyword")))).alias("sensitive_words"),
        F.sum(F.when(F.col("total_amount") > 0, F.col("total_amount"))).cast("double").alias("_spend"),
    )
    act = user_activity(logs, changes, lexicon, tz).select(*keys).distinct()
    j = act.join(log_agg, keys, "left").join(devices, keys, "left").join(cats, keys, "left").join(v_agg, keys, "left")
    members = member_dimension(changes).withColumn("_matched", F.lit(True))
    j = j.join(members, "user_id", "left")
    kw = F.coalesce("keywords", F.array().cast("array<string>"))
    has_terms = F.size(kw) > 0
    spend = F.coalesce("_spend", F.lit(0.0))
    matched = F.coalesce("_matched", F.lit(False))
    out = j.select(
        "user_id",
        *([F.col("ds")] if scope == "day" else []),
        F.when(matched, F.col("uname")).otherwise(_default_name(F.col("user_id"))).alias("username"),
        F.when(matched, gender_label("gender")).otherwise(F.lit(DEFAULT_GENDER)).alias("gender"),
        F.when(matched, decade_label("year_best")).otherwise(F.lit(DEFAULT_DECADE)).alias("decade"),
        F.coalesce("login_times", F.array().cast("array<timestamp>")).alias("login_times"),
        F.coalesce("devices", F.array().cast("array<string>")).alias("devices"),
        kw.alias("keywords"),
        F.when(has_terms, F.size(kw)).otherwise(F.lit(NO_TERM_SEARCH_COUNT)).cast("int").alias("search_count"),
        pick_categories(has_terms, F.col("matched_categories")).alias("categories"),
        F.coalesce("product_ids", F.array().cast("array<string>")).alias("product_ids"),
        F.coalesce("has_violation", F.lit(False)).alias("has_violation"),
        F.coalesce("sensitive_words", F.array().cast("array<string>")).alias("sensitive_words"),
        spend.alias("total_spend"),
        label_level(spend, spend > 0).alias("consumption_level"),
    )
    pt = F.concat_ws("|", "user_id", "ds") if scope == "day" else F.col("user_id")
    return out.withColumn("pt", pt)


# -------------------------------------------------------- logs with comments

JOIN_WITHIN_SECONDS = 180
THROTTLE_GAP_SECONDS = 600


def join_logs_comments(logs: DataFrame, changes: DataFrame, lexicon: DataFrame, within: int = JOIN_WITHIN_SECONDS) -> DataFrame:
    return join_logs_verdicts(logs, comment_moderation(changes, lexicon), within)


def join_logs_verdicts(logs: DataFrame, verdicts: DataFrame, within: int = JOIN_WITHIN_SECONDS, cells: tuple[str, ...] = ()) -> DataFrame:
    """Logs, with their ``cells``, and moderated comments of one user at most ``within`` seconds apart."""
    left = with_epoch(logs.where(not_blank("user_id")), "logs", "ts", "log_time").where(F.col("log_time").isNotNull())
    left = left.select("user_id", "log_id", "log_time", *cells)
    right = verdict_times(verdicts).where(F.col("comment_time").isNotNull())
    right = right.select("user_id", "seq", "comment_time")
    pairs = interval_join(left, right, "user_id", "log_time", "comment_time", within)
    return pairs.select("user_id", "log_id", "log_time", "seq", "comment_time", *cells)


def first_activities(logs: DataFrame, comments: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first joined activity (log_time, log_id, seq) of each log with its device and product,
    and that of each comment with its verdict.

    A busy user has many more pairs than logs and comments, and only these first ones decide
    what throttling keeps and what running totals gain.  Both are stored, as much is read off them."""
    spark, cells = logs.sparkSession, ("device", "product_id")

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "activities")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    # Both are taken from one join, as all logs are shuffled for it.
    of_log = ["user_id", "log_id", "log_time", *cells]
    pairs = join_logs_verdicts(logs, comments, cells=cells).withColumns({"pair_seq": F.col("seq"), "pair_log": F.struct("log_time", "log_id")})
    first = pairs.groupingSets([of_log, ["seq"]], *of_log, "seq").agg(
        F.grouping("seq").alias("is_log"), F.min("pair_seq").alias("first_seq"), F.min("pair_log").alias("log")
    )
    first = stored(first)
    of_logs = first.where("is_log = 1").select(*of_log, F.col("first_seq").alias("seq"))
    return of_logs, stored(first.where("is_log = 0").select("seq", "log.*").join(verdict_times(verdicts), "seq"))


def _throttled(of_logs: DataFrame, gap: int) -> DataFrame:
    return throttle(of_logs.select("user_id", "log_id", "seq", "log_time").distinct(), "user_id", "log_time", ["log_id", "seq"], gap)


AT = ["log_time", "log_id", "seq"]


def _totals(kept: DataFrame, **gains: DataFrame) -> DataFrame:
    """``kept`` activities with the sum of each of ``gains`` (user_id, at, gain) up to and including them."""
    columns = lambda gain, name=None: [(gain if n == name else F.lit(0)).cast("long").alias(n) for n in gains]
    rows = kept.select("user_id", F.struct(*AT).alias("at"), F.lit(True).alias("kept"), *columns(None))
    for name, gained in gains.items():
        rows = rows.unionAll(gained.select("user_id", "at", F.lit(False), *columns(F.col("gain"), name)))
    # Summed per hour first, so that a busy account isn't put through a single window.
    rows = rows.withColumn("hour", F.floor(F.unix_micros("at.log_time") / 3_600_000_000))
    summed = chunked_running_sums(rows, "user_id", "hour", ["at", "kept"], {n: n for n in gains}, "n")
    return summed.where("kept").select("user_id", "at.*", *gains)


def _first_of(rows: DataFrame, *cols: str) -> DataFrame:
    """Where each user's activities show ``cols`` for the first time."""
    return rows.groupBy("user_id", *cols).agg(F.min(F.struct(*AT)).alias("at")).withColumn("gain", F.lit(1))


def _first_amounts(orders: DataFrame) -> DataFrame:
    """The amount that each order of a user has where it comes first."""
    first = orders.groupBy("user_id", "order_id").agg(F.min(F.struct(F.struct(*AT).alias("at"), "total_amount")).alias("first"))
    return first.select("user_id", "first.at", F.col("first.total_amount").alias("gain"))


def throttle_joined_activity(logs: DataFrame, changes: DataFrame, lexicon: DataFrame, gap: int = THROTTLE_GAP_SECONDS) -> DataFrame:
    pairs = join_logs_comments(logs, changes, lexicon)
    # A log's first comment is the only one that can be kept.
    of_logs = pairs.groupBy("user_id", "log_id", "log_time").agg(F.min("seq").alias("seq"))
    return _throttled(of_logs, gap)


def activity_snapshots(logs: DataFrame, changes: DataFrame, lexicon: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """For every joined (log, comment) pair in user order, the user's running
    logins, devices, products and spend up to that pair, beside the comment."""
    # One snapshot per distinct pair: repeated log deliveries would otherwise
    # tie in the user's order.
    pairs = join_logs_comments(logs, changes, lexicon).dropDuplicates(["user_id", "log_id", "seq", "log_time"])
    # Log attributes keyed by (log id, user, time): ids can be blank and shared.
    log_cols = with_epoch(logs, "logs", "ts", "log_time").select(
        "log_id", "user_id", "log_time", F.col("device.brand").alias("brand"), F.col("device.device").alias("model"),
        clean_log_product_id("product_id").alias("pid"),
    ).dropDuplicates(["log_id", "user_id", "log_time"])
    verdicts = comment_moderation(changes, lexicon).select(
        "seq", F.col("order_id").alias("comment_order_id"), F.col("user_comment").alias("comment_text"),
        F.col("ds").alias("comment_ds"), F.col("sensitive_level").alias("comment_sensitive_level"),
        F.col("triggered_keyword").alias("comment_trigger_keyword"), F.col("total_amount").alias("comment_total_amount"),
    )
    # Log ids may be null; match them null-safely.
    lc = log_cols.select(*[F.col(c).alias(f"_l_{c}") for c in log_cols.columns])
    cond = pairs["log_id"].eqNullSafe(lc["_l_log_id"]) & (pairs["user_id"] == lc["_l_user_id"]) & (pairs["log_time"] == lc["_l_log_time"])
    df = pairs.join(lc, cond, "left").select(
        *pairs.columns, F.col("_l_brand").alias("brand"), F.col("_l_model").alias("model"), F.col("_l_pid").alias("pid")
    ).join(verdicts, "seq", "left")
    order = ["log_time", "log_id", "seq"]

    def first_seen(*cols: str) -> Column:
        w = Window.partitionBy("user_id", *cols).orderBy(*order)
        return (F.row_number().over(w) == 1).cast("long")

    df = (
        df.withColumn("_new_login", first_seen("log_id"))
        .withColumn("_new_device", first_seen("brand", "model"))
        .withColumn("_new_product", F.when(F.col("pid").isNotNull(), first_seen("pid")).otherwise(F.lit(0)))
        .withColumn("_new_order", first_seen("comment_order_id"))
        .withColumn("_spend", F.when(F.col("_new_order") == 1, F.col("comment_total_amount")).otherwise(F.lit(0)))
    )
    # Running totals per (user, hour) chunk on top of chunk totals, so one
    # busy account does not put all of its rows through a single window.
    df = df.withColumn("_hour", F.floor(F.unix_micros("log_time") / 3_600_000_000))
    values = {"login_count": "_new_login", "device_count": "_new_device", "product_count": "_new_product", "_spent": "_spend"}
    df = chunked_running_sums(df, "user_id", "_hour", order, values, "_n")
    total = F.col("_spent").cast("double")
    return df.select(
        "user_id", "log_id", "seq", "log_time", "comment_time",
        "login_count",
        "device_count",
        "product_count",
        "comment_order_id", "comment_text", "comment_ds", "comment_sensitive_level", "comment_trigger_keyword",
        "comment_total_amount",
        total.alias("total_consumption_amount"),
        association_level(total).alias("consumption_level"),
        format_local("log_time", "yyyy-MM-dd", tz).alias("ds"),
    )


def association_states(logs: DataFrame, verdicts: DataFrame, gap: int = THROTTLE_GAP_SECONDS, tz: str = BUSINESS_TZ) -> DataFrame:
    """What is known of a user at each joined activity that throttling keeps.

    Logins, devices, products and spend count over all joined pairs up to the kept one."""
    of_logs, of_comments = first_activities(logs, verdicts, verdicts)
    devices = _first_of(of_logs.where(F.col("device").isNotNull()), "device")
    products = _first_of(of_logs.where(F.col("product_id").isNotNull()), "product_id")
    orders = _first_amounts(of_comments.where(F.col("order_id").isNotNull()))
    state = _totals(_throttled(of_logs, gap), device_count=devices, total_spend=orders).join(of_comments.select("seq", "sensitive_level"), "seq")
    # A user's days and products are listed once; each kept activity takes those before it.
    days = of_logs.groupBy("user_id", local_date("log_time", tz).alias("day")).agg(F.max("log_time").alias("last"))
    days = days.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "last")), asc=False).alias("days"))
    listed = products.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("product_id", "at"))).alias("products"))
    state = state.join(days, "user_id").join(listed, "user_id", "left").withColumns({"ds": local_date("log_time", tz), "at": F.struct(*AT)})
    earlier = F.transform(F.filter("days", lambda d: d["day"] < F.col("ds")), lambda d: d["last"])
    shown = F.transform(F.filter("products", lambda p: p["at"] <= F.col("at")), lambda p: p["product_id"])
    return state.select(
        "user_id", "log_id", "seq", "log_time", F.concat(F.array("log_time"), earlier).alias("login_time"), "device_count",
        F.coalesce(shown, F.array().cast("array<string>")).alias("product_ids"), "total_spend",
        association_level(F.col("total_spend")).alias("consumption_level"), "sensitive_level",
    )


def activity_association(logs: DataFrame, changes: DataFrame, lexicon: DataFrame, gap: int = THROTTLE_GAP_SECONDS, tz: str = BUSINESS_TZ) -> DataFrame:
    """Activity snapshots kept at most once per ``gap`` per user (first kept,
    then each at least ``gap`` after the last kept one).

    Equal to the throttled rows of ``activity_snapshots``, without a snapshot of every pair."""
    of_logs, of_comments = first_activities(logs, accepted_comments(changes), comment_moderation(changes, lexicon))
    # Log attributes keyed by (log id, user, time): ids can be blank and shared.
    seen = of_logs.dropDuplicates(["user_id", "log_id", "log_time"]).withColumn("pid", clean_log_product_id("product_id"))
    seen = seen.withColumns({"brand": F.col("device.brand"), "model": F.col("device.device")})
    state = _totals(
        _throttled(of_logs, gap), login_count=_first_of(of_logs, "log_id"), device_count=_first_of(seen, "brand", "model"),
        product_count=_first_of(seen.where(F.col("pid").isNotNull()), "pid"), spent=_first_amounts(of_comments),
    )
    total = F.col("spent").cast("double")
    return state.join(of_comments.drop("user_id", "log_id", "log_time"), "seq").select(
        "user_id", "log_id", "seq", "log_time", "comment_time", "login_count", "device_count", "product_count",
        F.col("order_id").alias("comment_order_id"), F.col("user_comment").alias("comment_text"), F.col("ds").alias("comment_ds"),
        F.col("sensitive_level").alias("comment_sensitive_level"), F.col("triggered_keyword").alias("comment_trigger_keyword"),
        F.col("total_amount").alias("comment_total_amount"), total.alias("total_consumption_amount"),
        association_level(total).alias("consumption_level"), format_local("log_time", "yyyy-MM-dd", tz).alias("ds"),
    )
