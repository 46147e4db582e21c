"""Which pages to keep, by list rules and by the reputation of their hosts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved

#: Second labels under which countries register domains, as in ``co.uk`` or ``com.au``.
SHARED_SECOND_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")


def host(url: Column) -> Column:
    """What stands after the first ``://``, A-Z lower-cased; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule is a host and the start of a path, like ``example.org/en/``; it holds
    for the host's subdomains too.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        out = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule).otherwise(out)
    return out


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that was registered, and the public suffix it stands under."""
    shared = F.coalesce(host.rlike(rf"(^|\.)({'|'.join(SHARED_SECOND_LABELS)})\.[a-z]{{2}}$"), F.lit(False))
    last = lambda n: F.substring_index(host, ".", -n)
    return F.when(shared, last(3)).otherwise(last(2)), F.when(shared, last(2)).otherwise(last(1))


def reputations(hosts: DataFrame, outcomes: DataFrame, z: float = 2.0) -> DataFrame:
    """Share of good pages to expect of each host: (host, ``expected``, ``low``, ``high``).

    ``hosts`` has a column ``host``, ``outcomes`` the columns ``host`` and ``good``
    (0 or 1; null rows are passed over).  Labelled pages are counted per host,
    registered domain and suffix.  Each level's beta prior has the mean of the level
    above and a strength fitted to how much its members differ, so hosts with few
    labels stay close to their domain.  ``low`` and ``high`` lie ``z`` posterior
    standard deviations from the mean.
    """
    counted = outcomes.where("good is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    known = hosts.select("host").distinct().join(counted, "host", "full").fillna(0, ["n", "good"])
    domain, suffix = registered_domain(F.col("host"))
    known = saved(known.withColumn("domain", domain).withColumn("suffix", suffix), "hosts")
    total = known.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    mean = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    above = None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        own = known.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        own = own.withColumn("prior", F.lit(mean)) if above is None else own.join(above, keys[:-1])
        # Moments: how much the squared distance from the prior exceeds chance.
        share, chance = F.expr("good / nullif(n, 0)"), F.expr("prior * (1 - prior)")
        spread = own.agg(F.sum(F.expr("n") * (share - F.col("prior")) ** 2).alias("seen"), F.sum(F.when(F.col("n") > 0, chance)).alias("due"), F.sum(F.expr("n - 1") * chance).alias("more")).first()
        between = max(0.0, (spread.seen or 0.0) - (spread.due or 0.0)) / max(spread.more or 0.0, 1e-9)
        strength = min(max(1 / max(between, 1e-4) - 1, 2.0), 10_000.0)
        own = own.withColumn("weight", F.col("n") + strength).withColumn("expected", (F.col("prior") * strength + F.col("good")) / F.col("weight"))
        above = own.select(*keys, F.col("expected").alias("prior"))
    width = z * F.sqrt(F.expr("expected * (1 - expected) / (weight + 1)"))
    return own.select("host", "expected", (F.col("expected") - width).alias("low"), (F.col("expected") + width).alias("high"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, allow: Sequence[str], block: Sequence[str], id: str = "page_id", url: str = "url", least_good: float = 0.5) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``expected`` and ``verdict``.

    The longest fitting rule decides; elsewhere a page is blocked when even the
    upper bound of its host's expected share of good pages is under ``least_good``.
    Pages without a url have an empty host, which is judged like any other.
    """
    read = pages.select(F.col(id).alias("page"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    read = read.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    known = saved(reputations(read.select("host"), outcomes), "reputations")
    verdict = (
        F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block").when(F.col("high") < least_good, "block").otherwise("allow")
    )
    return read.join(known, "host", "left").select(F.col("page").alias(id), "host", "path", "rule", "expected", verdict.alias("verdict"))
