"""Text statistics and the documents that stand out from their own kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved, small_side

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Features and the least standard deviation taken for each, so that groups in which
#: one hardly varies tolerate small deviations.
FEATURES = {"word_length": 0.05, "symbols": 0.05, "capitals": 0.05, "lines": 0.1, "repeats": 0.1}


def text_statistics(documents: DataFrame, id: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source"), window: int = 5) -> DataFrame:
    """Counts per document: id, the columns of ``by`` and

    - ``n_words``, parted by white space, and ``word_chars``, the characters in them
    - ``n_symbols``, characters of ``#*$%&|<>``, and ``n_capitals``, A-Z
    - ``n_dup_lines``, lines with a word that equal an earlier line
    - ``n_repeat_words``, words in runs of ``window`` words that occur again in the text

    All are 0 for a null or empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    read = documents.select(F.col(id).alias("doc"), *[F.col(c).alias(f"by_{k}") for k, c in enumerate(by)], whole.alias("text"))
    without = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")
    split = read.select(
        "doc", *[f"by_{k}" for k in range(len(by))],
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        without(SYMBOLS).alias("n_symbols"), without("[A-Z]+").alias("n_capitals"),
    )
    counted = split.select(
        *[c for c in split.columns if c not in ("words", "lines")],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""if(size(words) > {window}, transform(sequence(1, size(words) - {window - 1}), i -> xxhash64(slice(words, i, {window}))), array())""").alias("runs"),
    )
    # Only texts in which some run repeats are looked at further.
    sorted_runs = F.expr("if(size(array_distinct(runs)) < size(runs), array_sort(transform(runs, (h, i) -> struct(h, i))), null)")
    sorted_runs = counted.withColumn("runs", sorted_runs)
    again = F.expr("array_sort(transform(filter(runs, (r, k) -> r.h = get(runs, k - 1).h or r.h = get(runs, k + 1).h), r -> r.i))")
    again = sorted_runs.withColumn("runs", again)
    covered = F.expr(f"aggregate(runs, struct(0L as n, -{window} as last), (a, i) -> struct(a.n + least({window}, i - a.last) as n, i as last)).n")
    return again.select(
        F.col("doc").alias(id), *[F.col(f"by_{k}").alias(c) for k, c in enumerate(by)],
        "n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _features() -> list[Column]:
    """Statistics on scales where usual documents scatter evenly.

    Twenty words of five letters are added to each text, which steadies short ones.
    """
    more = {"word_chars": 100, "n_words": 20}
    share = lambda part, of: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / (F.col(of) + more[of]))))
    return [
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), F.log1p("n_dup_lines") / 4, share("n_repeat_words", "n_words"),
    ]


def robust_distances(statistics: DataFrame, by: tuple[str, ...] = ("lang", "source"), steady: int = 50, core: float = 0.75, turns: int = 4) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance of a row from its group.

    A few rows say little about their group, so the distance is shrunk towards that from
    all rows with the same first ``by`` column, and this one towards that from all rows: with
    n rows in a group, its own distance weighs n / (n + ``steady``).  Nulls in ``by`` form groups.
    """
    names = [f"x{i}" for i in range(len(FEATURES))]
    key = lambda cols: F.to_json(F.struct(*[F.col(c).alias(c) for c in cols]), {"ignoreNullFields": "false"})
    rows = statistics.select("*", *[x.alias(c) for x, c in zip(_features(), names)])
    levels = {"all": F.lit(""), "wide": key(by[:1]), "narrow": key(by)}
    rows = saved(rows.withColumns(levels).withColumn("distance", F.lit(0.0)), "features")
    for level in levels:
        sizes = rows.groupBy(F.col(level).alias("cell")).agg((F.count(F.lit(1)) / (F.count(F.lit(1)) + steady)).alias("weight"))
        own = F.lit(1.0) if level == "all" else F.col("weight")
        judged = _group_distances(rows.withColumnRenamed("distance", "outer").withColumn("cell", F.col(level)), core, turns)
        judged = judged.join(small_side(sizes, "sizes"), "cell").withColumn("distance", own * F.col("distance") + (1 - own) * F.col("outer"))
        rows = saved(judged.select(*rows.columns), "distances")
    return rows.select(*statistics.columns, "distance")


def _group_distances(rows: DataFrame, core: float, turns: int) -> DataFrame:
    """Adds ``distance``, that of a row from the rows with the same ``cell``.

    Centre and covariance are minimum-covariance-determinant estimates: from
    medians and median deviations as a start, each turn re-estimates both on the
    ``core`` share of the group that lies nearest.
    """
    n, names = len(FEATURES), [f"x{i}" for i in range(len(FEATURES))]
    middle = small_side(rows.groupBy("cell").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in names]), "middle")
    apart = rows.join(middle, "cell").groupBy("cell").agg(*[F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5, 1000).alias(f"d_{x}") for x in names])
    start = [F.lit(0.0) if i != j else F.pow(1.4826 * F.col(f"d_x{i}"), F.lit(2.0)) for i in range(n) for j in range(i + 1)]
    shape = middle.join(apart, "cell").select("cell", *[f"m_{x}" for x in names], *[c.alias(f"c_{i}_{j}") for c, (i, j) in zip(start, _pairs(n))])
    for turn in range(turns + 1):
        shape = small_side(_inverted(shape, n), "estimates")
        judged = rows.join(shape, "cell").withColumn("distance", _distance(n))
        if turn == turns:
            break
        near = small_side(judged.groupBy("cell").agg(F.percentile_approx("distance", core, 1000).alias("reach")), "reach")
        inner = judged.join(near, "cell").where("distance <= reach")
        shape = inner.groupBy("cell").agg(
            *[F.avg(x).alias(f"m_{x}") for x in names], *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c_{i}_{j}") for i, j in _pairs(n)]
        )
    # The core scatters less than its group: widen until the median is that of a normal sample.
    scale = small_side(judged.groupBy("cell").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / 4.35, F.lit(1.0)).alias("scale")), "scale")
    return judged.join(scale, "cell").withColumn("distance", F.col("distance") / F.col("scale"))


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1)]


def _inverted(shape: DataFrame, n: int) -> DataFrame:
    """Adds the Cholesky factor of the covariances, column by column."""
    floor = list(FEATURES.values())
    for i, j in _pairs(n):
        rest = F.col(f"c_{i}_{j}") + (floor[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        value = F.sqrt(F.greatest(rest, F.lit(floor[i] ** 2 / 4))) if i == j else rest / F.col(f"l_{j}_{j}")
        shape = shape.withColumn(f"l_{i}_{j}", value)
    return shape.select("cell", *[f"m_x{i}" for i in range(n)], *[f"l_{i}_{j}" for i, j in _pairs(n)])


def _distance(n: int) -> Column:
    """Squared length of the deviation after forward substitution."""
    solved = []
    for i in range(n):
        rest = F.col(f"x{i}") - F.col(f"m_x{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * solved[k]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def judge_quality(documents: DataFrame, id: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source"), least_words: int = 10, most_repeated: float = 0.2, bound: float = 20.5) -> DataFrame:
    """The statistics of every document with ``base_failed``, ``distance`` and ``kept``.

    Texts under ``least_words`` words or with more than ``most_repeated`` of them in
    repeated runs fail outright and don't shape the estimates.  Of the others, those
    further than ``bound`` from their language and source are rejected; with five
    features one row in a thousand of a normal sample lies beyond 20.5.
    """
    counted = saved(text_statistics(documents, id, text, by), "statistics")
    repeated = F.col("n_repeat_words") > F.lit(most_repeated).cast("decimal(9,6)") * F.col("n_words")
    counted = counted.withColumn("base_failed", (F.col("n_words") < least_words) | repeated)
    judged = robust_distances(counted.where("not base_failed"), by).withColumn("kept", F.col("distance") <= bound)
    failed = counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed)
