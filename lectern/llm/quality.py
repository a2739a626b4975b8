"""Quality rules: fixed limits, then robust multivariate outliers.

Every document gets a few counts.  Per language and source, the minimum
covariance determinant (MCD) describes how the transformed counts of ordinary
documents vary: the mean and covariance of those three quarters of the
documents whose covariance has the smallest determinant.  Documents far from
that mean (Mahalanobis distance) are rejected.  Where a source has too few
documents, those of the whole language describe them, and where these are too
few as well, all documents.  All of it is column expressions and aggregates; no
group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Callable
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import bounded_broadcast, materialize, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Part of the documents that an estimate rests on, and concentration steps from each start.
COVERAGE = 0.75
STEPS = 3
# Groups with fewer documents are judged by a wider group's estimate.
LEAST_GROUP = 100
# One clean document in so many would be rejected if the statistics were normal.
FALSE_REJECTS = 1e-7
# Transformed statistics, and differences in each that carry no meaning.
FEATURES = ("length", "word_length", "symbols", "repeats")
FLOORS = (0.5, 0.1, 0.1, 0.1)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda uses it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside the 8-word windows that a text holds twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = bind(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(
            F.get(o, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))))
        return bind(F.sort_array(F.transform(places, lambda x: x["i"])), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda total, x: total + x))

    def windows(hashed: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashed) - (WINDOW_WORDS - 1)),
                           lambda i: F.xxhash64(F.slice(hashed, i, WINDOW_WORDS)))

    found = bind(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) > WINDOW_WORDS, bind(found, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def statistics(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"))

    return bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts)


def fails_limits(stats: Column) -> Column:
    return (stats["n_words"] < LEAST_WORDS) | (
        100 * stats["n_repeat_words"] > MOST_REPEATED_PERCENT * stats["n_words"])


def features(stats: Column) -> list[Column]:
    """The counts on scales where ordinary documents spread evenly."""
    words = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return [F.log(words), F.log(F.greatest(stats["word_chars"], F.lit(1)) / words),
            F.sqrt(stats["n_symbols"] / words), F.sqrt(stats["n_repeat_words"] / words)]


def chi_square(p: float, degrees: int) -> float:
    """Quantile by the Wilson-Hilferty approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(p) * sqrt(part)) ** 3


def distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance from the columns of an estimate (m: mean, l: Cholesky factor)."""
    solved: list[Column] = []
    for i, value in enumerate(x):
        rest = value - F.col(f"m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def factored(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, Cholesky factor and log determinant of each group's covariance c."""
    out = moments
    n = len(FEATURES)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (F.lit(FLOORS[i] ** 2) if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    size = sum((F.log(f"l{i}{i}") for i in range(n)), F.lit(0.0))
    return out.select(*keys, size.alias("size"), *(f"m{i}" for i in range(n)),
                      *(f"l{i}{j}" for i in range(n) for j in range(i + 1)))


def moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    n = len(FEATURES)
    return rows.groupBy(*keys).agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(n)),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)))


def group_keys(docs: DataFrame) -> list[Column]:
    """Language and source; null counts as an empty name, a missing column as one group."""
    return [(F.coalesce(F.col(c).cast("string"), F.lit("")) if c in docs.columns else F.lit("")).alias(f"g_{c}")
            for c in ("lang", "source")]


def pools(rows: DataFrame) -> DataFrame:
    """The pool that each language and source is judged by: [language, source], [language] or [] for all documents."""
    sizes = rows.groupBy("g_lang", "g_source").agg(F.count("*").alias("n"))
    depth = F.when(F.col("n") >= LEAST_GROUP, 2).when(F.col("n_lang") >= LEAST_GROUP, 1).otherwise(0)
    return sizes.join(sizes.groupBy("g_lang").agg(F.sum("n").alias("n_lang")), "g_lang").select(
        "g_lang", "g_source", F.slice(F.array("g_lang", "g_source"), F.lit(1), depth).alias("pool"))


def estimate(docs: DataFrame, stats: str) -> DataFrame:
    """MCD estimate for every language and source from documents with a column of statistics.

    Two starts (median with median absolute deviations, and mean with
    covariance) are each improved by concentration steps: keep the nearest
    three quarters, estimate again.  The smaller determinant wins.
    """
    n, keys = len(FEATURES), ["pool"]
    rows = docs.where(~fails_limits(F.col(stats))).select(
        *group_keys(docs), *(x.alias(f"x{i}") for i, x in enumerate(features(F.col(stats)))))
    rows = materialize(rows)
    chosen = materialize(pools(rows))
    # A document counts in each of its pools that some source is judged by.
    rows = rows.withColumn("pool", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(2)), lambda depth: F.slice(F.array("g_lang", "g_source"), F.lit(1), depth)))).join(
        bounded_broadcast(chosen.select("pool").distinct()), "pool").select("pool", *(f"x{i}" for i in range(n)))
    medians = materialize(rows.groupBy(*keys).agg(
        *(F.percentile_approx(f"x{i}", F.lit(0.5), F.lit(1000)).alias(f"m{i}") for i in range(n))))
    spread = rows.join(bounded_broadcast(medians), keys).groupBy(*keys, *(f"m{i}" for i in range(n))).agg(
        *(F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), F.lit(0.5), F.lit(1000)).alias(f"s{i}") for i in range(n)))
    first = spread.select(*keys, *(f"m{i}" for i in range(n)), *(
        (F.pow(1.4826 * F.col(f"s{i}"), F.lit(2)) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i in range(n) for j in range(i + 1)))
    second = moments(rows, keys)
    keys = ["start", *keys]
    found = materialize(factored(first.withColumn("start", F.lit(0)).unionByName(second.withColumn("start", F.lit(1))), keys))
    for step in range(STEPS + 1):
        apart = rows.join(bounded_broadcast(found), keys[1:]).withColumn("d", distance([F.col(f"x{i}") for i in range(n)]))
        quantiles = apart.groupBy(*keys).agg(
            F.percentile_approx("d", F.array(F.lit(0.5), F.lit(COVERAGE)), F.lit(1000)).alias("q"))
        if step == STEPS:  # the central part varies less than the whole: scale by the median distance
            scale = (F.get("q", F.lit(0)) / chi_square(0.5, n)).alias("scale")
            ranked = found.join(quantiles.select(*keys, scale), keys).groupBy(*keys[1:]).agg(
                F.min_by(F.struct("scale", *(c for c in found.columns if c not in keys)), F.struct("size", "start")).alias("best"))
            return materialize(chosen.join(ranked.select("pool", "best.*"), "pool").drop("pool"))
        near = apart.join(bounded_broadcast(materialize(quantiles)), keys).where(F.col("d") <= F.get("q", F.lit(1)))
        found = materialize(factored(moments(near, keys), keys))


def judge(docs: DataFrame, stats: str, estimates: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to a struct column of statistics."""
    keys = ["g_lang", "g_source"]
    limit = chi_square(1 - FALSE_REJECTS, len(FEATURES))
    lang, source = group_keys(docs)
    far = distance(features(F.col(stats))) / F.greatest("scale", F.lit(1.0))
    failed = fails_limits(F.col(stats))
    return docs.withColumns({"g_lang": lang, "g_source": source}).join(bounded_broadcast(estimates), keys, "left").withColumn(
        stats, F.struct(f"{stats}.*", failed.alias("base_failed"), far.alias("distance"),
                        (~failed & (F.coalesce(far, F.lit(0.0)) <= limit)).alias("kept"))
    ).select(*docs.columns)


def document_quality(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Statistics and verdict of every document.

    A null or empty text has no words and fails; repeated rows are judged
    alike; columns other than the key, text, lang and source are not read.
    """
    counted = materialize(docs.select(key, *(c for c in ("lang", "source") if c in docs.columns),
                                      statistics(F.col(text)).alias("stats")))
    return judge(counted, "stats", estimate(counted, "stats")).select(key, "stats.*")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns.

    A null or empty text has no words and goes; repeated rows stay or go
    together.  The documents are stored with their statistics first: counting a text costs far
    more than reading it again, and both the estimates and the verdicts need
    the counts.
    """
    stats, folder = "quality statistics", scratch_path(docs.sparkSession, "quality")
    # Each row travels whole in one column, so its columns may have any names.
    docs.select(F.struct("*").alias("document"), *(c for c in ("lang", "source") if c in docs.columns),
                statistics(F.col(text)).alias(stats)).write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    return judge(counted, stats, estimate(counted, stats)).where(F.col(stats)["kept"]).select("document.*")
