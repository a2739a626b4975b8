"""URL filters: patterns found through their rarest word.

Every rule is a regular expression with some words that a matching URL must
hold.  The rule is filed under the word that fewest URLs contain.  The words
of a URL fetch the rules to try, and only those expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9]+"

# Domain lists: action and host with path; a rule covers all subdomains.
DOMAIN_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Patterns over host and path for what no domain list names: action, expression, all words it needs.
PATTERN_RULES = (
    ("block", r"(^|[.-])spam-[^/]*", "spam"),
    ("block", r"(^|[.-])(?:cheap|buy)-pill\b", "pill"),
    ("block", r"(^|[.-])(?:cheap|buy)-pills\b", "pills"),
    ("block", r"(^|[.-])casino[.-]", "casino"),
    ("block", r"(^|[.-])porn[.-]", "porn"),
    ("block", r"(^|[.-])xxx[.-]", "xxx"),
    ("block", r"(^|[.-])warez[.-]", "warez"),
    ("block", r"(^|[.-])torrent[.-]", "torrent"),
    ("block", r"(^|[.-])bets[.-]", "bets"),
    ("block", r"(^|[.-])ads[.-]", "ads"),
    ("block", r"(^|[.-])adult-(?:[a-z]+-)?dating[.-]", "adult dating"),
    # Pages of forms and scripts hold no running text.
    ("block", r"/wp-login\.php$", "wp login php"),
    ("block", r"/cgi-bin/", "cgi bin"),
    ("block", r"/user/login(?:/|$)", "user login"),
    ("block", r"/shopping-cart(?:/|$)", "shopping cart"),
)


def host(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark or hash, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From the host to the next question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def default_rules(spark: SparkSession) -> DataFrame:
    """Rules as rows: name (null for patterns), action, pattern, words, rank (the highest decides)."""
    listed = [(rule, action, r"(?s)^(?:[^/]*\.)?\Q" + rule + r"\E", 1_000_000 + len(rule)) for action, rule in DOMAIN_RULES]
    rows = [(r, a, p, [w for w in r.replace("/", ".").split(".") if w], n) for r, a, p, n in listed]
    rows += [(None, a, p, w.split(), i) for i, (a, p, w) in enumerate(PATTERN_RULES)]
    return spark.createDataFrame(rows, "rule string, action string, pattern string, words array<string>, rank int")


def words_of(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(address, F.lit(WORD), F.lit(0)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    The matching rule of highest rank decides; without one the page is allowed.
    A null URL or one without ``://`` has an empty host and path and is
    allowed.  Repeated rows stay; columns other than the key and the URL are
    not read.
    """
    parts = pages.select(key, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    # Equal addresses are judged once.
    addresses = parts.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    held = addresses.select("host", "path", "address", F.explode(words_of(F.col("address"))).alias("word"))
    needed = rules.select(F.monotonically_increasing_id().alias("id"), "*").withColumn("word", F.explode("words"))
    seen = held.join(needed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("id").orderBy("n", "word")
    filed = needed.join(seen, "word").withColumn("at", F.row_number().over(rarest)).where("at = 1")
    matched = held.join(filed, "word").where(F.expr("regexp_like(address, pattern)"))
    verdicts = matched.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action"), F.struct("rank", "id")).alias("best"))
    return parts.join(verdicts, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit("allow")).alias("verdict"))
