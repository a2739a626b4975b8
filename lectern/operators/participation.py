"""Participation: contributions attributed to districts through postal codes.

A contribution counts for every bridge row whose postal code equals its
declared code exactly, so one contribution can count for several districts.
The bridge is fixed-size; contributions meet it through a bounded broadcast,
so the join runs map-side and a postal code holding a large share of all
contributions never concentrates in one shuffle partition.  Distinct counts
shuffle on (group, counted value), which spreads hot districts too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import codes, text
from lectern.session import bounded_broadcast, materialize

# Relative standard deviation asked of the HyperLogLog++ estimates; 1% keeps
# every estimate well inside a 5% error.
APPROX_RSD = 0.01


def attributed(contributions: DataFrame, links: DataFrame) -> DataFrame:
    """Contribution rows joined to bridge links on the exact postal code."""
    return contributions.join(bounded_broadcast(links),
                              F.col("author_zip_code") == F.col("code_postal"))


def district_participation(contributions: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    links = bridge_rows.select("dep", "circo", "code_postal").distinct()
    return (attributed(contributions.select("author_id", "id", "author_zip_code"), links)
            .groupBy("dep", "circo")
            .agg(F.count_distinct("author_id").alias("authors"),
                 F.count_distinct("id").alias("contribs")))


def rank_districts(participation: DataFrame) -> DataFrame:
    """National and departmental ranks by distinct authors; ties share a rank.

    There is one row per district (a few hundred), so the national window's
    single partition stays small.
    """
    national = Window.orderBy(F.desc("authors"))
    departmental = Window.partitionBy("dep").orderBy(F.desc("authors"))
    return participation.select(
        "dep", "circo",
        F.rank().over(national).cast("bigint").alias("rank_fr"),
        F.rank().over(departmental).cast("bigint").alias("rank_dep"),
        F.col("authors").cast("bigint").alias("authors"),
        F.col("contribs").cast("bigint").alias("contribs"),
    )


def district_ranks(contributions: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    return rank_districts(district_participation(contributions, bridge_rows))


def approx_district_participation(contributions: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    """HyperLogLog++ estimates of distinct authors and contributions per district.

    Sketches merge map-side, so no shuffle carries individual authors.
    """
    links = bridge_rows.select("dep", "circo", "code_postal").distinct()
    return (attributed(contributions.select("author_id", "id", "author_zip_code"), links)
            .groupBy("dep", "circo")
            .agg(F.approx_count_distinct("author_id", APPROX_RSD).cast("double").alias("authors_estimate"),
                 F.approx_count_distinct("id", APPROX_RSD).cast("double").alias("contribs_estimate")))


def representative_names(representatives: DataFrame) -> DataFrame:
    return representatives.select("nom", "prenom").distinct()


def representative_stats(contributions: DataFrame, bridge_rows: DataFrame,
                         representatives: DataFrame) -> DataFrame:
    """Distinct local authors and joined rows per representative name.

    Bridge repeats are folded into a multiplicity first, so the join emits
    one row per (contribution, name, code) and the multiplicity restores the
    row count of the plain join.
    """
    links = bridge_rows.groupBy("nom", "prenom", "code_postal").agg(F.count(F.lit(1)).alias("mult"))
    stats = (attributed(contributions.select("author_id", "author_zip_code"), links)
             .groupBy("nom", "prenom")
             .agg(F.count_distinct("author_id").alias("authors"),
                  F.sum("mult").alias("joined_rows")))
    return (representative_names(representatives).join(stats, ["nom", "prenom"], "left")
            .select("nom", "prenom",
                    F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
                    F.coalesce("joined_rows", F.lit(0)).cast("bigint").alias("joined_rows")))


def representative_ranks(representatives: DataFrame, ranks: DataFrame) -> DataFrame:
    reps = representatives.select(F.col("code_dpt").alias("dep"), F.col("code_circ").alias("circo"),
                                  "nom", "prenom")
    return reps.join(ranks, ["dep", "circo"], "left").select(
        "dep", "circo", "nom", "prenom", "rank_fr", "rank_dep", "authors", "contribs")


def department_participation(contributions: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    links = bridge_rows.select("dep", "circo", "code_postal").distinct()
    return (attributed(contributions.select("author_id", "id", "author_zip_code"), links)
            .groupBy("dep")
            .agg(F.count_distinct("author_id").alias("authors"),
                 F.count_distinct("id").alias("contribs"),
                 F.count_distinct("circo").alias("districts")))


def department_theme_participation(contributions: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    """Distinct authors and contributions per department and theme."""
    links = bridge_rows.select("dep", "code_postal").distinct()
    rows = contributions.select("author_id", "id", "author_zip_code",
                                text.theme_of(F.col("reference")).alias("theme"))
    return (attributed(rows, links)
            .groupBy("dep", "theme")
            .agg(F.count_distinct("author_id").alias("authors"),
                 F.count_distinct("id").alias("contribs")))


def postal_code_fanout(contributions: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    per_code = (bridge_rows.groupBy("code_postal")
                .agg(F.count_distinct("dep", "circo").alias("districts"),
                     F.count_distinct("nom", "prenom").alias("representatives"),
                     F.count(F.lit(1)).alias("bridge_rows")))
    codes_only = per_code.select("code_postal")
    contribs = (attributed(contributions.select("id", "author_zip_code"), codes_only)
                .groupBy("code_postal").agg(F.count_distinct("id").alias("contribs")))
    return (per_code.join(contribs, "code_postal", "left")
            .select("code_postal", "districts", "representatives", "bridge_rows",
                    F.coalesce("contribs", F.lit(0)).cast("bigint").alias("contribs")))


def without_local_authors(contributions: DataFrame, bridge_rows: DataFrame,
                          representatives: DataFrame) -> DataFrame:
    """Representatives whose bridge postal codes match no contribution at all."""
    links = bridge_rows.select("nom", "prenom", "code_postal").distinct()
    matched = (attributed(contributions.select("author_zip_code"), links)
               .select("nom", "prenom").distinct())
    code_counts = links.groupBy("nom", "prenom").agg(F.count(F.lit(1)).alias("bridge_codes"))
    return (representative_names(representatives)
            .join(matched, ["nom", "prenom"], "left_anti")
            .join(code_counts, ["nom", "prenom"], "left")
            .select("nom", "prenom", F.coalesce("bridge_codes", F.lit(0)).cast("bigint").alias("bridge_codes")))


# Classes of a declared postal code, in the order they are tested.
ZIP_CLASSES = ("null", "blank", "malformed", "linked", "outside_mainland", "unlinked", "unknown")
# Five digits, or 2A / 2B followed by three digits.
WELL_FORMED_ZIP = "^([0-9]{5}|2[AB][0-9]{3})\\z"


def zip_quality(contributions: DataFrame, bridge_rows: DataFrame, postal_communes: DataFrame) -> DataFrame:
    zip_code = F.col("author_zip_code")
    linked = bridge_rows.select(F.col("code_postal").alias("_linked")).distinct()
    known = postal_communes.select(F.col("code_postal").alias("_known")).distinct()
    flagged = (contributions.select("id", "author_id", "author_zip_code")
               .join(bounded_broadcast(linked), zip_code == F.col("_linked"), "left")
               .join(bounded_broadcast(known), zip_code == F.col("_known"), "left"))
    zip_class = (F.when(zip_code.isNull(), F.lit("null"))
                 .when(~text.has_text(zip_code), F.lit("blank"))
                 .when(~zip_code.rlike(WELL_FORMED_ZIP), F.lit("malformed"))
                 .when(F.col("_linked").isNotNull(), F.lit("linked"))
                 .when(codes.outside_mainland(zip_code), F.lit("outside_mainland"))
                 .when(F.col("_known").isNotNull(), F.lit("unlinked"))
                 .otherwise(F.lit("unknown")))
    return (flagged.groupBy(zip_class.alias("zip_class"))
            .agg(F.count_distinct("id").alias("contribs"),
                 F.count_distinct("author_id").alias("authors"),
                 F.count(F.lit(1)).alias("rows")))


def yes_no_results(latest: DataFrame, bridge_rows: DataFrame) -> DataFrame:
    """Documents that answer each question with yes or no, per district and in the whole nation.

    The answers are read once and counted per postal code, as every document
    has one code; districts and the nation add up these counts.
    """
    said = latest.select("author_zip_code", text.theme_of(F.col("reference")).alias("theme"), F.explode(F.array_distinct(
        F.transform(F.filter("responses", lambda r: r["question_title"].isNotNull()), lambda r: F.struct(
            r["question_title"].alias("question_title"), F.lower(F.regexp_extract(r["formatted_value"], text.THREE_CHARACTERS, 1)).alias("answer"))))).alias("a"))
    yes, no = text.YES_NO
    question = ["theme", "question_title"]
    counts = materialize(said.select("author_zip_code", "theme", "a.*").where(F.col("answer").isin(yes, no))
                         .groupBy("author_zip_code", *question).agg(
                             F.count_if(F.col("answer") == yes).alias("yes"), F.count_if(F.col("answer") == no).alias("no")))
    national = counts.groupBy(*question).agg(F.sum("yes").alias("national_yes"), F.sum("no").alias("national_no"))
    links = bridge_rows.select("dep", "circo", "code_postal").distinct()
    local = attributed(counts, links).groupBy("dep", "circo", *question).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    return local.join(bounded_broadcast(national), question).select(
        "dep", "circo", *question, "yes", "no", "national_yes", "national_no")
