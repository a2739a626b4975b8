"""The reading ledger: who holds which contribution, and what is missing.

A representative is stored by last and first name; an area (department or
postal code) by its key in ``nom`` with an empty ``prenom``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import codes, text
from lectern.session import bounded_broadcast, materialize

QUOTA = 25
AREA_FIRST_NAME = ""


def existing_references(contributions: DataFrame, wanted: DataFrame) -> DataFrame:
    """The references of ``wanted`` that exist in contributions.

    The wanted side (ledger or annotation references) is bounded by the
    recipients or annotators, so it is broadcast after a size check and the
    contributions are filtered map-side; only matching references shuffle.
    """
    refs = wanted.select("reference").distinct()
    return (contributions.select("reference")
            .join(bounded_broadcast(refs), "reference", "left_semi").distinct())


def holdings(ledger: DataFrame, contributions: DataFrame) -> DataFrame:
    """Distinct (recipient, reference) of the ledger whose reference still exists."""
    return (ledger.select("nom", "prenom", "reference").distinct()
            .join(existing_references(contributions, ledger), "reference", "left_semi")
            .withColumn("theme", text.theme_of(F.col("reference"))))


def theme_grid(recipients: DataFrame) -> DataFrame:
    """One row per recipient and theme, without a join."""
    return recipients.select("nom", "prenom", F.explode(text.themes_column()).alias("theme"))


def quota_deficits(recipients: DataFrame, held: DataFrame, quota: int = QUOTA) -> DataFrame:
    counts = held.groupBy("nom", "prenom", "theme").agg(F.count(F.lit(1)).alias("held"))
    return (theme_grid(recipients).join(counts, ["nom", "prenom", "theme"], "left")
            .select("nom", "prenom", "theme",
                    F.coalesce("held", F.lit(0)).cast("bigint").alias("held"))
            .withColumn("deficit", (F.lit(quota) - F.col("held")).cast("bigint")))


def quota_check(deficits: DataFrame, quota: int = QUOTA) -> DataFrame:
    held = F.col("held")
    return (deficits.groupBy("nom", "prenom")
            .agg(F.sum(F.when(held == quota, 1).otherwise(0)).cast("int").alias("full_themes"),
                 F.max(held > quota).alias("over"))
            .select("nom", "prenom", "full_themes",
                    (F.col("full_themes") == len(text.THEMES)).alias("complete"), "over"))


def area_recipients(areas: DataFrame) -> DataFrame:
    return areas.select(F.col("area").alias("nom"), F.lit(AREA_FIRST_NAME).alias("prenom"))


def unassigned(eligible_refs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Eligible references nobody holds, matched on the reference alone."""
    return (eligible_refs.join(ledger.select("reference").distinct(), "reference", "left_anti")
            .select("theme", "reference"))


def themes_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in text.THEMES], "theme string")


def pool_exhaustion(spark: SparkSession, eligible_refs: DataFrame, ledger: DataFrame,
                    representative_deficits: DataFrame) -> DataFrame:
    held_refs = ledger.select("reference").distinct().withColumn("_held", F.lit(True))
    flagged = eligible_refs.join(held_refs, "reference", "left")
    held = F.col("_held").isNotNull()
    per_theme = flagged.groupBy("theme").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.sum(F.when(held, 1).otherwise(0)).alias("held_any"),
        F.sum(F.when(~held, 1).otherwise(0)).alias("free"),
        F.sum(F.when(~held & codes.outside_mainland(F.col("author_zip_code")), 1).otherwise(0))
        .alias("free_outside_mainland"))
    demand = (representative_deficits.groupBy("theme")
              .agg(F.sum(F.greatest(F.col("deficit"), F.lit(0))).alias("demand")))
    out = themes_frame(spark).join(per_theme, "theme", "left").join(demand, "theme", "left")
    return out.select("theme", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                 ("eligible", "held_any", "free", "free_outside_mainland", "demand")])


def run_summary(ledger: DataFrame, contributions: DataFrame) -> DataFrame:
    existing = existing_references(contributions, ledger).withColumn("_exists", F.lit(True))
    rows = ledger.join(existing, "reference", "left")
    return (rows.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("reference", "nom", "prenom").alias("_distinct"),
                 F.count_distinct("nom", "prenom").alias("recipients"),
                 F.count_distinct(F.when(F.col("prenom") == AREA_FIRST_NAME, F.col("nom")))
                 .alias("area_recipients"),
                 F.count_distinct("reference").alias("references"),
                 F.count_distinct(F.when(F.col("_exists").isNull(), F.col("reference"))).alias("dangling"))
            .select("run_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "recipients", "area_recipients", "references", "dangling"))


def selection_documents(ledger: DataFrame, documents: DataFrame) -> DataFrame:
    """Ledger entries joined to the chosen document of their reference."""
    entries = ledger.select("nom", "prenom", "reference").distinct()
    theme = text.theme_of(F.col("reference"))
    return entries.join(documents, "reference").select(
        "nom", "prenom", "reference", theme.alias("theme"), text.theme_label(theme).alias("theme_label"),
        "id", "title", "author_zip_code", text.first_ten(F.col("published_at")).alias("published_day"))


def tier_summary(ledger: DataFrame, documents: DataFrame, recipients: DataFrame, bridge_rows: DataFrame,
                 without_local: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Picks of each run and theme by tier, and the recipients that were still incomplete after it.

    A pick counts in the first run that lists it; runs follow each other by id.
    """
    first = ledger.groupBy("nom", "prenom", "reference").agg(F.min("run_id").alias("run_id"))
    picks = first.join(documents.select("reference", "author_zip_code"), "reference").withColumn(
        "theme", text.theme_of(F.col("reference"))).where(F.col("theme").isin(*text.THEMES))
    code = F.col("author_zip_code")
    linked = bounded_broadcast(bridge_rows.select("nom", "prenom", F.col("code_postal").alias("author_zip_code"), F.lit(True).alias("linked")).distinct())
    distant = bounded_broadcast(without_local.select("nom", "prenom", F.lit(True).alias("distant")))
    is_area = F.col("prenom") == AREA_FIRST_NAME
    tier = (F.when(is_area & code.startswith(F.col("nom")), "area").when(is_area, "parent").when(F.col("linked"), "local")
            .when(F.col("distant") & codes.outside_mainland(code), "abroad").otherwise("national"))
    picks = materialize(picks.join(linked, ["nom", "prenom", "author_zip_code"], "left").join(distant, ["nom", "prenom"], "left")
                        .select("run_id", "theme", "nom", "prenom", tier.alias("tier")))
    tiers = ("local", "abroad", "national", "area", "parent")
    by_tier = picks.groupBy("run_id", "theme").agg(*[F.count_if(F.col("tier") == t).alias(t) for t in tiers])
    # The run in which a recipient reaches its quota of a theme; runs are few, so their windows are small.
    held = picks.groupBy("nom", "prenom", "theme", "run_id").count()
    so_far = F.sum("count").over(Window.partitionBy("nom", "prenom", "theme").orderBy("run_id"))
    filled = (held.withColumn("held", so_far).where(F.col("held") >= quota).groupBy("nom", "prenom", "theme").agg(F.min("run_id").alias("run_id"))
              .join(recipients.select("nom", "prenom").distinct(), ["nom", "prenom"], "left_semi").groupBy("run_id", "theme").agg(F.count("*").alias("filled")))
    grid = ledger.select("run_id").distinct().withColumn("theme", F.explode(text.themes_column()))
    complete = F.sum(F.coalesce("filled", F.lit(0))).over(Window.partitionBy("theme").orderBy("run_id"))
    total = recipients.select("nom", "prenom").distinct().count()
    return grid.join(by_tier, ["run_id", "theme"], "left").join(filled, ["run_id", "theme"], "left").select(
        "run_id", "theme", *[F.coalesce(t, F.lit(0)).cast("bigint").alias(t) for t in tiers],
        (F.lit(total) - complete).cast("bigint").alias("incomplete"))
