"""Sharing out all eligible contributions, each to exactly one representative."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import codes
from lectern.operators.participation import representative_names
from lectern.operators.sampling import DEFAULT_SEED, numbered_pool
from lectern.session import bounded_broadcast, materialize

LOCAL, ABROAD, NATIONAL = "local", "abroad", "national"


def takers(bridge_rows: DataFrame, representatives: DataFrame, without_local: DataFrame) -> DataFrame:
    """Who shares each pool, numbered from 0: pool (a tier and, for local ones, a postal code), seat, seats.

    There are a few thousand postal codes with a few representatives each.
    """
    names = representative_names(representatives)
    local = bridge_rows.select(F.lit(LOCAL).alias("tier"), "code_postal", "nom", "prenom").distinct()
    abroad = without_local.select("nom", "prenom")
    abroad = names if abroad.isEmpty() else abroad
    wide = [people.select(F.lit(tier).alias("tier"), F.lit("").alias("code_postal"), "nom", "prenom")
            for tier, people in ((ABROAD, abroad), (NATIONAL, names))]
    pool = Window.partitionBy("tier", "code_postal")
    return local.unionByName(wide[0]).unionByName(wide[1]).select(
        "*", (F.row_number().over(pool.orderBy("nom", "prenom")) - 1).alias("seat"), F.count("*").over(pool).alias("seats"))


def share_out(eligible_refs: DataFrame, bridge_rows: DataFrame, representatives: DataFrame, without_local: DataFrame,
              seed: int | str = DEFAULT_SEED) -> DataFrame:
    """One representative for every reference: those of its postal code, else those of its tier, in turn.

    References are numbered in hash order, in buckets, so that neither the row
    order nor a postal code with very many contributions matters.
    """
    seats = materialize(takers(bridge_rows, representatives, without_local))
    linked = bounded_broadcast(seats.where(F.col("tier") == LOCAL).select(F.col("code_postal").alias("author_zip_code"), F.lit(True).alias("linked")).distinct())
    tier = F.when(F.col("linked"), LOCAL).when(codes.outside_mainland(F.col("author_zip_code")), ABROAD).otherwise(NATIONAL)
    pool = eligible_refs.join(linked, "author_zip_code", "left").select(
        "reference", "theme", tier.alias("tier"), F.when(F.col("linked"), F.col("author_zip_code")).otherwise("").alias("code_postal"))
    slots, _ = numbered_pool(pool, ["theme", "tier", "code_postal"], seed)
    sizes = bounded_broadcast(seats.select("tier", "code_postal", "seats").distinct())
    # The first reference of each pool goes to another seat in each theme, so that nobody is always first.
    turn = F.pmod(F.col("slot") + F.xxhash64("theme", "code_postal"), F.col("seats")).cast("int")
    return (slots.join(sizes, ["tier", "code_postal"]).withColumn("seat", turn)
            .join(bounded_broadcast(seats.drop("seats")), ["tier", "code_postal", "seat"])
            .select("reference", "theme", "nom", "prenom", "tier"))
