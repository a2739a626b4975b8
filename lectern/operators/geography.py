"""Geography: districts, postal codes, representatives and the bridge between them.

These tables describe the country, not the consultation, so their size is
fixed; they are joined to contributions through bounded broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import codes
from lectern.functions.identity import DEFAULT_EMAIL_DOMAIN, derive_email
from lectern.session import bounded_broadcast

# Department pack keys: metropolitan departments 01 to 95 (20 included, the
# Corsican 2A and 2B are not keys) and the overseas departments 971 to 974.
MAINLAND_DEPARTMENTS = range(1, 96)
OVERSEAS_DEPARTMENTS = ("971", "972", "973", "974")
# The departments table spells key 20 as Corsica's first code.
CORSICA_KEY, CORSICA_CODE = "20", "2A"


def normalize_districts(district_communes: DataFrame) -> DataFrame:
    """Pad department, commune and district codes of the district table."""
    dep = codes.keep_right(F.col("code_dpt"), 2)
    return district_communes.select(
        dep.alias("dep"),
        "nom_dpt",
        F.concat(dep, codes.keep_right(F.col("code_commune"), 3)).alias("commune"),
        "nom_commune",
        codes.keep_right(F.col("code_circ_legislative"), 2).alias("circo"),
        "code_canton",
        "nom_canton",
    )


def postal_table(postal_communes: DataFrame) -> DataFrame:
    """Postal codes with city boroughs folded into their city, and the point."""
    coords = F.col("geometry.coordinates")
    return postal_communes.select(
        codes.fold_city_commune(F.col("code_postal"), F.col("code_commune_insee")).alias("code_commune"),
        "code_postal",
        "nom_de_la_commune",
        "ligne_5",
        F.try_element_at(coords, F.lit(1)).cast("double").alias("lon"),
        F.try_element_at(coords, F.lit(2)).cast("double").alias("lat"),
    )


def representative_table(representatives: DataFrame) -> DataFrame:
    """Department, district, last name, first name and sex of every representative."""
    return representatives.select(
        F.col("code_dpt").alias("dep"), F.col("code_circ").alias("circo"), "nom", "prenom", "sexe")


def bridge(representatives: DataFrame, district_communes: DataFrame,
           postal_communes: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """Representative × district commune × postal code, repeats kept.

    The district commune is matched to the postal table after replacing its
    overseas letter prefix by digits.
    """
    reps = representative_table(representatives)
    districts = normalize_districts(district_communes).select("dep", "circo", "commune")
    postal = postal_table(postal_communes).select("code_commune", "code_postal")
    linked = (reps.join(districts, ["dep", "circo"])
              .join(postal, codes.remap_overseas(F.col("commune")) == F.col("code_commune")))
    return linked.select("dep", "circo", "nom", "prenom", "sexe", "code_commune", "code_postal",
                         derive_email(F.col("prenom"), F.col("nom"), domain).alias("email"))


def map_centroids(bridge_rows: DataFrame, postal_communes: DataFrame) -> DataFrame:
    """Mean point of every postal point sharing a code with a representative's district."""
    points = postal_table(postal_communes).select("code_postal", "lon", "lat")
    pairs = bridge_rows.select("dep", "circo", "nom", "prenom", "code_postal").join(points, "code_postal")
    return (pairs.groupBy("dep", "circo", "prenom", "nom",
                          codes.recipient_slug(F.col("nom"), F.col("prenom")).alias("url"))
            .agg(F.avg("lon").alias("longitude"), F.avg("lat").alias("latitude")))


def commune_names(postal_communes: DataFrame) -> DataFrame:
    """Sorted distinct commune names of every postal code, joined by ', '."""
    return (postal_communes
            .filter(F.col("code_postal").isNotNull() & F.col("nom_de_la_commune").isNotNull())
            .select("code_postal", "nom_de_la_commune").distinct()
            .groupBy("code_postal")
            .agg(F.array_join(F.array_sort(F.collect_list("nom_de_la_commune")), ", ").alias("communes")))


def department_keys(spark: SparkSession) -> DataFrame:
    keys = [f"{n:02d}" for n in MAINLAND_DEPARTMENTS] + list(OVERSEAS_DEPARTMENTS)
    return spark.createDataFrame([(k,) for k in keys], "area string")


def area_keys(spark: SparkSession, postal_communes: DataFrame) -> DataFrame:
    """Every area that gets a pack: department keys, then every distinct postal code."""
    departments = department_keys(spark).withColumn("kind", F.lit("department"))
    postal = (postal_communes.filter(F.col("code_postal").isNotNull())
              .select(F.col("code_postal").alias("area")).distinct()
              .join(departments.select("area"), "area", "left_anti")
              .withColumn("kind", F.lit("postal_code")))
    return departments.unionByName(postal)


def department_labels(spark: SparkSession, departments: DataFrame) -> DataFrame:
    """Display name of every department key; key 20 reads Corsica's 2A."""
    keys = department_keys(spark)
    lookup = F.when(F.col("area") == CORSICA_KEY, F.lit(CORSICA_CODE)).otherwise(F.col("area"))
    names = departments.select(F.col("code_insee"), F.col("nom"))
    labelled = keys.join(bounded_broadcast(names), lookup == F.col("code_insee"), "left")
    display = F.when(F.col("area") < F.lit("Z"),
                     F.concat(F.col("nom"), F.lit(" ("), F.col("area"), F.lit(")"))).otherwise(F.col("nom"))
    return labelled.select("area", "nom", display.alias("display"))


def parent_area_codes(areas: DataFrame) -> DataFrame:
    return areas.select("area", codes.parent_area(F.col("area")).alias("parent"))
