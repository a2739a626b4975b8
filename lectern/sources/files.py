"""Readers of the original export files, producing the stored table layouts.

Every field is read as text with an explicit schema: codes carry leading
zeros and letters, so nothing is inferred.  Gzipped and multi-line files do
not split, so callers store the result as Parquet before heavy work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DISTRICT_COLUMNS = ("code_dpt", "nom_dpt", "code_commune", "nom_commune", "code_circ_legislative",
                    "code_canton", "nom_canton")
REGISTER_COLUMNS = ("code_dpt", "lib_dpt", "code_circ", "lib_circ", "nom", "prenom", "sexe",
                    "date_naissance", "code_csp", "lib_csp")
ANNOTATION_COLUMNS = ("theme", "ref", "question", "tag", "annotateur", "poids")


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_text_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Header CSV read by position into text columns; quoted fields may span lines."""
    return (spark.read.schema(text_schema(columns)).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def read_district_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_text_csv(spark, path, DISTRICT_COLUMNS)


def read_annotation_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = read_text_csv(spark, path, ANNOTATION_COLUMNS)
    return raw.select("theme", "ref", "question", "tag",
                      F.expr("try_cast(annotateur AS INT)").alias("annotateur"),
                      F.expr("try_cast(poids AS DOUBLE)").alias("poids"))


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The Latin-1, tab-separated representative register.

    It opens with one preamble line and a header, which are dropped: the first
    two lines of the file, whatever they hold.
    """
    raw = (spark.read.schema(text_schema(REGISTER_COLUMNS)).option("sep", "\t").option("multiLine", True)
           .option("encoding", "ISO-8859-1").option("header", False).csv(path))
    # A file read as a whole lies in one partition, in order.
    place = F.struct(F.monotonically_increasing_id().alias("n"), F.col("_metadata.file_path").alias("file"))
    placed = raw.select("*", place.alias("place"))
    rank = F.row_number().over(Window.partitionBy("place.file").orderBy("place.n"))
    return placed.withColumn("rank", rank).where("rank > 2").select(*REGISTER_COLUMNS)


def read_geojson_points(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: its properties and its geometry."""
    feature = ("struct<properties:struct<code_commune_insee:string,nom_de_la_commune:string,"
               "code_postal:string,libelle_d_acheminement:string,ligne_5:string>,"
               "geometry:struct<type:string,coordinates:array<double>>>")
    collection = spark.read.schema(f"type string, features array<{feature}>").option("multiLine", True).json(path)
    features = collection.select(F.explode("features").alias("f"))
    return features.select("f.properties.*", F.col("f.geometry").alias("geometry"))

