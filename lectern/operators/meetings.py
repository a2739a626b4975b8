"""Local meeting reports linked to representatives and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import codes
from lectern.session import bounded_broadcast


def _meeting_key():
    # A meeting is identified by date, postal code and town; a NULL part
    # yields NULL, which distinct counts skip.
    return F.concat(F.col("date"), F.col("code_postal"), F.col("ville"))


def representative_meeting_docs(bridge_rows: DataFrame, links: DataFrame) -> DataFrame:
    """Meeting report links whose postal code lies in a representative's district."""
    codes_per_name = bridge_rows.select("nom", "prenom", "code_postal").distinct()
    return (links.join(bounded_broadcast(codes_per_name), "code_postal")
            .select("nom", "prenom", "code_postal", "ville", "date", "qui", "url", "doc"))


def meeting_counts(meeting_docs: DataFrame, representatives: DataFrame) -> DataFrame:
    counts = (meeting_docs.groupBy("nom", "prenom")
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.count_distinct(_meeting_key()).alias("meetings")))
    names = representatives.select("nom", "prenom").distinct()
    return (names.join(counts, ["nom", "prenom"], "left")
            .select("nom", "prenom",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    F.coalesce("meetings", F.lit(0)).cast("bigint").alias("meetings")))


def meeting_docs_by_department(links: DataFrame) -> DataFrame:
    return (links.groupBy(codes.parent_area(F.col("code_postal")).alias("dep"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_distinct(_meeting_key()).alias("meetings"),
                 F.count_distinct("page_id").alias("pages")))
