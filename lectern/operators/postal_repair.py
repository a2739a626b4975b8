"""Postal codes that authors left out or mistyped, recovered where only one reading is possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.participation import WELL_FORMED_ZIP
from lectern.session import bounded_broadcast


def repair_postal_codes(latest: DataFrame, postal_communes: DataFrame) -> DataFrame:
    """Documents whose declared code is missing or malformed, with the code that stands for it.

    First the code is read again without white space, with zeros for the letter
    O and with a lost leading zero.  Failing that, it is the only known code
    that the same author declared elsewhere.  Without either, ``repaired`` and
    ``rule`` are null.
    """
    declared = F.col("author_zip_code")
    known = bounded_broadcast(postal_communes.select(F.col("code_postal").alias("known")).where("known IS NOT NULL").distinct())
    by_author = (latest.where("author_id IS NOT NULL").join(known, declared == F.col("known"), "left_semi")
                 .groupBy("author_id").agg(F.min("author_zip_code").alias("by_author"), F.max("author_zip_code").alias("other"))
                 .where("by_author = other").drop("other"))
    plain = F.translate(F.regexp_replace(declared, "(?U)\\s", ""), "Oo", "00")
    spelt = F.when(F.length(plain) == 4, F.concat(F.lit("0"), plain)).otherwise(plain)
    broken = latest.where(declared.isNull() | ~declared.rlike(WELL_FORMED_ZIP)).select("id", "author_id", "author_zip_code", spelt.alias("spelt"))
    return broken.join(known, F.col("spelt") == F.col("known"), "left").join(by_author, "author_id", "left").select(
        "id", "author_zip_code", F.coalesce("known", "by_author").alias("repaired"),
        F.when(F.col("known").isNotNull(), "spelling").when(F.col("by_author").isNotNull(), "author").alias("rule"))
