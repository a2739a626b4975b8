"""What a chain of corpus stages keeps: documents and tokens by source and language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.pieces import token_counter


def stage_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents and tokens of every (source, lang); a null text has no tokens."""
    return docs.select("source", "lang", token_counter(tokenizer_file)(F.col("text")).alias("tokens")).groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))


def packed_counts(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The same for packed pieces, whose source and language are those of ``docs`` by id.

    Terminators count as tokens.  An id that several sources use counts for the
    smallest of them; a null id is an id like any other.
    """
    owner = docs.groupBy(F.col("doc_id").alias("owner")).agg(F.min(F.struct("source", "lang")).alias("from"))
    held = packed.groupBy("doc_id").agg(F.count_if(F.col("piece") == 0).alias("documents"), F.sum("length").alias("tokens"))
    return held.join(owner, F.col("doc_id").eqNullSafe(F.col("owner"))).groupBy(
        F.col("from.source").alias("source"), F.col("from.lang").alias("lang")).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def follow(names: list[str], counts: list[DataFrame]) -> DataFrame:
    """One row per stage, source and language that any stage holds, zeros included.

    ``counts`` are the stages' tables from :func:`stage_counts` in order, the
    untouched documents first.  ``rejected`` documents are those fewer than after
    the stage before, ``repeated`` those more; ``kept_share`` is the part of the
    first stage's tokens that is left (null where there were none).  Null
    sources and languages are groups of their own.
    """
    rows = reduce(DataFrame.unionByName, [c.withColumn("number", F.lit(i)) for i, c in enumerate(counts)])

    def held(column: str, number: int):
        return F.coalesce(F.sum(F.when(F.col("number") == number, F.col(column))), F.lit(0)).cast("long")

    wide = rows.groupBy("source", "lang").agg(F.array(*(
        F.struct(F.lit(name).alias("stage"), held("documents", i).alias("documents"), held("tokens", i).alias("tokens"),
                 held("documents", max(i - 1, 0)).alias("before"), held("tokens", 0).alias("first"))
        for i, name in enumerate(names))).alias("stages"))
    change = F.col("s.documents") - F.col("s.before")
    return wide.select("source", "lang", F.posexplode("stages").alias("number", "s")).select(
        "number", "s.stage", "source", "lang", "s.documents", "s.tokens", F.greatest(-change, F.lit(0)).alias("rejected"),
        F.greatest(change, F.lit(0)).alias("repeated"), F.try_divide("s.tokens", "s.first").alias("kept_share"))
