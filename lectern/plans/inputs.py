"""Stored tables and the derived inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import contributions as contrib_ops
from lectern.operators import geography
from lectern.sources import listing
from lectern.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def contributions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "contributions")


def representatives(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "representatives")


def postal_communes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "postal_communes")


def ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reading_ledger")


def bridge(spark: SparkSession, base: str) -> DataFrame:
    return geography.bridge(representatives(spark, base), read_table(spark, base, "district_communes"),
                            postal_communes(spark, base))


def eligible(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.eligible(contributions(spark, base))


def areas(spark: SparkSession, base: str) -> DataFrame:
    return geography.area_keys(spark, postal_communes(spark, base))


def meeting_links(spark: SparkSession, base: str) -> DataFrame:
    return listing.meeting_links(read_table(spark, base, "meeting_listing"))
