"""Merging parsed feed documents into the stored contributions.

Every id keeps exactly one row.  The winner has the greatest ``updated_at``
(text, NULL lowest); at equal ``updated_at`` a feed document beats a stored
row; feed documents then compare by arrival time and position in the feed,
stored rows by the length of their answer list.  The order is total and
depends only on the rows, so merging again with the same feed changes
nothing, and the merge of several feed batches does not depend on the order
in which the batches arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.json import CONTRIBUTION_COLUMNS
from lectern.operators.contributions import TIE_BREAK
from lectern.session import bounded_broadcast
from lectern.sources import feed as feed_source

CONTRIBUTION_SCHEMA = (
    "id string, reference string, title string, created_at string, published_at string, "
    "updated_at string, trashed boolean, trashed_status string, author_id string, author_type string, "
    "author_zip_code string, responses array<struct<question_id:string,question_title:string,"
    "formatted_value:string>>")


def feed_as_contributions(docs: DataFrame) -> DataFrame:
    """Feed documents in the stored column layout, with their feed position."""
    return docs.select(*CONTRIBUTION_COLUMNS, "received_at", "file_name", "line_no", "position")


def _priority(is_feed: bool) -> Column:
    """Version order of one candidate; the greatest wins.

    Stored rows tie-break like ``latest_versions``: answer count, then the
    shared tie-break fields.
    """
    feed_fields = [(F.col("received_at"), "r"), (F.col("file_name"), "fn"),
                   (F.col("line_no"), "ln"), (F.col("position"), "p")]
    stored_fields = [(F.size("responses"), "n")] + [(F.col(c), f"t_{c}") for c in TIE_BREAK]
    null_feed = [(F.lit(None).cast(t), n) for t, n in
                 (("timestamp", "r"), ("string", "fn"), ("bigint", "ln"), ("int", "p"))]
    null_stored = [(F.lit(None).cast("int"), "n")] + [(F.lit(None).cast("string"), f"t_{c}") for c in TIE_BREAK]
    fields = (feed_fields + null_stored) if is_feed else (null_feed + stored_fields)
    return F.struct(F.col("updated_at").alias("u"), F.lit(1 if is_feed else 0).alias("f"),
                    *[col.alias(name) for col, name in fields])


def winning_versions(stored: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """The winning version of every id, with where in the feed it came from (``from_feed``: if at all)."""
    payload = F.struct(*[F.col(c) for c in CONTRIBUTION_COLUMNS])
    tie = F.xxhash64(*[F.col(c) for c in CONTRIBUTION_COLUMNS])
    stored_side = stored.select("id", F.struct(_priority(False).alias("k"), tie.alias("h"),
                                               payload.alias("row")).alias("v"))
    feed_side = feed_as_contributions(feed_docs).select(
        "id", F.struct(_priority(True).alias("k"), tie.alias("h"), payload.alias("row")).alias("v"))
    return (stored_side.unionByName(feed_side)
            .groupBy("id").agg(F.max("v").alias("v"))
            .select("v.row.*", (F.col("v.k.f") == 1).alias("from_feed"), F.col("v.k.r").alias("received_at"),
                    F.col("v.k.fn").alias("file_name"), F.col("v.k.ln").alias("line_no"), F.col("v.k.p").alias("position")))


def merge_documents(stored: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """One row per id over stored rows and feed documents: the winning version."""
    return winning_versions(stored, feed_docs).select(*CONTRIBUTION_COLUMNS)


def merge_feed(stored: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return merge_documents(stored, feed_source.feed_documents(feed_lines))


def changed_documents(stored: DataFrame, merged: DataFrame, delivered: DataFrame) -> DataFrame:
    """What a merge did to each delivered id: added, updated or unchanged.

    A document is updated when its merged row differs from every row stored
    before; a delivery older than those changes nothing.
    """
    ids = bounded_broadcast(delivered.select("id").distinct())
    row = F.struct(*[F.col(c) for c in CONTRIBUTION_COLUMNS])
    before = stored.join(ids, "id", "left_semi").select("id", row.alias("old"))
    after = merged.join(ids, "id", "left_semi").select("id", row.alias("new"))
    compared = after.join(before, "id", "left").groupBy("id").agg(
        F.first("new.reference").alias("reference"), F.first("new.updated_at").alias("updated_at"),
        F.max("old.updated_at").alias("stored_updated_at"), F.count("old").alias("rows"),
        F.bool_or(F.col("old").eqNullSafe(F.col("new"))).alias("same"))
    change = F.when(F.col("rows") == 0, "added").when(F.col("same"), "unchanged").otherwise("updated")
    return compared.select("id", "reference", change.alias("change"), "stored_updated_at", "updated_at")
