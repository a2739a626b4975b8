"""Loading jobs: normalized geography, representatives, authors, annotations,
meeting links, and the parsed contribution feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.functions.identity import DEFAULT_EMAIL_DOMAIN
from lectern.functions.json import CONTRIBUTION_COLUMNS
from lectern.operators import annotations as annotation_ops
from lectern.operators import contributions as contrib_ops
from lectern.operators import geography, participation
from lectern.plans import inputs, store
from lectern.operators.upsert import changed_documents, merge_feed
from lectern.session import scratch_path
from lectern.sources import csv_records, exports, feed


def load_district_communes(spark: SparkSession, base: str) -> DataFrame:
    return geography.normalize_districts(inputs.table(spark, base, "district_communes"))


def load_postal_communes(spark: SparkSession, base: str) -> DataFrame:
    return geography.postal_table(inputs.postal_communes(spark, base))


def load_representatives(spark: SparkSession, base: str) -> DataFrame:
    return geography.representative_table(inputs.representatives(spark, base))


def build_author_list(spark: SparkSession, base: str) -> DataFrame:
    return csv_records.author_list(inputs.table(spark, base, "export_records"))


def load_annotations(spark: SparkSession, base: str) -> DataFrame:
    return annotation_ops.annotation_table(inputs.table(spark, base, "annotations"))


def extract_meeting_links(spark: SparkSession, base: str) -> DataFrame:
    return inputs.meeting_links(spark, base)


def build_representative_bridge(spark: SparkSession, base: str,
                                domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    return geography.bridge(inputs.representatives(spark, base), inputs.table(spark, base, "district_communes"),
                            inputs.postal_communes(spark, base), domain)


def export_map_centroids(spark: SparkSession, base: str) -> DataFrame:
    return geography.map_centroids(inputs.bridge(spark, base), inputs.postal_communes(spark, base))


def load_contribution_feed(spark: SparkSession, base: str) -> DataFrame:
    return feed.parsed_documents(inputs.table(spark, base, "contribution_feed"))


def feed_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return feed.validation_report(inputs.table(spark, base, "contribution_feed"))


def upsert_contribution_feed(spark: SparkSession, base: str) -> DataFrame:
    return merge_feed(inputs.contributions(spark, base), inputs.table(spark, base, "contribution_feed"))


def latest_contribution_versions(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.latest_versions(inputs.contributions(spark, base))


# Schemas of the CSV files the jobs write.
AUTHOR_CSV_SCHEMA = "author_id string, author_type string, author_zip_code string"
MAP_CSV_SCHEMA = ("dep string, circo string, prenom string, nom string, url string, "
                  "longitude double, latitude double")
LINK_CSV_SCHEMA = "page_id long, code_postal string, ville string, date string, qui string, url string, doc string"


def load_json_exports(spark: SparkSession, path: str | list[str], out: str) -> DataFrame:
    """Read JSON export files of any layout and write their documents as a table.

    Unusable content goes to ``quarantine`` with its file, line and reason.
    """
    # Both tables below read the values, so the files are cut into them once.
    values = exports.read_json_values(spark, path, lambda pieces: store.write_table(pieces, f"{out}/pieces"))
    store.write_table(feed.quarantine(values), f"{out}/quarantine")
    return store.write_table(feed.feed_documents(values).select("file_name", *CONTRIBUTION_COLUMNS), f"{out}/documents")


def load_csv_exports(spark: SparkSession, path: str | list[str], out: str) -> DataFrame:
    """Read CSV export files, each with its own column order, and write their documents as a table."""
    # Compressed files are read by one task each, so their records are stored before they are taken apart.
    records = store.write_table(exports.read_csv_records(spark, path), f"{out}/records")
    return store.write_table(csv_records.contribution_documents(records), f"{out}/documents")


def refresh_contribution_store(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the delivered feed into the stored contributions and report what changed per document.

    The merged table is written as the next version at ``out``/contributions;
    until it is complete, readers find the version before it.  The first time,
    the contributions of ``base`` are the stored ones.  Unusable feed lines go to
    ``out``/quarantine.  Without ``out``, a new folder under the shared one is used.
    """
    out = out or scratch_path(spark, "refresh")
    lines = inputs.table(spark, base, "contribution_feed")
    stored = store.read_stored(spark, f"{out}/contributions")
    stored = inputs.contributions(spark, base) if stored is None else stored
    merged = store.write_table(merge_feed(stored, lines), f"{out}/contributions")
    store.write_table(feed.quarantine(lines), f"{out}/quarantine")
    return changed_documents(stored, merged, feed.feed_documents(lines).select("id"))


def _keep_ledger(spark: SparkSession, base: str, path: str) -> DataFrame:
    """The ledger at ``path`` with all its rows, and with the runs of ``base`` that it lacks."""
    recorded = store.read_ledger(spark, path)
    new = inputs.ledger(spark, base).join(recorded.select("run_id").distinct(), "run_id", "left_anti")
    new.select("reference", "nom", "prenom", "run_id").write.mode("append").partitionBy("run_id").parquet(path)
    return store.read_ledger(spark, path)


def prepare_reading_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load every source, write the tables that selection, statistics and packs need, and count their rows.

    Each table is written as a new version under ``out``; the ledger there keeps
    all recorded runs.  The job can be repeated at any time.  Without ``out``, a
    new folder under the shared one is used.
    """
    out = out or scratch_path(spark, "tables")

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = store.write_table(df, f"{out}/{name}")
        return written[name]

    written: dict[str, DataFrame] = {}
    write("district_communes", load_district_communes(spark, base))
    write("postal_communes", load_postal_communes(spark, base))
    write("authors", build_author_list(spark, base))
    write("representatives", load_representatives(spark, base))
    bridge = write("bridge", build_representative_bridge(spark, base))
    lines = inputs.table(spark, base, "contribution_feed")
    merged = write("contributions", merge_feed(inputs.contributions(spark, base), lines))
    store.write_table(feed.quarantine(lines), f"{out}/quarantine")
    write("ranks", participation.district_ranks(merged, bridge))
    write("annotations", load_annotations(spark, base))
    write("meeting_links", extract_meeting_links(spark, base))
    write("map_points", geography.map_centroids(bridge, inputs.postal_communes(spark, base)))
    written["reading_ledger"] = _keep_ledger(spark, base, f"{out}/reading_ledger")
    counts = [(name, table.count()) for name, table in written.items()]
    return spark.createDataFrame(counts, "table string, rows long")


def export_csv(spark: SparkSession, tables: str, out: str) -> None:
    """Write the author list, map points and meeting links of prepared tables as CSV files for other tools."""
    for name in ("authors", "map_points", "meeting_links"):
        store.write_csv(store.read_stored(spark, f"{tables}/{name}"), f"{out}/{name}")
