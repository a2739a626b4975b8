"""Round trips through the writers: CSV exports, ledger runs and packs."""

import tempfile

from pyspark.sql import functions as F

from lectern.plans import loading, packs, store
from lectern.plans.loading import AUTHOR_CSV_SCHEMA, MAP_CSV_SCHEMA
from lectern.tables import read_table


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_author_csv_round_trip(spark, odd):
    authors = loading.build_author_list(spark, odd)
    path = f"{fresh_dir()}/authors"
    store.write_csv(authors, path)
    back = store.read_csv(spark, path, AUTHOR_CSV_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, authors.collect()), key=repr)


def test_map_csv_keeps_codes_as_text(spark, sf01):
    points = loading.export_map_centroids(spark, sf01)
    path = f"{fresh_dir()}/map"
    store.write_csv(points, path)
    back = store.read_csv(spark, path, MAP_CSV_SCHEMA)
    assert back.count() == points.count()
    assert back.filter(F.col("dep").startswith("0")).count() == points.filter(F.col("dep").startswith("0")).count()


def test_ledger_retry_replaces_only_its_own_rows(spark):
    # Made-up ledger rows for the test.
    path = f"{fresh_dir()}/ledger"
    first = spark.createDataFrame([("1-1", "A", "a"), ("1-2", "A", "a")], "reference string, nom string, prenom string")
    store.append_ledger(first, path, "run-1")
    partial = spark.createDataFrame([("2-9", "B", "")], "reference string, nom string, prenom string")
    store.append_ledger(partial, path, "run-2")
    retried = spark.createDataFrame([("2-1", "B", ""), ("2-2", "B", "")], "reference string, nom string, prenom string")
    store.append_ledger(retried, path, "run-2")
    rows = sorted(tuple(r) for r in store.read_ledger(spark, path).collect())
    assert rows == [("1-1", "A", "a", "run-1"), ("1-2", "A", "a", "run-1"),
                    ("2-1", "B", "", "run-2"), ("2-2", "B", "", "run-2")]
    assert store.read_ledger(spark, path, exclude_run="run-2").count() == 2


def test_packs_written_once_and_pending_empties(spark, sf01):
    path = f"{fresh_dir()}/packs"
    assert packs.pending_recipients(spark, sf01, path).count() == packs.pending_recipients(spark, sf01).count()
    # Write a few packs first, as if a run had stopped midway.
    area = packs.area_reading_packs(spark, sf01)
    some = area.orderBy("recipient").limit(5)
    store.write_packs(some, path)
    pending = packs.pending_recipients(spark, sf01, path)
    assert pending.count() == packs.pending_recipients(spark, sf01).count() - 5
    stored = store.read_packs(spark, path)
    assert stored.select("recipient").distinct().count() == 5
    assert all(r.recipient == r.recipient.strip() for r in stored.select("recipient").collect())
    assert stored.count() == 5
    original = {r.recipient: r.pack for r in some.collect()}
    assert {r.recipient: r.pack for r in stored.collect()} == original


def test_recorded_selection_retry_and_rerun(spark, sf01):
    from lectern.plans import selection

    ledger_path = f"{fresh_dir()}/ledger"
    first = sorted(tuple(r) for r in selection.record_selection(spark, sf01, ledger_path, "run-a").collect())
    retried = sorted(tuple(r) for r in selection.record_selection(spark, sf01, ledger_path, "run-a").collect())
    assert first == retried
    recorded = store.read_ledger(spark, ledger_path)
    assert recorded.count() == len(first)
    assert recorded.select("nom", "prenom", "reference").distinct().count() == len(first)
    again = selection.record_selection(spark, sf01, ledger_path, "run-b").collect()
    held = {(r.nom, r.prenom, r.reference) for r in recorded.collect()}
    assert not any((r.nom, r.prenom, r.reference) in held for r in again)
    # Nothing changed since the first run, so the pools that ran short then are still short.
    assert again == []
    pack_dir = f"{fresh_dir()}/packs"
    packs.write_reading_packs(spark, sf01, pack_dir, ledger_path)
    assert packs.pending_recipients(spark, sf01, pack_dir).count() == 0


def test_prepared_tables_can_be_written_again(spark, odd):
    out = f"{fresh_dir()}/derived"
    first = {r.table: r.rows for r in loading.prepare_reading_tables(spark, odd, out).collect()}
    jobs = {"district_communes": loading.load_district_communes, "postal_communes": loading.load_postal_communes,
            "authors": loading.build_author_list, "representatives": loading.load_representatives, "bridge": loading.build_representative_bridge,
            "contributions": loading.upsert_contribution_feed, "annotations": loading.load_annotations,
            "meeting_links": loading.extract_meeting_links, "map_points": loading.export_map_centroids}
    assert set(first) == {*jobs, "ranks", "reading_ledger"}
    assert {name: job(spark, odd).count() for name, job in jobs.items()} == {name: first[name] for name in jobs}
    assert first["reading_ledger"] == read_table(spark, odd, "reading_ledger").count()
    assert loading.prepare_reading_tables(spark, odd, out).count() == 11
    # A run recorded in the written ledger stays when the tables are written again. Its row is made up.
    store.append_ledger(spark.createDataFrame([("1-1", "A", "a")], "reference string, nom string, prenom string"), f"{out}/reading_ledger", "run-later")
    again = {r.table: r.rows for r in loading.prepare_reading_tables(spark, odd, out).collect()}
    assert again == {**first, "reading_ledger": first["reading_ledger"] + 1}
    loading.export_csv(spark, out, f"{out}/csv")
    links = store.read_csv(spark, f"{out}/csv/meeting_links", loading.LINK_CSV_SCHEMA)
    assert links.count() == first["meeting_links"]


def test_write_reading_packs_draws_and_writes_every_pack(spark, sf01):
    pack_dir = f"{fresh_dir()}/packs"
    packs.write_reading_packs(spark, sf01, pack_dir)
    assert packs.pending_recipients(spark, sf01, pack_dir).count() == 0
    stored = store.read_packs(spark, pack_dir)
    assert stored.count() == packs.pending_recipients(spark, sf01).count()
