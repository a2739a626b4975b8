"""Refreshing stored contributions and packs, sharing out all contributions, and the pack manifest."""

import os
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lectern.operators import participation
from lectern.plans import inputs, loading, packs, reports, selection, store
from lectern.tables import table_path

from tests.conftest import spark_rows


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refresh_reports_changes_and_settles(spark, odd):
    out = fresh_dir()
    report = {r.id: r for r in loading.refresh_contribution_store(spark, odd, out).collect()}
    stored, merged = defaultdict(list), {}
    for r in inputs.contributions(spark, odd).collect():
        stored[r.id].append(r)
    for r in loading.upsert_contribution_feed(spark, odd).collect():
        merged[r.id] = r
    delivered = {r.id for r in loading.load_contribution_feed(spark, odd).collect()}
    assert set(report) == delivered
    for key, row in report.items():
        change = "added" if key not in stored else "unchanged" if merged[key] in stored[key] else "updated"
        latest = max((r.updated_at for r in stored[key] if r.updated_at is not None), default=None)
        assert tuple(row) == (key, merged[key].reference, change, latest, merged[key].updated_at)
    assert {r.change for r in report.values()} >= {"added", "updated"}
    before = spark_rows(store.read_stored(spark, f"{out}/contributions"))
    assert before == spark_rows(loading.upsert_contribution_feed(spark, odd))
    again = loading.refresh_contribution_store(spark, odd, out)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert spark_rows(store.read_stored(spark, f"{out}/contributions")) == before


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark):
    path = f"{fresh_dir()}/table"
    assert store.read_stored(spark, path) is None
    store.write_table(spark.range(3), path)
    # A version without its mark of success is what a stop during the write leaves behind.
    os.makedirs(f"{path}/v000002")
    assert store.read_stored(spark, path).count() == 3
    store.write_table(store.read_stored(spark, path).where("id > 0"), path)
    assert store.read_stored(spark, path).count() == 2


def test_refresh_replaces_only_packs_with_changed_documents(spark, sf01):
    base, pack_dir, out = fresh_dir(), f"{fresh_dir()}/packs", fresh_dir()
    for name in ("contributions", "contribution_feed", "representatives", "district_communes", "postal_communes", "departments", "meeting_listing"):
        os.symlink(table_path(sf01, name), table_path(base, name))
    changed = [r.reference for r in loading.refresh_contribution_store(spark, sf01, fresh_dir()).where("change = 'updated'").limit(3).collect()]
    touched = inputs.contributions(spark, sf01).join(inputs.table(spark, sf01, "contribution_feed").select(
        F.get_json_object("body", "$.id").alias("id")).where("id IS NOT NULL"), "id", "left_anti")
    same = [r.reference for r in touched.select("reference").distinct().orderBy("reference").limit(4).collect()]
    # A made-up ledger: two recipients hold a changed reference, two do not.
    rows = [(changed[0], "01", ""), (same[0], "01", ""), (changed[0], "GONE", "Someone"), ("9-none", "GONE", "Someone"),
            (same[1], "02", ""), (same[2], "03", ""), (same[2], "03", "")]
    spark.createDataFrame([(*r, "run-1") for r in rows], "reference string, nom string, prenom string, run_id string").write.parquet(
        table_path(base, "reading_ledger"))
    held = inputs.ledger(spark, base)
    store.write_packs(packs.packs_of(spark, base, inputs.contributions(spark, base), held), pack_dir)
    times = {r.key: (r.path, os.stat(r.path.removeprefix("file:")).st_mtime_ns) for r in store.pack_files(spark, pack_dir).collect()}
    assert set(times) == {"01", "02", "03", "GONE,Someone"}
    report = packs.refresh_reading_packs(spark, base, pack_dir, out)
    assert sorted(map(tuple, report.collect())) == [("01", "", 1, 2), ("GONE", "Someone", 1, 1)]
    after = {r.key: (r.path, os.stat(r.path.removeprefix("file:")).st_mtime_ns) for r in store.pack_files(spark, pack_dir).collect()}
    assert {key for key in after if after[key] != times[key]} == {"01", "GONE,Someone"} and set(after) == set(times)
    assert packs.refresh_reading_packs(spark, base, pack_dir, out).count() == 0

    listed = packs.pack_delivery_manifest(spark, base, pack_dir, f"{fresh_dir()}/manifest").collect()
    assert {(r.key, r.kind, r.email) for r in listed} == {
        ("01", "department", None), ("02", "department", None), ("03", "department", None), ("GONE,Someone", "representative", None)}
    texts = {r.recipient: r.pack for r in store.read_packs(spark, pack_dir).collect()}
    for row in listed:
        assert [r.value for r in spark.read.text(row.path, wholetext=True).collect()] == [texts[row.key] + "\n"]


def test_every_contribution_goes_to_one_representative(spark, sf01, odd):
    for base in (sf01, odd):
        shared = selection.full_reading_assignment(spark, base).collect()
        eligible = {r.reference: r for r in inputs.eligible(spark, base).collect()}
        assert Counter(r.reference for r in shared) == Counter(list(eligible))
        bridge, reps = inputs.bridge(spark, base), inputs.representatives(spark, base)
        linked = defaultdict(set)
        for r in bridge.select("nom", "prenom", "code_postal").collect():
            linked[r.code_postal].add((r.nom, r.prenom))
        everyone = {(r.nom, r.prenom) for r in reps.collect()}
        alone = {(r.nom, r.prenom) for r in participation.without_local_authors(inputs.contributions(spark, base), bridge, reps).collect()}
        loads = defaultdict(Counter)
        for r in shared:
            code = eligible[r.reference].author_zip_code
            tier = "local" if code in linked else "abroad" if code is not None and (code < "01" or code > "97") else "national"
            assert (r.tier, r.theme) == (tier, r.reference[0])
            loads[tier, code if tier == "local" else None, r.theme][r.nom, r.prenom] += 1
        for (tier, code, _), load in loads.items():
            takers = linked[code] if tier == "local" else (alone or everyone) if tier == "abroad" else everyone
            assert set(load) <= takers
            assert max(load.values()) - (min(load.values()) if len(load) == len(takers) else 0) <= 1


def test_assignment_does_not_depend_on_row_order(spark, odd):
    from lectern.operators import assignment

    eligible, bridge, reps = inputs.eligible(spark, odd), inputs.bridge(spark, odd), inputs.representatives(spark, odd)
    nobody = reps.select("nom", "prenom").limit(0)
    one = assignment.share_out(eligible, bridge, reps, nobody)
    other = assignment.share_out(eligible.orderBy(F.rand(3)).repartition(5), bridge.repartition(3), reps.orderBy(F.desc("nom")), nobody)
    assert spark_rows(one) == spark_rows(other)


def test_tags_agree_only_if_all_annotators_gave_the_same(spark):
    from lectern.operators.annotations import agreement

    # Made-up tags: equal ones, different ones, and one annotator with one tag more.
    rows = [("r1", 1, "a"), ("r1", 2, "a"), ("r2", 1, "a"), ("r2", 2, "b"), ("r3", 1, "a"), ("r3", 1, "b"), ("r3", 2, "a"), ("r3", 2, "a"),
            ("r4", 1, "a"), ("r4", None, "a"), ("r4", 2, None)]
    df = spark.createDataFrame([("q", *r) for r in rows], "question string, ref string, annotateur int, tag string")
    got = {r.ref: (r.annotators, r.tags, r.agree, r.top_share) for r in agreement(df).collect()}
    assert got == {"r1": (2, 1, True, 1.0), "r2": (2, 2, False, 0.5), "r3": (2, 2, False, 1.0)}


def test_yes_no_counts_ignore_repeated_links_and_spacing(spark):
    # Made-up answers in two districts that share a postal code.
    answers = [("a", "01000", "1-1", "Oui "), ("b", "01000", "1-2", "\u00a0NON\n"), ("c", "02000", "1-3", "oui"), ("d", None, "1-4", "oui"), ("e", "01000", "1-5", "oui, mais")]
    latest = spark.createDataFrame([(i, z, ref, [("q", v), ("q", v), (None, v)]) for i, z, ref, v in answers],
                                   "id string, author_zip_code string, reference string, responses array<struct<question_title:string,formatted_value:string>>")
    links = spark.createDataFrame([("01", "01", "01000"), ("01", "01", "01000"), ("01", "02", "01000"), ("01", "02", "02000")], "dep string, circo string, code_postal string")
    got = sorted(map(tuple, participation.yes_no_results(latest, links).collect()))
    assert got == [("01", "01", "1", "q", 1, 1, 3, 1), ("01", "02", "1", "q", 2, 1, 3, 1)]


def test_tiers_and_incomplete_recipients_over_several_runs(spark):
    from lectern.operators.ledger import tier_summary

    # A made-up ledger: picks are repeated in later runs, and a quota of 2 is filled in the second run.
    rows = [("r1", "1-1", "A", "a"), ("r1", "1-2", "B", "b"), ("r2", "1-1", "A", "a"), ("r2", "1-3", "A", "a"), ("r2", "1-4", "B", "b"),
            ("r2", "1-5", "01", ""), ("r3", "1-2", "01", ""), ("r3", "1-6", "GONE", "x"), ("r3", "9-9", "A", "a"), ("r3", "2-1", "B", "b")]
    ledger = spark.createDataFrame(rows, "run_id string, reference string, nom string, prenom string")
    zips = {"1-1": "01000", "1-2": "98000", "1-3": None, "1-4": "01000", "1-5": "01500", "1-6": "01000", "2-1": "98000"}
    documents = spark.createDataFrame(list(zips.items()), "reference string, author_zip_code string")
    recipients = spark.createDataFrame([("A", "a"), ("B", "b"), ("01", "")], "nom string, prenom string")
    bridge = spark.createDataFrame([("A", "a", "01000"), ("A", "a", "01000")], "nom string, prenom string, code_postal string")
    alone = spark.createDataFrame([("B", "b")], "nom string, prenom string")
    got = {(r.run_id, r.theme): tuple(r)[2:] for r in tier_summary(ledger, documents, recipients, bridge, alone, quota=2).collect()}
    assert len(got) == 12
    # local, abroad, national, area, parent, incomplete
    assert got["r1", "1"] == (1, 1, 0, 0, 0, 3)
    assert got["r2", "1"] == (0, 0, 2, 1, 0, 1)
    assert got["r3", "1"] == (0, 0, 1, 0, 1, 0)
    assert got["r3", "2"] == (0, 1, 0, 0, 0, 3)
    assert got["r1", "4"] == (0, 0, 0, 0, 0, 3)
