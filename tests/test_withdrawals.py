"""Withdrawn contributions leave the ledger and the packs, and their readers get others."""

import os
import tempfile
from collections import Counter

from lectern.plans import inputs, loading, packs, reports, store
from lectern.tables import table_path

from tests.conftest import spark_rows


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_withdrawn_contributions_are_replaced(spark, sf01):
    base, pack_dir, out = fresh_dir(), f"{fresh_dir()}/packs", fresh_dir()
    for name in ("contributions", "representatives", "district_communes", "postal_communes", "departments", "meeting_listing"):
        os.symlink(table_path(sf01, name), table_path(base, name))
    eligible = {r.reference: r for r in inputs.eligible(spark, sf01).collect()}
    latest = loading.latest_contribution_versions(spark, sf01).collect()
    trashed = {r.reference for r in latest} - {r.reference for r in latest if not r.trashed}
    fine = sorted(set(eligible) - trashed)
    gone, held = fine[::5], [r for i, r in enumerate(fine) if i % 5]
    local = reports.representative_stats(spark, sf01).orderBy("authors", ascending=False).first()
    person = (local.nom, local.prenom)
    # A made-up ledger; nobody lives in area XX, the second person is in no register, and a fifth theme is never replaced.
    fifth = next(r.reference for r in latest if r.reference[0] == "5")
    rows = [*[(r, *person) for r in gone[:6] + held[:9]], *[(r, "GONE", "Someone") for r in gone[3:8]], *[(r, "01", "") for r in gone[:3] + held[:30]],
            (gone[0], "XX", ""), (held[0], "02", ""), (fifth, "02", ""), (min(trashed & set(eligible)), "03", ""), (gone[0], "XX", "")]
    spark.createDataFrame([(*r, "run-1") for r in rows], "reference string, nom string, prenom string, run_id string").write.parquet(
        table_path(base, "reading_ledger"))
    before = inputs.ledger(spark, base)
    store.write_packs(packs.packs_of(spark, base, inputs.contributions(spark, base), before), pack_dir)
    texts = {r.recipient: r.pack for r in store.read_packs(spark, pack_dir).collect()}
    times = {r.key: os.stat(r.path.removeprefix("file:")).st_mtime_ns for r in store.pack_files(spark, pack_dir).collect() if r.key == "02"}

    decisions = spark.createDataFrame([(r,) for r in [*gone, fifth, None]], "reference string")
    report = packs.replace_withdrawn_contributions(spark, base, decisions, "run-2", out, pack_dir).collect()
    withdrawn = {*gone, *trashed}
    assert Counter((r.reference, r.nom, r.prenom) for r in report) == Counter({r for r in rows if r[0] in withdrawn and r[0][0] in "1234"})
    linked = {r.code_postal for r in inputs.bridge(spark, base).collect() if (r.nom, r.prenom) == person}
    held_by = {(n, p): {r[0] for r in rows if r[1:] == (n, p)} for _, n, p in rows}
    for nom, theme in {(r.nom, r.theme) for r in report if not r.prenom}:
        # Areas have no pool but their own: what it lacks stays without a replacement.
        pool = {e.reference for e in eligible.values() if (e.author_zip_code or "").startswith(nom) and e.theme == theme} - withdrawn - held_by[nom, ""]
        drawn = [r.replacement for r in report if (r.nom, r.theme) == (nom, theme)]
        assert len(drawn) - drawn.count(None) == min(len(pool), len(drawn))
    for r in report:
        if r.replacement is None:
            assert not r.prenom and r.tier is None
            continue
        assert r.replacement in eligible and r.replacement not in withdrawn | held_by[r.nom, r.prenom] and r.replacement[0] == r.theme == r.reference[0]
        code = eligible[r.replacement].author_zip_code
        if not r.prenom:
            assert r.tier == "area" and code.startswith(r.nom)
        elif (r.nom, r.prenom) == person:
            assert (r.tier == "local") == (code in linked)
        else:
            assert r.tier == ("abroad" if code is not None and not "01" <= code <= "97" else "national")
    given = [(r.replacement, r.nom, r.prenom) for r in report if r.replacement]
    assert len(set(given)) == len(given)

    stay = [(*r, "run-1") for r in rows if r not in {(x.reference, x.nom, x.prenom) for x in report}]
    assert spark_rows(store.read_stored(spark, f"{out}/ledger")) == sorted([*stay, *[(*g, "run-2") for g in given]], key=repr)
    after = {r.recipient: r.pack for r in store.read_packs(spark, pack_dir).collect()}
    assert set(after) == set(texts) and {k for k in after if after[k] != texts[k]} == set(texts) - {"02"}
    assert times == {r.key: os.stat(r.path.removeprefix("file:")).st_mtime_ns for r in store.pack_files(spark, pack_dir).collect() if r.key == "02"}
    assert packs.replace_withdrawn_contributions(spark, base, decisions, "run-3", out, pack_dir).count() == 0
