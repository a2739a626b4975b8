"""Invariants of the tiered draws, on the stored tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lectern.operators import ledger as ledger_ops
from lectern.operators import participation, sampling
from lectern.plans import inputs, selection


@pytest.fixture(scope="module")
def rep_state(spark, sf01):
    picks = [tuple(r) for r in selection.representative_selection(spark, sf01).collect()]
    deficits = {(r.nom, r.prenom, r.theme): r.deficit for r in selection.quota_deficits(spark, sf01).collect()}
    ledger = [tuple(r) for r in inputs.ledger(spark, sf01).select("nom", "prenom", "reference").collect()]
    eligible = {r.reference: r.author_zip_code for r in inputs.eligible(spark, sf01).collect()}
    links = defaultdict(set)
    for r in inputs.bridge(spark, sf01).select("nom", "prenom", "code_postal").collect():
        links[(r.nom, r.prenom)].add(r.code_postal)
    return picks, deficits, ledger, eligible, links


def test_representatives_within_quota_and_unique(rep_state):
    picks, deficits, ledger, eligible, _ = rep_state
    per_theme = Counter((n, p, t) for n, p, t, _, _ in picks)
    assert all(count <= deficits[key] for key, count in per_theme.items())
    assert len({(n, p, ref) for n, p, _, ref, _ in picks}) == len(picks)
    held = {(n, p, ref) for n, p, ref in ledger}
    assert not any((n, p, ref) in held for n, p, _, ref, _ in picks)
    assert all(ref in eligible and ref[0] == t for _, _, t, ref, _ in picks)


def test_fallback_picks_are_held_by_nobody_else(rep_state):
    picks, _, ledger, _, _ = rep_state
    fallback = [ref for _, _, _, ref, tier in picks if tier != "local"]
    assert len(fallback) == len(set(fallback))
    local = {ref for _, _, _, ref, tier in picks if tier == "local"}
    held = {ref for _, _, ref in ledger}
    assert not (set(fallback) & (local | held))


def test_tiers_follow_their_pools(rep_state):
    picks, deficits, ledger, eligible, links = rep_state
    got = Counter((n, p, t) for n, p, t, _, _ in picks)
    for n, p, t, ref, tier in picks:
        zip_code = eligible[ref]
        if tier == "local":
            assert zip_code in links[(n, p)]
        else:
            assert zip_code not in links[(n, p)]
        if tier == "abroad":
            assert zip_code is not None and (zip_code < "01" or zip_code > "97")
    # A fallback tier is used only once the recipient's local pool is exhausted.
    held = {(n, p, ref) for n, p, ref in ledger}
    picked = {(n, p, ref) for n, p, _, ref, _ in picks}
    for (n, p, t) in {(n, p, t) for n, p, t, _, tier in picks if tier != "local"}:
        local_pool = {ref for ref, z in eligible.items() if z in links[(n, p)] and ref[0] == t}
        assert all((n, p, ref) in held or (n, p, ref) in picked for ref in local_pool)
    # Who still lacks some has exhausted the local pool, and nobody has left anything of that theme over.
    taken = {ref for _, _, ref in held | picked}
    left = Counter(ref[0] for ref in eligible if ref not in taken)
    assert picks
    for (n, p, t), deficit in deficits.items():
        if p and got[n, p, t] < deficit:
            assert left[t] == 0
            assert all((n, p, ref) in held or (n, p, ref) in picked for ref, z in eligible.items() if z in links[(n, p)] and ref[0] == t)


def test_selection_does_not_depend_on_partitioning(spark, sf01):
    first = sorted(tuple(r) for r in selection.representative_selection(spark, sf01).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in selection.representative_selection(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_area_selection(spark, sf01):
    picks = [tuple(r) for r in selection.area_selection(spark, sf01).collect()]
    deficits = {(r.nom, r.theme): r.deficit for r in selection.quota_deficits(spark, sf01).collect()
                if r.prenom == ""}
    eligible = {r.reference: r.author_zip_code for r in inputs.eligible(spark, sf01).collect()}
    counts = Counter((a, t) for a, t, _, _ in picks)
    assert all(c <= deficits[k] for k, c in counts.items())
    assert len({(a, ref) for a, _, ref, _ in picks}) == len(picks)
    for area, theme, ref, tier in picks:
        zip_code = eligible[ref]
        parent = area[:2] if area < "97" else area[:3]
        assert zip_code.startswith(parent) and ref[0] == theme
        assert zip_code.startswith(area) == (tier == "area")
    # The area tier takes everything its pool offers before the parent tier starts.
    held = {(r.nom, r.reference) for r in inputs.ledger(spark, sf01).collect() if r.prenom == ""}
    by_area = defaultdict(set)
    for area, theme, ref, tier in picks:
        by_area[(area, theme)].add(ref)
    for area, theme in {(a, t) for a, t, _, tier in picks if tier == "parent"}:
        pool = {ref for ref, z in eligible.items() if z is not None and z.startswith(area) and ref[0] == theme}
        assert all(ref in by_area[(area, theme)] or (area, ref) in held for ref in pool)


def test_top_up_rerun_adds_nothing_for_full_themes(spark, sf01):
    reps = inputs.representatives(spark, sf01)
    districts = inputs.table(spark, sf01, "district_communes")
    postal = inputs.postal_communes(spark, sf01)
    contributions = inputs.contributions(spark, sf01)
    once = sampling.top_up(spark, contributions, reps, districts, postal, inputs.ledger(spark, sf01), "r1")
    once = once.cache()
    twice = sampling.top_up(spark, contributions, reps, districts, postal, once, "r2")
    added = twice.filter(F.col("run_id") == "r2").select("nom", "prenom", "reference").collect()
    names = participation.representative_names(reps).unionByName(
        ledger_ops.area_recipients(inputs.areas(spark, sf01)))
    held = ledger_ops.holdings(once, contributions)
    full = {(r.nom, r.prenom, r.theme) for r in ledger_ops.quota_deficits(names, held).collect()
            if r.deficit <= 0}
    assert not any((r.nom, r.prenom, r.reference[0]) in full for r in added)
    existing = {(r.nom, r.prenom, r.reference) for r in once.collect()}
    assert not any((r.nom, r.prenom, r.reference) in existing for r in added)


def test_seeded_draw_sizes_and_reproducibility(spark, sf01):
    eligible = inputs.eligible(spark, sf01)
    groups = Counter((r.author_zip_code, r.theme) for r in eligible.collect() if r.author_zip_code is not None)
    drawn = sampling.seeded_draw(eligible, 25, 7).collect()
    sizes = Counter((r.author_zip_code, r.theme) for r in drawn)
    assert sizes == Counter({k: min(25, n) for k, n in groups.items()})
    again = sampling.seeded_draw(eligible, 25, 7).collect()
    assert sorted(map(tuple, drawn)) == sorted(map(tuple, again))


def test_seeded_draw_is_uniform(spark):
    # A made-up pool for the test: 400 postal codes with 10 references each, of which 2 are drawn.
    pool = spark.createDataFrame([(f"1-{group}-{i}", "1", f"{group:05d}") for group in range(400) for i in range(10)],
                                 "reference string, theme string, author_zip_code string")
    for seed in (1, 2):
        drawn = [r.reference for r in sampling.seeded_draw(pool, 2, seed).collect()]
        counts = Counter(reference[-1] for reference in drawn)
        assert len(drawn) == 800 and len(counts) == 10 and min(counts.values()) > 40 and max(counts.values()) < 120
    assert set(drawn) != {r.reference for r in sampling.seeded_draw(pool, 2, 1).collect()}
