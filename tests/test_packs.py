"""Rendered packs: one per recipient, chapters in theme order, honest flags."""

import pytest

from lectern.functions.text import THEME_LABELS
from lectern.plans import packs, reports


@pytest.fixture(scope="module")
def rep_packs(spark, sf01):
    return packs.representative_reading_packs(spark, sf01).collect()


def test_one_pack_per_representative(spark, sf01, rep_packs):
    slugs = {r.slug for r in reports.recipient_list(spark, sf01).collect()}
    assert sorted(r.recipient for r in rep_packs) == sorted(slugs)


def test_chapters_in_theme_order_and_flags(rep_packs):
    for pack in rep_packs:
        positions = [pack.pack.index("\\chapter{" + THEME_LABELS[t] + "}") for t in sorted(THEME_LABELS)]
        assert positions == sorted(positions)
        assert pack.pack.count("\\section*{") == pack.documents
        assert pack.complete == (pack.documents == 100 and pack.pack.count("\\section*{") == 100)
        assert pack.hours >= 0 and "Temps de lecture" in pack.pack


def test_area_packs_cover_every_area(spark, sf01):
    area_packs = packs.area_reading_packs(spark, sf01)
    assert area_packs.count() == reports.area_keys(spark, sf01).count()
    assert area_packs.filter("documents > 100").count() == 0


def test_rendered_blocks(spark, sf01):
    blocks = packs.render_contributions(spark, sf01).collect()
    held = {r.reference for r in reports.inputs.ledger(spark, sf01).collect()}
    assert {b.reference for b in blocks} <= held
    assert all(b.block.startswith("\\section*{") and b.reference in b.block for b in blocks)
    assert all(b.minutes == b.words // 150 for b in blocks)
