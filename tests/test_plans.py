"""Shapes of the physical plans that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lectern.operators import contributions as contrib_ops
from lectern.operators import ledger as ledger_ops
from lectern.operators import participation, sampling
from lectern.plans import inputs, loading, packs, reports, selection
from lectern.session import bounded_broadcast


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_participation_joins_the_bridge_by_broadcast_and_prunes_columns(spark, sf01):
    text = plan(reports.district_participation_ranks(spark, sf01))
    assert "BroadcastHashJoin" in text
    assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", text)
    scans = [line for line in text.split("\n") if "contributions.parquet" in line]
    assert scans and all("responses" not in line for line in scans)
    formatted = reports.district_participation_ranks(spark, sf01)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "struct<id:string,author_id:string,author_zip_code:string>" in formatted
    assert "IsNotNull(author_zip_code)" in formatted


def test_local_draw_limits_before_the_shuffle(spark, sf01):
    contributions = inputs.contributions(spark, sf01)
    eligible = contrib_ops.eligible(contributions).select("reference", "theme", "author_zip_code")
    links = inputs.bridge(spark, sf01).select("nom", "prenom", "code_postal").distinct()
    names = participation.representative_names(inputs.representatives(spark, sf01))
    deficits = ledger_ops.quota_deficits(names, ledger_ops.holdings(inputs.ledger(spark, sf01), contributions))
    candidates = (eligible.join(bounded_broadcast(links), F.col("author_zip_code") == F.col("code_postal"))
                  .join(bounded_broadcast(deficits.filter("deficit > 0")), ["nom", "prenom", "theme"]))
    drawn = sampling.top_k(candidates, ["nom", "prenom", "theme"],
                           [sampling.draw_order(1, "nom", "prenom", "reference"), F.col("reference")], 25, "deficit")
    text = plan(drawn)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_seeded_draw_limits_before_the_shuffle(spark, sf01):
    text = plan(selection.seeded_theme_draw(spark, sf01))
    assert re.search(r"WindowGroupLimit .*Partial", text)


@pytest.mark.parametrize("job", [selection.area_prefix_candidates, selection.area_selection,
                                 selection.representative_selection])
def test_prefix_and_pool_joins_are_equi_joins(spark, sf01, job):
    text = plan(job(spark, sf01))
    assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", text)


@pytest.mark.parametrize("job", [reports.answer_layout, reports.clean_answer_text, loading.build_author_list,
                                 loading.load_contribution_feed, loading.upsert_contribution_feed,
                                 packs.render_contributions, reports.contribution_reading_time])
def test_no_python_in_the_row_path(spark, sf01, job):
    text = plan(job(spark, sf01))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", text)


def test_documents_are_filtered_before_the_shuffle(spark, sf01):
    text = plan(packs.render_contributions(spark, sf01))
    lines = text.split("\n")
    semi = [i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "LeftSemi" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(reference" in line]
    assert semi and exchanges
    # Deeper operators print further down: the filter sits below the shuffle.
    assert max(semi) > min(exchanges)
