"""Selection jobs: quotas, pools and the tiered draws, and the ledger run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import contributions as contrib_ops
from lectern.operators import ledger as ledger_ops
from lectern.operators import assignment, participation, sampling
from lectern.plans import inputs, store
from lectern.session import materialize, scratch_path

DEFAULT_RUN_ID = "run-next"


def _recipients(spark: SparkSession, base: str) -> DataFrame:
    reps = participation.representative_names(inputs.representatives(spark, base))
    return reps.unionByName(ledger_ops.area_recipients(inputs.areas(spark, base)))


def _held(spark: SparkSession, base: str) -> DataFrame:
    return ledger_ops.holdings(inputs.ledger(spark, base), inputs.contributions(spark, base))


def quota_deficits(spark: SparkSession, base: str, quota: int = ledger_ops.QUOTA) -> DataFrame:
    return ledger_ops.quota_deficits(_recipients(spark, base), _held(spark, base), quota)


def quota_check(spark: SparkSession, base: str, quota: int = ledger_ops.QUOTA) -> DataFrame:
    return ledger_ops.quota_check(quota_deficits(spark, base, quota), quota)


def unassigned_pool(spark: SparkSession, base: str) -> DataFrame:
    return ledger_ops.unassigned(inputs.eligible(spark, base), inputs.ledger(spark, base))


def pool_exhaustion_by_theme(spark: SparkSession, base: str, quota: int = ledger_ops.QUOTA) -> DataFrame:
    reps = participation.representative_names(inputs.representatives(spark, base))
    deficits = ledger_ops.quota_deficits(reps, _held(spark, base), quota)
    return ledger_ops.pool_exhaustion(spark, inputs.eligible(spark, base), inputs.ledger(spark, base), deficits)


def ledger_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return ledger_ops.run_summary(inputs.ledger(spark, base), inputs.contributions(spark, base))


def recipient_selection_documents(spark: SparkSession, base: str) -> DataFrame:
    ledger = inputs.ledger(spark, base)
    documents = contrib_ops.documents_for(inputs.contributions(spark, base), ledger)
    return ledger_ops.selection_documents(ledger, documents)


def seeded_theme_draw(spark: SparkSession, base: str, k: int = sampling.QUOTA,
                      seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.seeded_draw(inputs.eligible(spark, base), k, seed)


def area_prefix_candidates(spark: SparkSession, base: str) -> DataFrame:
    return sampling.area_pool_sizes(spark, inputs.eligible(spark, base), inputs.areas(spark, base))


def representative_selection(spark: SparkSession, base: str, quota: int = sampling.QUOTA,
                             seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.representative_selection(
        inputs.contributions(spark, base), inputs.bridge(spark, base), inputs.representatives(spark, base),
        inputs.ledger(spark, base), quota, seed)


def area_selection(spark: SparkSession, base: str, quota: int = sampling.QUOTA,
                   seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.area_selection(spark, inputs.contributions(spark, base), inputs.postal_communes(spark, base),
                                   inputs.ledger(spark, base), quota, seed)


def top_up_selection_rerun(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID,
                           quota: int = sampling.QUOTA, seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.top_up(spark, inputs.contributions(spark, base), inputs.representatives(spark, base),
                           inputs.table(spark, base, "district_communes"), inputs.postal_communes(spark, base),
                           inputs.ledger(spark, base), run_id, quota, seed)


def full_reading_assignment(spark: SparkSession, base: str, out: str | None = None,
                            seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    """Give every eligible contribution to exactly one representative, and write who reads what.

    The table is written at ``out``, or in a new folder under the shared one.
    """
    contributions, reps, bridge = inputs.contributions(spark, base), inputs.representatives(spark, base), inputs.bridge(spark, base)
    shared = assignment.share_out(inputs.eligible(spark, base), bridge, reps,
                                  participation.without_local_authors(contributions, bridge, reps), seed)
    return store.write_table(shared, out or scratch_path(spark, "assignment"))


def selection_tier_summary(spark: SparkSession, base: str, quota: int = ledger_ops.QUOTA) -> DataFrame:
    ledger, contributions, bridge = inputs.ledger(spark, base), inputs.contributions(spark, base), inputs.bridge(spark, base)
    return ledger_ops.tier_summary(
        ledger, contrib_ops.documents_for(contributions, ledger), _recipients(spark, base), bridge,
        participation.without_local_authors(contributions, bridge, inputs.representatives(spark, base)), quota)


def full_ledger(spark: SparkSession, base: str, ledger_path: str | None,
                exclude_run: str | None = None) -> DataFrame:
    """The stored ledger of earlier runs plus the runs recorded at ``ledger_path``."""
    stored = inputs.ledger(spark, base).select("reference", "nom", "prenom", "run_id")
    if ledger_path is None:
        return stored
    return stored.unionByName(store.read_ledger(spark, ledger_path, exclude_run))


def record_selection(spark: SparkSession, base: str, ledger_path: str, run_id: str,
                     quota: int = sampling.QUOTA, seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    """Draw for every recipient against the full ledger and append the new
    picks under ``run_id`` at ``ledger_path``.

    The ledger is read without this run's own rows, so a retried or resumed
    run draws the same picks again and its write replaces its earlier partial
    output.  Representatives are drawn first, then areas.  Returns the new
    picks with their tier.
    """
    ledger = materialize(full_ledger(spark, base, ledger_path, exclude_run=run_id))
    contributions = inputs.contributions(spark, base)
    pool = sampling.eligible_pool(contributions)
    reps = sampling.representative_selection(contributions, inputs.bridge(spark, base),
                                             inputs.representatives(spark, base), ledger, quota, seed, pool)
    areas = sampling.area_selection(spark, contributions, inputs.postal_communes(spark, base), ledger,
                                    quota, seed, pool)
    picks = (reps.select("reference", "nom", "prenom", "theme", "tier")
             .unionByName(areas.select("reference", F.col("area").alias("nom"),
                                       F.lit(ledger_ops.AREA_FIRST_NAME).alias("prenom"), "theme", "tier")))
    picks = materialize(picks)
    store.append_ledger(picks, ledger_path, run_id)
    return picks
