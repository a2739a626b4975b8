"""Pack jobs: covers, statistics pages, rendered contributions and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import codes
from lectern.operators import contributions as contrib_ops
from lectern.operators import ledger as ledger_ops, packs, participation, recipients, sampling
from lectern.plans import inputs, loading, reports, selection, store
from lectern.session import materialize, scratch_path


def render_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Rendered block of every contribution held in the ledger."""
    held = inputs.ledger(spark, base).select("reference")
    return packs.render_documents(contrib_ops.documents_for(inputs.contributions(spark, base), held))


def render_covers(spark: SparkSession, base: str) -> DataFrame:
    return packs.covers(reports.recipient_list(spark, base), inputs.representatives(spark, base),
                        inputs.areas(spark, base),
                        reports.postal_code_commune_names(spark, base), reports.department_labels(spark, base))


def render_participation(spark: SparkSession, base: str) -> DataFrame:
    return packs.participation_page(reports.representative_stats(spark, base),
                                    reports.representative_ranks(spark, base),
                                    reports.meeting_counts(spark, base))


def pack_reading_hours(spark: SparkSession, base: str) -> DataFrame:
    ledger = inputs.ledger(spark, base).select("nom", "prenom", "reference").distinct()
    return packs.reading_hours(ledger, contrib_ops.documents_for(inputs.contributions(spark, base), ledger))


def pending_recipients(spark: SparkSession, base: str, pack_dir: str | None = None) -> DataFrame:
    """Keys whose pack is not in ``pack_dir`` yet (every key when it is None)."""
    keys = recipients.all_keys(reports.recipient_list(spark, base), inputs.areas(spark, base))
    finished = (store.finished_pack_keys(spark, pack_dir) if pack_dir
                else spark.createDataFrame([], "key string"))
    return recipients.pending(keys, finished)


def _packs_for(spark: SparkSession, base: str, holdings: DataFrame, cover: DataFrame,
               statistics: DataFrame | None) -> DataFrame:
    blocks = packs.render_documents(contrib_ops.documents_for(inputs.contributions(spark, base), holdings))
    return packs.assemble(holdings, blocks, cover, statistics)


def representative_reading_packs(spark: SparkSession, base: str, quota: int = sampling.QUOTA,
                                 seed: int | str = sampling.DEFAULT_SEED,
                                 eligible_refs: DataFrame | None = None) -> DataFrame:
    """One pack per representative after drawing what each one still lacks."""
    ledger = inputs.ledger(spark, base)
    contributions = inputs.contributions(spark, base)
    picks = sampling.representative_selection(contributions, inputs.bridge(spark, base),
                                              inputs.representatives(spark, base), ledger, quota, seed,
                                              eligible_refs)
    held = (ledger_ops.holdings(ledger, contributions).select("nom", "prenom", "reference")
            .unionByName(picks.select("nom", "prenom", "reference")))
    slugs = reports.recipient_list(spark, base)
    holdings = held.join(slugs, ["nom", "prenom"]).select(F.col("slug").alias("recipient"), "reference")
    cover = render_covers(spark, base).filter(F.col("kind") == "representative")
    statistics = packs.statistics_text(render_participation(spark, base), slugs)
    return _packs_for(spark, base, materialize(holdings), cover, statistics)


def area_reading_packs(spark: SparkSession, base: str, quota: int = sampling.QUOTA,
                       seed: int | str = sampling.DEFAULT_SEED,
                       eligible_refs: DataFrame | None = None) -> DataFrame:
    """One pack per department and postal code after drawing what each one lacks."""
    ledger = inputs.ledger(spark, base)
    contributions = inputs.contributions(spark, base)
    picks = sampling.area_selection(spark, contributions, inputs.postal_communes(spark, base), ledger,
                                    quota, seed, eligible_refs)
    held = (ledger_ops.holdings(ledger.filter(F.col("prenom") == ledger_ops.AREA_FIRST_NAME), contributions)
            .select(F.col("nom").alias("recipient"), "reference")
            .unionByName(picks.select(F.col("area").alias("recipient"), "reference")))
    cover = render_covers(spark, base).filter(F.col("kind") != "representative")
    return _packs_for(spark, base, materialize(held), cover, None)


def recorded_packs(spark: SparkSession, base: str, ledger_path: str) -> DataFrame:
    """Packs of every recipient from the ledger as recorded, without new draws."""
    ledger = selection.full_ledger(spark, base, ledger_path)
    contributions = inputs.contributions(spark, base)
    held = ledger_ops.holdings(ledger, contributions).select("nom", "prenom", "reference")
    slugs = reports.recipient_list(spark, base)
    reps = held.join(slugs, ["nom", "prenom"]).select(F.col("slug").alias("recipient"), "reference")
    areas = (held.filter(F.col("prenom") == ledger_ops.AREA_FIRST_NAME)
             .select(F.col("nom").alias("recipient"), "reference"))
    covers = render_covers(spark, base)
    statistics = packs.statistics_text(render_participation(spark, base), slugs)
    return _packs_for(spark, base, materialize(reps.unionByName(areas)), covers, statistics)


def packs_of(spark: SparkSession, base: str, contributions: DataFrame, held: DataFrame) -> DataFrame:
    """Packs of the recipients (nom, prenom) in ``held`` with the references they hold, complete or not.

    Texts and statistics come from ``contributions``.  A recipient that the
    stored tables no longer list gets a plain cover with its name or code.
    """
    reps, bridge = inputs.representatives(spark, base), inputs.bridge(spark, base)
    key = F.when(F.col("prenom") == ledger_ops.AREA_FIRST_NAME, F.col("nom")).otherwise(codes.recipient_slug(F.col("nom"), F.col("prenom")))
    held = materialize(held.select(key.alias("recipient"), F.trim(F.concat_ws(" ", "prenom", "nom")).alias("plain"), "reference"))
    listed = held.groupBy("recipient").agg(F.min("plain").alias("plain"))
    cover = listed.join(render_covers(spark, base).dropDuplicates(["recipient"]), "recipient", "left").select(
        "recipient", F.coalesce("kind", codes.key_kind(F.col("recipient"))).alias("kind"), "form",
        F.coalesce("name", "plain").alias("name"), "communes")
    page = packs.participation_page(
        participation.representative_stats(contributions, bridge, reps),
        participation.representative_ranks(reps, participation.district_ranks(contributions, bridge)),
        reports.meeting_counts(spark, base))
    statistics = packs.statistics_text(page, reports.recipient_list(spark, base)).groupBy("recipient").agg(F.min("statistics").alias("statistics"))
    blocks = packs.render_documents(contrib_ops.documents_for(contributions, held))
    return packs.assemble(held.select("recipient", "reference"), blocks, cover, statistics)


def refresh_reading_packs(spark: SparkSession, base: str, pack_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Merge the delivered feed and render again the packs that hold a document which it changed.

    Returns each such recipient with the number of changed references it holds
    and of all its references that exist.  Only their packs in ``pack_dir`` are
    replaced; ``out`` is the contribution store (see
    ``refresh_contribution_store``).  Both default to new folders under the shared one.
    """
    out = out or scratch_path(spark, "refresh")
    stored = store.read_stored(spark, f"{out}/contributions")
    stored = inputs.contributions(spark, base) if stored is None else stored
    changes = materialize(loading.refresh_contribution_store(spark, base, out).where("change != 'unchanged'").select("id"))
    merged = store.read_stored(spark, f"{out}/contributions")
    ledger = inputs.ledger(spark, base).select("nom", "prenom", "reference").distinct()
    versions = stored.select("id", "reference").unionByName(merged.select("id", "reference")).join(changes, "id", "left_semi")
    changed = ledger_ops.existing_references(versions, ledger).withColumn("changed", F.lit(True))
    existing = ledger_ops.existing_references(merged, ledger).withColumn("exists", F.lit(True))
    held = ledger.join(changed, "reference", "left").join(existing, "reference", "left")
    report = materialize(held.groupBy("nom", "prenom").agg(
        F.count("changed").alias("changed"), F.count("exists").alias("documents")).where("changed > 0"))
    if not report.isEmpty():
        again = packs_of(spark, base, merged, ledger.join(report, ["nom", "prenom"], "left_semi"))
        store.write_packs(again, pack_dir or scratch_path(spark, "packs"))
    return report


def replace_withdrawn_contributions(spark: SparkSession, base: str, decisions: DataFrame, run_id: str = "run-replacements",
                                    out: str | None = None, pack_dir: str | None = None,
                                    seed: int | str = sampling.DEFAULT_SEED) -> DataFrame:
    """Take withdrawn contributions out of every pack and give their readers others.

    Withdrawn are the references in ``decisions`` and those whose documents are
    all trashed.  The affected packs in ``pack_dir`` are rendered again, others
    stay.  Then the ledger is written as a new version at ``out``/ledger, without
    the withdrawn picks and with the replacements under ``run_id``.  The ledger
    comes last and the draw is seeded, so a job that was stopped can be run
    again.  Returns every withdrawn pick with its replacement.
    """
    out = out or scratch_path(spark, "withdrawn")
    contributions, stored = inputs.contributions(spark, base), store.read_stored(spark, f"{out}/ledger")
    ledger = (inputs.ledger(spark, base) if stored is None else stored).select("reference", "nom", "prenom", "run_id")
    trashed = contrib_ops.trashed_references(contrib_ops.latest_versions(contributions))
    withdrawn = materialize(decisions.select("reference").unionByName(trashed).distinct())
    report = materialize(sampling.replacements(spark, contributions, inputs.bridge(spark, base), inputs.postal_communes(spark, base),
                                               ledger, withdrawn, seed))
    if report.isEmpty():
        return report
    drawn = report.where("replacement IS NOT NULL").select(F.col("replacement").alias("reference"), "nom", "prenom", F.lit(run_id).alias("run_id"))
    renewed = materialize(ledger.join(report, ["nom", "prenom", "reference"], "left_anti").select(*ledger.columns).unionByName(drawn))
    affected = report.select("nom", "prenom").distinct()
    # A recipient that is left with nothing gets an empty pack in place of the old one.
    held = renewed.join(affected, ["nom", "prenom"], "left_semi").select("nom", "prenom", "reference").distinct().unionByName(
        affected.withColumn("reference", F.lit(None).cast("string")))
    store.write_packs(packs_of(spark, base, contributions, held), pack_dir or scratch_path(spark, "packs"))
    store.write_table(renewed, f"{out}/ledger")
    return report


def pack_delivery_manifest(spark: SparkSession, base: str, pack_dir: str, out: str) -> DataFrame:
    """Every pack stored in ``pack_dir`` with its kind, e-mail address and file, also written to ``out`` as CSV."""
    emails = reports.representative_emails(spark, base).groupBy(F.col("slug").alias("key")).agg(F.min("email").alias("email"))
    manifest = store.pack_files(spark, pack_dir).join(emails, "key", "left").select(
        "key", codes.key_kind(F.col("key")).alias("kind"), "email", "path")
    store.write_csv(manifest, out)
    return store.read_csv(spark, out, "key string, kind string, email string, path string")


def write_reading_packs(spark: SparkSession, base: str, pack_dir: str, ledger_path: str | None = None,
                        quota: int = sampling.QUOTA, seed: int | str = sampling.DEFAULT_SEED) -> None:
    """Write every pending pack, compressed, one folder per recipient.

    With ``ledger_path`` the packs follow the recorded selection runs;
    without it every recipient's missing contributions are drawn first.
    Recipients whose folder already exists are skipped, so a restart after a
    stop writes only the missing packs.
    """
    pending = pending_recipients(spark, base, pack_dir).select(F.col("key").alias("recipient"))
    if ledger_path is not None:
        every = recorded_packs(spark, base, ledger_path)
    else:
        pool = sampling.eligible_pool(inputs.contributions(spark, base))
        every = (representative_reading_packs(spark, base, quota, seed, pool)
                 .unionByName(area_reading_packs(spark, base, quota, seed, pool)))
    store.write_packs(every.join(pending, "recipient", "left_semi"), pack_dir)
