"""Statistics and lookups over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.identity import DEFAULT_EMAIL_DOMAIN
from lectern.operators import annotations as annotation_ops
from lectern.operators import contributions as contrib_ops
from lectern.operators import geography, meetings, participation, postal_repair, recipients, reconcile, wording
from lectern.plans import inputs


def eligible_contributions(spark: SparkSession, base: str) -> DataFrame:
    return inputs.eligible(spark, base)


def outside_mainland_contributions(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.outside_mainland(inputs.eligible(spark, base))


def clean_answer_text(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.cleaned_values(inputs.contributions(spark, base))


def contribution_reading_time(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.reading_time(inputs.contributions(spark, base))


def answer_layout(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.answer_layout(inputs.contributions(spark, base))


def nonblank_answer_counts(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.answer_counts(inputs.contributions(spark, base))


def theme_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.theme_daily_volume(inputs.contributions(spark, base))


def author_multi_zip(spark: SparkSession, base: str) -> DataFrame:
    return contrib_ops.author_multi_zip(inputs.contributions(spark, base))


def area_keys(spark: SparkSession, base: str) -> DataFrame:
    return inputs.areas(spark, base)


def parent_area_codes(spark: SparkSession, base: str) -> DataFrame:
    return geography.parent_area_codes(inputs.areas(spark, base))


def department_labels(spark: SparkSession, base: str) -> DataFrame:
    return geography.department_labels(spark, inputs.table(spark, base, "departments"))


def postal_code_commune_names(spark: SparkSession, base: str) -> DataFrame:
    return geography.commune_names(inputs.postal_communes(spark, base))


def recipient_list(spark: SparkSession, base: str) -> DataFrame:
    return recipients.recipient_list(inputs.representatives(spark, base))


def classify_recipient_keys(spark: SparkSession, base: str) -> DataFrame:
    keys = recipients.all_keys(recipient_list(spark, base), inputs.areas(spark, base))
    return recipients.classify_keys(keys.select("key"))


def lookup_representatives(spark: SparkSession, base: str) -> DataFrame:
    return recipients.lookup_representatives(recipient_list(spark, base), inputs.representatives(spark, base))


def representative_emails(spark: SparkSession, base: str, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    return recipients.representative_emails(inputs.representatives(spark, base), domain)


def district_participation_ranks(spark: SparkSession, base: str) -> DataFrame:
    return participation.district_ranks(inputs.contributions(spark, base), inputs.bridge(spark, base))


def approx_distinct_authors_by_district(spark: SparkSession, base: str) -> DataFrame:
    return participation.approx_district_participation(inputs.contributions(spark, base),
                                                       inputs.bridge(spark, base))


def representative_stats(spark: SparkSession, base: str) -> DataFrame:
    return participation.representative_stats(inputs.contributions(spark, base), inputs.bridge(spark, base),
                                              inputs.representatives(spark, base))


def representative_ranks(spark: SparkSession, base: str) -> DataFrame:
    return participation.representative_ranks(inputs.representatives(spark, base),
                                              district_participation_ranks(spark, base))


def department_participation(spark: SparkSession, base: str) -> DataFrame:
    return participation.department_participation(inputs.contributions(spark, base), inputs.bridge(spark, base))


def theme_participation_by_department(spark: SparkSession, base: str) -> DataFrame:
    return participation.department_theme_participation(inputs.contributions(spark, base),
                                                        inputs.bridge(spark, base))


def postal_code_district_fanout(spark: SparkSession, base: str) -> DataFrame:
    return participation.postal_code_fanout(inputs.contributions(spark, base), inputs.bridge(spark, base))


def author_zip_quality(spark: SparkSession, base: str) -> DataFrame:
    return participation.zip_quality(inputs.contributions(spark, base), inputs.bridge(spark, base),
                                     inputs.postal_communes(spark, base))


def representatives_without_local_authors(spark: SparkSession, base: str) -> DataFrame:
    return participation.without_local_authors(inputs.contributions(spark, base), inputs.bridge(spark, base),
                                               inputs.representatives(spark, base))


def representative_meeting_docs(spark: SparkSession, base: str) -> DataFrame:
    return meetings.representative_meeting_docs(inputs.bridge(spark, base), inputs.meeting_links(spark, base))


def meeting_counts(spark: SparkSession, base: str) -> DataFrame:
    return meetings.meeting_counts(representative_meeting_docs(spark, base), inputs.representatives(spark, base))


def meeting_docs_by_department(spark: SparkSession, base: str) -> DataFrame:
    return meetings.meeting_docs_by_department(inputs.meeting_links(spark, base))


def annotation_tag_summary(spark: SparkSession, base: str) -> DataFrame:
    return annotation_ops.tag_summary(inputs.table(spark, base, "annotations"), inputs.contributions(spark, base))


def annotation_tag_model(spark: SparkSession, base: str) -> DataFrame:
    return annotation_ops.tag_suggestions(inputs.table(spark, base, "annotations"),
                                          inputs.contributions(spark, base))



def annotation_agreement(spark: SparkSession, base: str) -> DataFrame:
    return annotation_ops.agreement(inputs.table(spark, base, "annotations"))


def district_yes_no_results(spark: SparkSession, base: str) -> DataFrame:
    latest = contrib_ops.latest_versions(inputs.contributions(spark, base))
    return participation.yes_no_results(latest, inputs.bridge(spark, base))


def reconcile_exports(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.reconcile(inputs.table(spark, base, "export_records"), inputs.contributions(spark, base))


def repair_author_postal_codes(spark: SparkSession, base: str) -> DataFrame:
    latest = contrib_ops.latest_versions(inputs.contributions(spark, base))
    return postal_repair.repair_postal_codes(latest, inputs.postal_communes(spark, base))


def copied_passages(spark: SparkSession, base: str) -> DataFrame:
    answers = F.transform("responses", lambda r: F.struct(r["formatted_value"].alias("formatted_value")))
    return wording.copied_passages(contrib_ops.latest_by(
        inputs.contributions(spark, base), "id", {"reference": F.col("reference"), "author_id": F.col("author_id"), "responses": answers}))


def district_key_words(spark: SparkSession, base: str) -> DataFrame:
    latest = contrib_ops.latest_versions(inputs.contributions(spark, base))
    return wording.district_key_words(latest, inputs.bridge(spark, base))
