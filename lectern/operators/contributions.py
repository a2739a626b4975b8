"""Contribution documents: versions, eligibility, reading time and layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import codes, text
from lectern.functions.json import CONTRIBUTION_COLUMNS, contribution_size
from lectern.session import bounded_broadcast

# A document may be drawn when its JSON form is shorter than this.
MAX_DOCUMENT_CHARS = 50_000
DRAWN_THEMES = text.THEMES


# Fields that break ties between versions with equal update time and answer
# count, before a hash of the whole row settles exact ties.
TIE_BREAK = ("reference", "id", "published_at", "title", "author_zip_code")


def version_order(df: DataFrame) -> Column:
    """Order of competing versions of one document, greatest wins.

    Greatest ``updated_at`` (text, NULL lowest), then the longest answer list,
    then the tie-break fields and a hash of the whole row, so that the choice
    never depends on the partitioning.
    """
    return F.struct(
        F.col("updated_at").alias("_updated_at"),
        F.size("responses").alias("_answers"),
        *[F.col(c).alias(f"_{c}") for c in TIE_BREAK],
        F.xxhash64(*[F.col(c) for c in df.columns]).alias("_row_hash"),
    )


def latest_by(df: DataFrame, key: str, payload: dict[str, Column]) -> DataFrame:
    """One row per ``key``: the payload of its latest version.

    The payload is computed before the shuffle, so only the key, the ordering
    fields and the payload travel.  A single aggregation with partial
    aggregation; a hot key collapses on the map side.
    """
    order = version_order(df)
    packed = F.struct(order.alias("o"), F.struct(*[v.alias(k) for k, v in payload.items()]).alias("p"))
    return (df.select(F.col(key).alias(key), packed.alias("v"))
            .groupBy(key).agg(F.max("v").alias("v"))
            .select(key, *[F.col("v.p")[k].alias(k) for k in payload]))


def latest_versions(contributions: DataFrame) -> DataFrame:
    """Every stored column of the latest version of each document id."""
    payload = {c: F.col(c) for c in CONTRIBUTION_COLUMNS if c != "id"}
    return latest_by(contributions, "id", payload).select(*CONTRIBUTION_COLUMNS)


def trashed_references(latest: DataFrame) -> DataFrame:
    """References of which moderators have discarded every document."""
    return latest.groupBy("reference").agg(F.bool_and(F.coalesce("trashed", F.lit(False))).alias("all")).where("all").select("reference")


def eligible(contributions: DataFrame, max_chars: int = MAX_DOCUMENT_CHARS,
             themes: tuple[str, ...] = DRAWN_THEMES) -> DataFrame:
    """References that may be drawn, with theme, size and declared postal code.

    A stored row qualifies when its theme is drawn and its JSON form is
    shorter than ``max_chars``; each reference keeps its latest qualifying row.
    """
    theme = text.theme_of(F.col("reference"))
    qualifying = (contributions
                  .withColumn("_size", contribution_size())
                  .filter(theme.isin(*themes) & (F.col("_size") < F.lit(max_chars))))
    return (latest_by(qualifying, "reference", {
                "theme": theme,
                "size": F.col("_size"),
                "author_zip_code": F.col("author_zip_code"),
            })
            .select("reference", "theme", "size", "author_zip_code"))


def outside_mainland(eligible_refs: DataFrame) -> DataFrame:
    return (eligible_refs.filter(codes.outside_mainland(F.col("author_zip_code")))
            .select("reference", "theme", "author_zip_code"))


def reading_time(contributions: DataFrame) -> DataFrame:
    """Words, minutes, label and publication day of every document id."""
    latest = latest_by(contributions, "id", {
        "reference": F.col("reference"),
        "words": text.word_count(F.col("responses")),
        "published_at": F.col("published_at"),
    })
    return latest.select(
        "id", "reference", "words",
        text.reading_minutes(F.col("words")).alias("minutes"),
        text.reading_label(F.col("words")).alias("label"),
        text.first_ten(F.col("published_at")).alias("published_day"),
    )


def answer_counts(contributions: DataFrame) -> DataFrame:
    """Questions shown and answers holding text, per document id."""
    latest = latest_by(contributions, "id", {
        "questions": F.size("responses"),
        "answered": F.size(F.filter("responses", lambda r: text.has_text(r["formatted_value"]))),
    })
    return latest.select("id", "questions", "answered",
                         (F.col("answered") == 0).alias("no_answer"))


def layout_answers(documents: DataFrame) -> DataFrame:
    """One row per answer holding text, in questionnaire order, with its layout.

    ``documents`` has one row per document with ``id`` and ``responses``.
    """
    exploded = documents.select("id", F.posexplode("responses").alias("position", "r"))
    value = F.col("r.formatted_value")
    question = F.col("r.question_title")
    kind = text.answer_kind(question, value)
    cleaned = text.clean_text(value)
    return (exploded.filter(text.has_text(value))
            .select("id", F.col("position").cast("int").alias("position"), kind.alias("kind"),
                    question.alias("_q"), cleaned.alias("_t"))
            .select("id", "position", "kind",
                    F.when(F.col("kind") == "bare", F.lit(None).cast("string"))
                     .otherwise(text.clean_text(F.col("_q"))).alias("question"),
                    F.when(F.col("kind") == "yes_no", F.col("_t"))
                     .otherwise(text.break_sentences(F.col("_t"))).alias("text")))


def answer_layout(contributions: DataFrame) -> DataFrame:
    latest = latest_by(contributions, "id", {"responses": F.col("responses")})
    return layout_answers(latest)


def cleaned_values(contributions: DataFrame) -> DataFrame:
    """Each distinct answer text with its cleaned form."""
    values = (contributions.select(F.explode("responses.formatted_value").alias("formatted_value"))
              .filter(F.col("formatted_value").isNotNull()).distinct())
    return values.select("formatted_value", text.clean_text(F.col("formatted_value")).alias("cleaned"))


def documents_by_reference(contributions: DataFrame) -> DataFrame:
    """The chosen stored row of every reference, for rendering."""
    return latest_by(contributions, "reference", {
        "id": F.col("id"),
        "title": F.col("title"),
        "author_zip_code": F.col("author_zip_code"),
        "published_at": F.col("published_at"),
        "responses": F.col("responses"),
    })


def documents_for(contributions: DataFrame, references: DataFrame) -> DataFrame:
    """The chosen stored row of each wanted reference.

    Wanted references (held by recipients, so bounded by recipients times
    the quota) are broadcast after a size check and filter the contributions
    on the map side, so only their versions reach the shuffle.
    """
    wanted = references.select("reference").distinct()
    return documents_by_reference(contributions.join(bounded_broadcast(wanted), "reference", "left_semi"))


def theme_daily_volume(contributions: DataFrame) -> DataFrame:
    return (contributions
            .groupBy(text.theme_of(F.col("reference")).alias("theme"),
                     text.first_ten(F.col("published_at")).alias("day"))
            .agg(F.count_distinct("id").alias("contribs"),
                 F.count_distinct("author_id").alias("authors")))


def author_multi_zip(contributions: DataFrame) -> DataFrame:
    """Authors who declared at least two postal codes.

    Distinct (author, code) pairs are formed first, so the per-author list
    only ever holds distinct codes.
    """
    authors = contributions.filter(F.col("author_id").isNotNull())
    codes_per_author = (authors.filter(F.col("author_zip_code").isNotNull())
                        .select("author_id", "author_zip_code").distinct()
                        .groupBy("author_id")
                        .agg(F.array_sort(F.collect_list("author_zip_code")).alias("zips"))
                        .filter(F.size("zips") >= 2))
    counts = authors.groupBy("author_id").agg(F.count_distinct("id").alias("contribs"))
    return codes_per_author.join(counts, "author_id").select("author_id", "zips", "contribs")
