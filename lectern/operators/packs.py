"""Reading packs: covers, statistics, rendered contributions and documents.

Rendering is built from Spark string expressions over whole tables.  A pack
gathers only its own holdings (at most the quota per theme), so the per-pack
list stays bounded while the number of packs grows with the recipients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import codes, text
from lectern.operators import ledger as ledger_ops

# Fixed wording of the documents.
NO_ANSWER = "\\textit{Aucune réponse exploitable.}"
NO_TITLE = "Sans titre"
MALE_FORM, FEMALE_FORM = "male", "female"
SALUTATIONS = {MALE_FORM: "Monsieur le député", FEMALE_FORM: "Madame la députée"}
FIRST_RANK_SUFFIX, OTHER_RANK_SUFFIX = "ère", "e"


def _answer_block(r: Column) -> Column:
    value, question = r["formatted_value"], r["question_title"]
    kind = text.answer_kind(question, value)
    cleaned = text.clean_text(value)
    return (F.when(kind == "bare", text.break_sentences(cleaned))
            .when(kind == "yes_no",
                  F.concat(F.lit("\\textbf{"), text.clean_text(question), F.lit("} "), cleaned))
            .otherwise(F.concat(F.lit("\\textbf{"), text.clean_text(question), F.lit("}\n\n"),
                                text.break_sentences(cleaned))))


def render_documents(documents: DataFrame) -> DataFrame:
    """One text block per document: heading, a line of facts, then its answers.

    ``documents`` has reference, title, author_zip_code, published_at and
    responses.  No shuffle: every block depends on its own row only.
    """
    answered = F.filter("responses", lambda r: text.has_text(r["formatted_value"]))
    words = text.word_count(F.col("responses"))
    answers = F.array_join(F.transform(answered, _answer_block), "\n\n")
    heading = F.concat(F.lit("\\section*{"),
                       F.coalesce(F.nullif(text.clean_text(F.col("title")), F.lit("")), F.lit(NO_TITLE)),
                       F.lit("}\n"))
    facts = F.concat_ws(" -- ",
                        F.concat(F.lit("Code postal "), text.clean_text(F.col("author_zip_code"))),
                        text.first_ten(F.col("published_at")),
                        F.concat(F.lit("référence "), text.clean_text(F.col("reference"))),
                        F.concat(F.lit("lecture "), text.reading_label(words), F.lit(" min")))
    body = F.when(F.size(answered) > 0, answers).otherwise(F.lit(NO_ANSWER))
    return documents.select(
        "reference", text.theme_of(F.col("reference")).alias("theme"),
        words.alias("words"), text.reading_minutes(words).alias("minutes"),
        F.concat(heading, F.lit("\\textit{"), facts, F.lit("}\n\n"), body, F.lit("\n")).alias("block"))


def covers(slugs: DataFrame, representatives: DataFrame, areas: DataFrame, names: DataFrame,
           labels: DataFrame) -> DataFrame:
    """Cover fields of every pack.

    ``slugs`` is the recipient list (slug, nom, prenom); a representative's
    cover uses the first representatives row with that name by (department,
    district).  ``names`` holds the commune names per postal code and
    ``labels`` the department labels.
    """
    first = (representatives.groupBy("nom", "prenom")
             .agg(F.min(F.struct("code_dpt", "code_circ", "sexe")).alias("row")))
    reps = (slugs.select("slug", "nom", "prenom").join(first, ["nom", "prenom"], "left")
            .select(F.col("slug").alias("recipient"), F.lit("representative").alias("kind"),
                    F.when(F.col("row").isNull(), F.lit(None).cast("string"))
                    .when(F.col("row.sexe") == "M", F.lit(MALE_FORM)).otherwise(F.lit(FEMALE_FORM)).alias("form"),
                    F.concat(F.col("prenom"), F.lit(" "), F.col("nom")).alias("name"),
                    F.lit(None).cast("string").alias("communes")))
    # Area keys are told apart by length alone; they may hold any character.
    kind = F.when(F.length("area") == 5, F.lit("postal_code")).otherwise(F.lit("department"))
    keyed = areas.select("area", kind.alias("kind"))
    postal = (keyed.filter(F.col("kind") == "postal_code")
              .join(names, F.col("area") == F.col("code_postal"), "left")
              .select(F.col("area").alias("recipient"), "kind", F.lit(None).cast("string").alias("form"),
                      F.col("area").alias("name"), "communes"))
    departments = (keyed.filter(F.col("kind") == "department")
                   .join(labels.select("area", "display"), "area", "left")
                   .select(F.col("area").alias("recipient"), "kind", F.lit(None).cast("string").alias("form"),
                           F.col("display").alias("name"), F.lit(None).cast("string").alias("communes")))
    return reps.unionByName(postal).unionByName(departments)


def _suffix(rank: Column) -> Column:
    return F.when(rank == 1, F.lit(FIRST_RANK_SUFFIX)).when(rank > 1, F.lit(OTHER_RANK_SUFFIX))


def participation_page(stats: DataFrame, rep_ranks: DataFrame, meetings: DataFrame) -> DataFrame:
    """Statistics shown in a representative's pack, for names with authors or documents."""
    first_rank = (rep_ranks.groupBy("nom", "prenom")
                  .agg(F.min(F.struct("dep", "circo", "rank_fr", "rank_dep")).alias("r"))
                  .select("nom", "prenom", F.col("r.rank_fr").alias("rank_fr"),
                          F.col("r.rank_dep").alias("rank_dep")))
    joined = (stats.join(meetings, ["nom", "prenom"], "left").join(first_rank, ["nom", "prenom"], "left")
              .withColumn("documents", F.coalesce("documents", F.lit(0)).cast("bigint"))
              .withColumn("meetings", F.coalesce("meetings", F.lit(0)).cast("bigint")))
    return (joined.filter((F.col("authors") > 0) | (F.col("documents") > 0))
            .select("nom", "prenom", F.col("authors").cast("bigint").alias("authors"),
                    F.col("rank_fr").cast("bigint").alias("rank_fr"),
                    F.col("rank_dep").cast("bigint").alias("rank_dep"),
                    _suffix(F.col("rank_fr")).alias("fr_suffix"), _suffix(F.col("rank_dep")).alias("dep_suffix"),
                    "documents", "meetings",
                    (F.col("documents") > 1).alias("documents_plural"),
                    (F.col("meetings") > 1).alias("meetings_plural")))


def reading_hours(selection: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents, minutes (floored per document) and hours per recipient."""
    minutes = documents.select("reference", text.reading_minutes(text.word_count(F.col("responses")))
                               .alias("minutes"))
    return (selection.select("nom", "prenom", "reference").join(minutes, "reference")
            .groupBy("nom", "prenom")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("minutes").cast("bigint").alias("minutes"))
            .withColumn("hours", F.floor(F.col("minutes") / 60).cast("bigint")))


def _of_theme(theme: str):
    """Element predicate for ``filter``; one argument, so Spark passes the element only."""
    return lambda item: item["theme"] == F.lit(theme)


def assemble(holdings: DataFrame, blocks: DataFrame, cover: DataFrame,
             statistics: DataFrame | None = None, quota: int = ledger_ops.QUOTA) -> DataFrame:
    """One document per recipient: cover, statistics, four chapters, reading time.

    ``holdings`` has (recipient, reference); ``blocks`` the rendered documents;
    ``cover`` (recipient, kind, form, name, communes); ``statistics`` an
    optional (recipient, text) page.  Chapters follow theme order and list
    documents by reference.
    """
    items = (holdings.select("recipient", "reference").distinct().join(blocks, "reference")
             .filter(F.col("theme").isin(*text.THEMES)))
    gathered = (items.groupBy("recipient")
                .agg(F.array_sort(F.collect_list(F.struct("theme", "reference", "block"))).alias("items"),
                     F.sum("minutes").alias("minutes"),
                     F.count(F.lit(1)).alias("documents"),
                     *[F.sum(F.when(F.col("theme") == t, 1).otherwise(0)).alias(f"_n{t}")
                       for t in text.THEMES]))
    chapters = [F.concat(F.lit(f"\\chapter{{"), F.lit(text.THEME_LABELS[t]), F.lit("}\n\n"),
                         F.coalesce(F.array_join(F.transform(F.filter("items", _of_theme(t)),
                                                             lambda i: i["block"]), "\n"), F.lit("")))
                for t in text.THEMES]
    complete = F.lit(True)
    for t in text.THEMES:
        complete = complete & (F.col(f"_n{t}") == quota)
    salutation = (F.when(F.col("form") == MALE_FORM, F.lit(SALUTATIONS[MALE_FORM]))
                  .when(F.col("form") == FEMALE_FORM, F.lit(SALUTATIONS[FEMALE_FORM])))
    title = F.concat_ws("\n", F.concat(F.lit("\\title{"), text.clean_text(F.col("name")), F.lit("}")),
                        F.when(salutation.isNotNull(), F.concat(F.lit("% "), salutation)),
                        F.when(F.col("communes").isNotNull(),
                               F.concat(F.lit("\\subtitle{"), text.clean_text(F.col("communes")), F.lit("}"))))
    stats_text = F.lit("") if statistics is None else F.coalesce(F.col("statistics"), F.lit(""))
    hours = F.floor(F.coalesce(F.col("minutes"), F.lit(0)) / 60).cast("bigint")
    closing = F.concat(F.lit("\\chapter*{Temps de lecture}\nEnviron "), hours.cast("string"),
                       F.lit(" heure(s) de lecture.\n"))
    packs = cover.join(gathered, "recipient", "left")
    if statistics is not None:
        packs = packs.join(statistics, "recipient", "left")
    return packs.select(
        "recipient", "kind",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        hours.alias("hours"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.concat_ws("\n\n", title, stats_text, *chapters, closing)
        .alias("pack"))


def statistics_text(page: DataFrame, slugs: DataFrame) -> DataFrame:
    """The statistics page of each representative as text, keyed by slug."""
    line_authors = F.concat(F.col("authors").cast("string"), F.lit(" contributeurs de la circonscription"))
    line_ranks = F.when(F.col("rank_fr").isNotNull(), F.concat(
        F.lit("rang national "), F.col("rank_fr").cast("string"), F.col("fr_suffix"),
        F.lit(", rang départemental "), F.col("rank_dep").cast("string"), F.col("dep_suffix")))
    line_docs = F.concat(F.col("documents").cast("string"),
                         F.when(F.col("documents_plural"), F.lit(" comptes rendus")).otherwise(F.lit(" compte rendu")),
                         F.lit(" de "), F.col("meetings").cast("string"),
                         F.when(F.col("meetings_plural"), F.lit(" réunions locales")).otherwise(F.lit(" réunion locale")))
    return (page.join(slugs.select("slug", "nom", "prenom"), ["nom", "prenom"])
            .select(F.col("slug").alias("recipient"),
                    F.concat_ws("\n\n", F.lit("\\chapter*{Participation}"), line_authors, line_ranks, line_docs)
                    .alias("statistics")))
