"""Comparison of the CSV and the JSON exports of the same documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import bounded_broadcast
from lectern.sources.csv_records import contribution_documents, missing_fields

COMPARED = ("reference", "title", "published_at", "author_id", "author_type", "author_zip_code", "answers")


def _answers(answers: Column) -> Column:
    """A digest of the answers that hold text, in order, with their questions."""
    given = F.filter(answers, lambda a: F.coalesce(a["formatted_value"], F.lit("")) != "")
    return F.sha2(F.to_json(F.transform(F.coalesce(given, F.array()), lambda a: F.struct(
        F.coalesce(a["question_title"], F.lit("")).alias("q"), a["formatted_value"].alias("a")))), 256)


def _values(rows: DataFrame, answers: Column, lacking: Column, is_csv: bool) -> DataFrame:
    """One row per document and field that its file has; number -1 stands for the document itself."""
    fields = [F.struct(F.lit(i).alias("field"), F.coalesce(_answers(answers) if name == "answers" else F.col(name), F.lit("")).alias("value"))
              for i, name in enumerate(COMPARED)]
    present = [F.when(~F.array_contains(lacking, name), field) for name, field in zip(COMPARED, fields)]
    itself = F.struct(F.lit(-1).alias("field"), F.lit("").alias("value"))
    return rows.where("id IS NOT NULL").select("id", F.inline(F.array_compact(F.array(itself, *present)))).select(
        "id", "field", "value", F.lit(is_csv).alias("csv"), F.lit(not is_csv).alias("json"))


def reconcile(records: DataFrame, contributions: DataFrame) -> DataFrame:
    """Every document id of either export: where it is found, and which fields differ.

    A field differs if no CSV record of the document equals any of its stored
    rows in it.  Fields that a CSV file has no column for are not compared.
    Equal values meet by grouping, so repeated rows cost nothing and a document
    with very many versions is never gathered in one place.
    """
    csv = contribution_documents(records).join(bounded_broadcast(missing_fields(records)), "file_name")
    values = _values(csv, F.col("answers"), F.col("lacking"), True).unionByName(
        _values(contributions, F.col("responses"), F.array().cast("array<string>"), False))
    either = [F.bool_or("csv").alias("csv"), F.bool_or("json").alias("json")]
    fields = values.groupBy("id", "field", "value").agg(*either).groupBy("id", "field").agg(
        *either, F.bool_or(F.col("csv") & F.col("json")).alias("equal"))
    different = F.when(F.col("csv") & F.col("json") & ~F.col("equal"), F.col("field"))
    names = F.array(*map(F.lit, COMPARED))
    documents = fields.groupBy("id").agg(*either, F.transform(
        F.array_sort(F.collect_list(different)), lambda i: F.get(names, i)).alias("fields"))
    status = (F.when(~F.col("json"), "csv_only").when(~F.col("csv"), "json_only")
              .when(F.size("fields") > 0, "different").otherwise("same"))
    return documents.select("id", status.alias("status"), "fields")
