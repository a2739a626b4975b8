"""CSV export records: one CSV record per row, header first in every file.

Records are split by one regular expression evaluated in the JVM, so the
work stays in generated code; columns are then found by name in each file's
own header, because every export orders its columns differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import bounded_broadcast

# One field followed by its separator: a quoted field (doubled quotes inside,
# commas and newlines allowed) or a run of non-comma characters.  Possessive
# quantifiers keep the matcher from backtracking on very long fields.
FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
HEADER_RECORD = 1
AUTHOR_COLUMNS = {"author_id": "authorId", "author_type": "authorType",
                  "author_zip_code": "authorZipCode"}


def split_record(record: Column) -> Column:
    """Fields of one CSV record as an array; an empty field is NULL."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        value = F.when(quoted, F.replace(field.substr(F.lit(2), F.length(field) - 2),
                                         F.lit('""'), F.lit('"'))).otherwise(field)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def columns_by_header(records: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """Pick columns by header name in every file; a missing column is NULL.

    ``wanted`` maps output names to header names.  Headers are one row per
    file and are broadcast after a size check.
    """
    headers = (records.filter(F.col("record_no") == HEADER_RECORD)
               .select("file_name", split_record(F.col("record")).alias("header")))
    positions = headers.select(
        "file_name",
        *[F.array_position("header", F.lit(name)).cast("int").alias(f"_pos_{out}")
          for out, name in wanted.items()])
    data = (records.filter(F.col("record_no") != HEADER_RECORD)
            .select("file_name", "record_no", split_record(F.col("record")).alias("fields")))
    joined = data.join(bounded_broadcast(positions), "file_name")
    picks = [F.when(F.col(f"_pos_{out}") > 0, F.try_element_at("fields", F.col(f"_pos_{out}")))
             .alias(out) for out in wanted]
    return joined.select("file_name", "record_no", *picks)


# Columns of a contribution in the CSV exports; every other one is a question,
# but for those that the exports repeat for administration.
CONTRIBUTION_FIELDS = {"id": "id", "reference": "reference", "title": "title", "published_at": "publishedAt",
                       "author_id": "authorId", "author_type": "authorType", "author_zip_code": "authorZipCode"}
SKIPPED_FIELDS = ("createdAt", "updatedAt", "trashed", "trashedStatus")


def contribution_documents(records: DataFrame) -> DataFrame:
    """Contributions with their answers in the order of their file's header, one row per record."""
    headers = (records.filter(F.col("record_no") == HEADER_RECORD)
               .select("file_name", split_record(F.col("record")).alias("header")))
    rows = (records.filter((F.col("record_no") != HEADER_RECORD) & (F.col("record") != ""))
            .select("file_name", split_record(F.col("record")).alias("fields"))
            .join(bounded_broadcast(headers), "file_name"))

    def field(name: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.when(at > 0, F.get("fields", at - 1))

    known = F.array(*[F.lit(name) for name in (*CONTRIBUTION_FIELDS.values(), *SKIPPED_FIELDS)])
    answers = F.transform("header", lambda name, i: F.struct(
        name.alias("question_title"), F.get(F.col("fields"), i).alias("formatted_value")))
    questions = F.filter(answers, lambda a: a["question_title"].isNull() | ~F.array_contains(known, a["question_title"]))
    return rows.select("file_name", *[field(name).alias(out) for out, name in CONTRIBUTION_FIELDS.items()],
                       questions.alias("answers"))


def missing_fields(records: DataFrame) -> DataFrame:
    """The contribution fields that each file has no column for; ``answers`` if it asks no question."""
    header = split_record(F.col("record"))
    known = F.array(*[F.lit(name) for name in (*CONTRIBUTION_FIELDS.values(), *SKIPPED_FIELDS)])
    lacking = [F.when(~F.array_contains(F.array_compact("header"), name), F.lit(out)) for out, name in CONTRIBUTION_FIELDS.items()]
    no_question = F.when(F.forall("header", lambda name: F.array_contains(known, name)), F.lit("answers"))
    return records.where(F.col("record_no") == HEADER_RECORD).select("file_name", header.alias("header")).select(
        "file_name", F.array_compact(F.array(*lacking, no_question)).alias("lacking"))


def author_list(records: DataFrame) -> DataFrame:
    """Each distinct (author id, type, postal code) over every export file."""
    return columns_by_header(records, AUTHOR_COLUMNS).select(*AUTHOR_COLUMNS).distinct()
