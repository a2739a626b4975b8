"""Raw JSON export lines of contribution documents.

Each body is parsed once into Spark's VARIANT type, which keeps the JSON
value types, so checks such as "the id is a string" are exact and run in the
JVM.  A body may hold one document or an array of documents; unusable lines
and documents are kept aside with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import text

LINE_STATUSES = ("empty", "invalid_json", "not_document")
DOCUMENT_STATUSES = ("missing_id", "missing_reference", "ok")

# Document keys and the column each one feeds.
DOCUMENT_FIELDS = {
    "id": "id",
    "reference": "reference",
    "title": "title",
    "created_at": "createdAt",
    "published_at": "publishedAt",
    "updated_at": "updatedAt",
    "trashed_status": "trashedStatus",
    "author_id": "authorId",
    "author_type": "authorType",
    "author_zip_code": "authorZipCode",
}
ANSWER_FIELDS = {"question_id": "questionId", "question_title": "questionTitle",
                 "formatted_value": "formattedValue"}

FEED_COLUMNS = ("file_name", "line_no", "position", "id", "reference", "title", "published_at",
                "updated_at", "author_id", "author_type", "author_zip_code", "responses")


def _is_object(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit("STRING"),
                      F.lit(False))


def _get(v: Column, key: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{key}", type_)


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let JSON objects repeat a key (the last value counts) in expressions built meanwhile."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every line with its status (NULL when it holds documents) and documents."""
    with repeated_keys_allowed(feed.sparkSession):
        feed = feed.select("file_name", "line_no", "received_at", "body", F.try_parse_json("body").alias("_value"))
    value = F.col("_value")
    is_array = F.startswith(F.schema_of_variant(value), F.lit("ARRAY"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    line_status = (F.when(~text.has_text(F.col("body")), F.lit("empty"))
                   .when(value.isNull(), F.lit("invalid_json"))
                   .when(_is_object(value), F.lit(None).cast("string"))
                   .when(is_array & F.forall(elements, _is_object), F.lit(None).cast("string"))
                   .otherwise(F.lit("not_document")))
    documents = F.when(_is_object(value), F.array(value)).otherwise(elements)
    return feed.select("file_name", "line_no", "received_at",
                       line_status.alias("line_status"),
                       F.when(line_status.isNull(), documents).alias("documents"))


def document_rows(feed: DataFrame) -> DataFrame:
    """One row per document, plus one row per unusable line, from one parse.

    ``status`` is the line status for unusable lines, else the document's.
    """
    lines = classify_lines(feed)
    rows = lines.select("file_name", "line_no", "received_at", "line_status",
                        F.posexplode_outer("documents").alias("position", "doc"))
    doc = F.col("doc")
    doc_status = (F.when(doc.isNull(), F.lit(None).cast("string"))
                  .when(~_is_string(doc, "$.id"), F.lit("missing_id"))
                  .when(~_is_string(doc, "$.reference"), F.lit("missing_reference"))
                  .otherwise(F.lit("ok")))
    answers = F.transform(
        F.try_variant_get(doc, "$.responses", "array<variant>"),
        lambda r: F.struct(*[_get(r, key).alias(name) for name, key in ANSWER_FIELDS.items()]))
    return (rows.select(
                "file_name", "line_no", F.col("position").cast("int").alias("position"), "received_at",
                F.coalesce(F.col("line_status"), doc_status).alias("status"),
                F.col("line_status").isNotNull().alias("is_line"),
                *[_get(doc, key).alias(name) for name, key in DOCUMENT_FIELDS.items()],
                F.coalesce(_get(doc, "trashed", "boolean"), F.lit(False)).alias("trashed"),
                answers.alias("responses"))
            .filter(F.col("status").isNotNull()))


def feed_documents(feed: DataFrame) -> DataFrame:
    """Usable documents with every field, in the order they were delivered."""
    return document_rows(feed).filter(F.col("status") == "ok").drop("is_line", "status")


def parsed_documents(feed: DataFrame) -> DataFrame:
    """Usable documents in the stored layout of the feed table."""
    answers = F.transform("responses", lambda r: F.struct(
        r["question_title"].alias("question_title"), r["formatted_value"].alias("formatted_value")))
    return feed_documents(feed).select(*[answers.alias("responses") if c == "responses" else F.col(c)
                                         for c in FEED_COLUMNS])


def quarantine(feed: DataFrame) -> DataFrame:
    """Unusable lines and documents with file, line, position and reason."""
    return (document_rows(feed).filter(F.col("status") != "ok")
            .select("file_name", "line_no",
                    F.when(~F.col("is_line"), F.col("position")).alias("position"),
                    F.col("status").alias("reason")))


def validation_report(feed: DataFrame) -> DataFrame:
    """Lines and documents per file and status."""
    return (document_rows(feed)
            .groupBy("file_name", "status")
            .agg(F.count_distinct("line_no").alias("lines"),
                 F.sum(F.when(F.col("is_line"), 0).otherwise(1)).cast("bigint").alias("documents")))
