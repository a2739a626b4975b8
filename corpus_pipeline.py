"""From raw documents to packed training sequences.

Five stages, each a function of (spark, documents, folder of the stored
tables).  ``run`` writes every stage's result to the shared folder and reads it
back for the next one, so a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import flow, mixing, packing, personal, quality, similar
from lectern.llm.jobs import tokenizer_file
from lectern.session import scratch_path
from lectern.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are long enough, not repetitive and not outliers of their source."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The same documents with addresses, numbers and credentials replaced by their kind."""
    return personal.redact_documents(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document once, and those of small sources again until sources are balanced."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_texts(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, base: str) -> list[DataFrame]:
    """The stored documents and what each stage made of them, as written to the shared folder."""
    tables, folder = [read_table(spark, base, "documents")], scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, tables[-1], base).write.parquet(f"{folder}/{number}")
        tables.append(spark.read.parquet(f"{folder}/{number}"))
    return tables


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    return run_stages(spark, base)[-1]


def source_report(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages and tell how many documents and tokens of each source and language every stage keeps."""
    *texts, packed = run_stages(spark, base)
    counts = [flow.stage_counts(docs, tokenizer_file()) for docs in texts]
    return flow.follow(["documents", *(name for name, _ in STAGES)], [*counts, flow.packed_counts(packed, texts[-1])])
