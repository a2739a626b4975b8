"""Jobs over the stored corpus tables: each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    divergence, katz, licences, mixing, neighbours, packing, personal, pieces, quality, resampling, similar, urls, vector_copies)
from lectern.tables import read_table

# Longest text, in tokens, that fits a training context of the usual size.
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = pieces.count_tokens(read_table(spark, base, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers, or more."""
    return personal.span_digest(read_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to train on."""
    return quality.document_quality(read_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_texts(read_table(spark, base, "documents"), tokenizer_file())


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order, so that sources are balanced."""
    return mixing.mixture_plan(read_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return urls.judge_urls(read_table(spark, base, "pages"), urls.default_rules(spark))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences that documents state, with the sentences that state them."""
    return licences.find_licences(read_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return similar.similar_groups(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, base, "documents")
    return katz.score(docs, ~katz.held_out("doc_id")).withColumn("held_out", katz.held_out("doc_id"))


def importance_draw(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's."""
    return resampling.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words are from its language's other sources, and its most telling terms."""
    return divergence.divergence(read_table(spark, base, "documents"))


def vector_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more, and which one of each stays."""
    return vector_copies.near_groups(read_table(spark, base, "embeddings"))
