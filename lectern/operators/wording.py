"""Wording of answers: passages that several authors share, and words that single districts prefer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import text
from lectern.operators.participation import attributed
from lectern.session import bounded_broadcast, materialize

# A passage is this many consecutive words of one answer.
PASSAGE_WORDS = 20
KEY_WORDS = 20


def answer_words() -> Column:
    """The words of every answer of a contribution, as one array for each."""
    return F.transform(F.filter("responses.formatted_value", lambda v: v.isNotNull()), text.plain_words)


def copied_passages(latest: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Documents that share a passage with another author.

    Gives all words of the document, those that lie in a shared passage, and the
    greatest number of authors who hold one and the same passage of it.
    Every passage travels once to its equals and back to its document, so it,
    its document and its author are hashes on the way.  A row without an author
    adds none, but its own copied words are found.
    """
    answers = latest.where("id IS NOT NULL").select(
        F.xxhash64("id").alias("document"), F.when(F.col("author_id").isNotNull(), F.xxhash64("author_id")).alias("author"),
        F.posexplode(answer_words()).alias("answer", "words")).where(F.size("words") >= length)

    def passage(at: Column) -> Column:
        words = F.slice("words", at, F.lit(length))
        return F.struct(at.alias("at"), F.xxhash64(words).alias("h1"), F.hash(words).alias("h2"))

    passages = answers.select("document", "author", "answer", F.inline(
        F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), passage)))
    # Authors in order are numbered, so that the last number is how many there are.
    equal = Window.partitionBy("h1", "h2")
    number = F.dense_rank().over(equal.orderBy(F.col("author").asc_nulls_last()))
    found = passages.withColumn("number", F.when(F.col("author").isNotNull(), number)).withColumn(
        "authors", F.max("number").over(equal)).where("authors > 1").select("document", "answer", "at", "authors")
    # Each passage covers its words up to the start of the next one.
    following = F.lead("at").over(Window.partitionBy("document", "answer").orderBy("at"))
    copied = found.withColumn("covered", F.least(F.coalesce(following - F.col("at"), F.lit(length)), F.lit(length))).groupBy(
        "document").agg(F.sum("covered").alias("copied"), F.max("authors").cast("bigint").alias("authors"))
    words = F.aggregate(F.transform(answer_words(), F.size), F.lit(0).cast("bigint"), lambda total, n: total + n)
    return latest.where("id IS NOT NULL").select("id", "reference", words.alias("words"), F.xxhash64("id").alias("document")).join(
        copied, "document").select("id", "reference", "words", "copied", "authors")


def district_key_words(latest: DataFrame, bridge_rows: DataFrame, top: int = KEY_WORDS) -> DataFrame:
    """The words that most exceed, in each district, what the whole nation's use of them lets expect.

    A document uses a word or doesn't.  Words are counted once per postal code,
    as every document has one code; districts and the nation add up these
    counts.  The score is the word's part of the log-likelihood ratio.
    """
    used = materialize(latest.select("author_zip_code", F.explode(F.array_distinct(F.flatten(answer_words()))).alias("word")).groupBy(
        "author_zip_code", "word").agg(F.count("*").alias("used")))
    documents = latest.groupBy("author_zip_code").agg(F.count("*").alias("documents"))
    total = F.lit(documents.agg(F.sum("documents")).first()[0] or 0)
    links, district = bridge_rows.select("dep", "circo", "code_postal").distinct(), ["dep", "circo"]
    sizes = attributed(documents, links).groupBy(*district).agg(F.sum("documents").alias("documents"))
    national = used.groupBy("word").agg(F.sum("used").alias("national_used"))
    local = attributed(used, links).groupBy(*district, "word").agg(F.sum("used").alias("used"))
    expected = F.col("national_used") * F.col("documents") / total
    score = F.col("used") * F.log(F.col("used") / expected) - (F.col("used") - expected)
    above = F.col("used") * total > F.col("national_used") * F.col("documents")
    order = Window.partitionBy(*district).orderBy(F.desc("score"), "word")
    return local.join(national, "word").join(bounded_broadcast(sizes), district).where(above).withColumn("score", score).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select(*district, "rank", "word", "used", "national_used", "score")
