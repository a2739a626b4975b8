"""Annotations: tags given by annotators to answers, and a tag suggester."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import text
from lectern.operators import contributions as contrib_ops
from lectern.operators.ledger import existing_references

# Size of the hashed vocabulary of the tag model.
TAG_MODEL_FEATURES = 1 << 16
TOKEN_PATTERN = "(?U)[^\\w]+"


def annotation_table(annotations: DataFrame) -> DataFrame:
    return annotations.select("theme", "ref", "question", "tag",
                              F.col("annotateur").cast("int").alias("annotateur"),
                              F.col("poids").cast("double").alias("poids"))


def tag_summary(annotations: DataFrame, contributions: DataFrame) -> DataFrame:
    wanted = annotations.select(F.col("ref").alias("reference"))
    refs = existing_references(contributions, wanted).select(F.col("reference").alias("_ref"))
    flagged = annotations.join(refs, F.col("ref") == F.col("_ref"), "left")
    return (flagged.groupBy("theme", "tag")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("ref").alias("refs"),
                 F.count_distinct("_ref").alias("matched_refs"),
                 F.count_distinct("annotateur").alias("annotators"),
                 F.sum("poids").alias("weight")))


def answers(contributions: DataFrame) -> DataFrame:
    """Every answer holding text of the latest version of each document.

    ``features`` is the text the tag model reads: a theme marker, the
    question and the answer, since tags follow the theme and the question as
    much as the words of the answer.
    """
    latest = contrib_ops.latest_by(contributions, "id", {"reference": F.col("reference"),
                                                         "responses": F.col("responses")})
    rows = (latest.select("reference", F.explode("responses").alias("r"))
            .select("reference", F.col("r.question_title").alias("question"),
                    F.col("r.formatted_value").alias("answer"))
            .filter(text.has_text(F.col("answer")) & F.col("question").isNotNull()))
    marker = F.concat(F.lit("theme"), text.theme_of(F.col("reference")))
    return rows.withColumn("features_text", F.concat_ws(" ", marker, F.col("question"), F.col("answer")))


def training_answers(annotations: DataFrame, answer_rows: DataFrame) -> DataFrame:
    tagged = annotations.filter(F.col("tag").isNotNull()).select(
        F.col("ref").alias("reference"), "question", "tag")
    return tagged.join(answer_rows, ["reference", "question"])


def fit_tag_model(training: DataFrame):
    """Multinomial naive Bayes over hashed answer words, fitted with Spark ML.

    Returns a function that scores a DataFrame of (reference, question,
    answer) rows with a suggested tag and its probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
    from pyspark.ml.functions import vector_to_array

    labels = StringIndexer(inputCol="tag", outputCol="label", handleInvalid="skip").fit(training)
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="features_text", outputCol="_words", pattern=TOKEN_PATTERN),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=TAG_MODEL_FEATURES),
    ]).fit(training)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0,
                       modelType="multinomial").fit(featurize.transform(labels.transform(training)))
    back = IndexToString(inputCol="prediction", outputCol="suggested_tag", labels=labels.labels)

    def score(rows: DataFrame) -> DataFrame:
        scored = back.transform(bayes.transform(featurize.transform(rows)))
        keep = [c for c in rows.columns if c not in ("answer", "features_text")]
        return scored.select(*keep, "suggested_tag",
                             F.array_max(vector_to_array("probability")).alias("confidence"))

    return score


def tag_suggestions(annotations: DataFrame, contributions: DataFrame) -> DataFrame:
    """Suggested tag for every answer that no annotator tagged."""
    answer_rows = answers(contributions)
    training = training_answers(annotations, answer_rows)
    score = fit_tag_model(training)
    annotated = annotations.select(F.col("ref").alias("reference"), "question").distinct()
    untagged = answer_rows.join(annotated, ["reference", "question"], "left_anti")
    return score(untagged)


def agreement(annotations: DataFrame) -> DataFrame:
    """Whether the annotators of an answer gave it the same tags, for answers with at least two of them."""
    answer = ["ref", "question"]
    given = annotations.where("annotateur IS NOT NULL AND tag IS NOT NULL").select(*answer, "annotateur", "tag").distinct()
    people = given.groupBy(*answer).agg(F.count_distinct("annotateur").alias("annotators")).where("annotators >= 2")
    tags = given.groupBy(*answer, "tag").count().groupBy(*answer).agg(
        F.count("*").alias("tags"), F.sum("count").alias("given"), F.max("count").alias("most"))
    return people.join(tags, answer).select(
        *answer, "annotators", "tags",
        # All gave the same set if every annotator gave every tag.
        (F.col("given") == F.col("annotators") * F.col("tags")).alias("agree"),
        (F.col("most") / F.col("annotators")).alias("top_share"))
