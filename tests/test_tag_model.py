"""The tag suggester: held-out accuracy and coverage of untagged answers."""

from pyspark.sql import functions as F

from lectern.operators import annotations
from lectern.plans import reports
from lectern.tables import read_table


def test_held_out_accuracy_beats_the_majority_tag(spark, sf1):
    rows = annotations.training_answers(read_table(spark, sf1, "annotations"),
                                        annotations.answers(read_table(spark, sf1, "contributions")))
    held_out = F.abs(F.xxhash64("reference")) % 5 == 0
    train, test = rows.filter(~held_out), rows.filter(held_out)
    predicted = annotations.fit_tag_model(train)(test)
    accuracy = predicted.select(F.avg((F.col("tag") == F.col("suggested_tag")).cast("double"))).first()[0]
    majority = train.groupBy("tag").count().orderBy(F.desc("count"), "tag").first()["tag"]
    baseline = test.select(F.avg((F.col("tag") == majority).cast("double"))).first()[0]
    assert test.count() > 200
    assert accuracy >= 2 * baseline and accuracy > 0.15


def test_suggestions_cover_only_untagged_answers(spark, sf01):
    suggested = reports.annotation_tag_model(spark, sf01)
    tagged = read_table(spark, sf01, "annotations").select(F.col("ref").alias("reference"), "question")
    assert suggested.join(tagged, ["reference", "question"], "left_semi").count() == 0
    assert suggested.filter(F.col("suggested_tag").isNull()).count() == 0
    assert suggested.count() > 0
