"""Hand-worked cases of the text, code and name expressions."""

import pytest
from pyspark.sql import functions as F

from lectern.functions import codes, text
from lectern.functions.identity import derive_email


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw, cleaned", [
    ("", ""),
    (None, ""),
    ("a", "a"),
    ("l’école", "L'école"),
    ("cœur à 5 €", "Cur à 5 "),
    ("un\ndeux", "Undeux"),
    ("x^2", "X 2"),
    ("50% de_plus", "50\\% de\\_plus"),
    ("a&amp;b", "A \\\\\\& b"),
    ("a&gt;b", "A > b"),
    ("«oui»", " \\og oui \\fg "),
    ("oui , non .", "Oui, non."),
    ("ßa", "SSa"),
    ("tab\there 😀 ok", "Tabhere  ok"),
    ("{x}~#$", "\\{x\\}\\~\\#\\$"),
])
def test_clean_text(spark, raw, cleaned):
    assert one(spark, text.clean_text, raw) == cleaned


@pytest.mark.parametrize("answers, words", [
    (["oui"], 11),
    (["été 2019"], 12),
    (["   "], 10),
    ([None, ""], 0),
    ([], 0),
])
def test_word_count(spark, answers, words):
    rows = [{"question_title": "q", "formatted_value": a, "question_id": "x"} for a in answers]
    df = spark.createDataFrame(
        [(rows,)], "r array<struct<question_id:string,question_title:string,formatted_value:string>>")
    assert df.select(text.word_count(F.col("r"))).first()[0] == words


@pytest.mark.parametrize("words, minutes, label", [
    (149, 0, "moins de 1"), (150, 1, "moins de 1"), (151, 1, "1"), (300, 2, "2")])
def test_reading_minutes(spark, words, minutes, label):
    row = spark.createDataFrame([(words,)], "w bigint").select(
        text.reading_minutes(F.col("w")), text.reading_label(F.col("w"))).first()
    assert (row[0], row[1]) == (minutes, label)


@pytest.mark.parametrize("question, value, kind", [
    ("x" * 24, "oui", "bare"),
    ("x" * 25, "OUI", "yes_no"),
    ("x" * 25, "oui ", "free_text"),
    ("Si oui, de quelle manière ?", "non", "bare"),
    (None, "non", "bare"),
])
def test_answer_kind(spark, question, value, kind):
    df = spark.createDataFrame([(question, value)], "q string, v string")
    assert df.select(text.answer_kind(F.col("q"), F.col("v"))).first()[0] == kind


@pytest.mark.parametrize("value, has", [("\t\n  ", False), ("", False), (None, False), (" a", True)])
def test_has_text(spark, value, has):
    assert bool(one(spark, text.has_text, value)) is has


@pytest.mark.parametrize("dep, commune, circo, want", [
    ("1", "4", "5", ("01", "01004", "05")),
    ("2A", "4", "1", ("2A", "2A004", "01")),
    ("971", "12", "1", ("71", "71012", "01")),
    (None, "4", "1", (None, None, "01")),
])
def test_keep_right(spark, dep, commune, circo, want):
    df = spark.createDataFrame([(dep, commune, circo)], "d string, c string, k string")
    d = codes.keep_right(F.col("d"), 2)
    row = df.select(d, F.concat(d, codes.keep_right(F.col("c"), 3)), codes.keep_right(F.col("k"), 2)).first()
    assert tuple(row) == want


@pytest.mark.parametrize("postal, commune", [
    ("13016", "13055"), ("13017", "X"), ("69009", "69123"), ("75116", "75056"), (None, "X")])
def test_fold_city_commune(spark, postal, commune):
    df = spark.createDataFrame([(postal, "X")], "p string, c string")
    assert df.select(codes.fold_city_commune(F.col("p"), F.col("c"))).first()[0] == commune


@pytest.mark.parametrize("code, want", [("ZA101", "97101"), ("ZN801", "98801"), ("ZS001", "97001"),
                                        ("ZX500", "98500"), ("01004", "01004")])
def test_remap_overseas(spark, code, want):
    assert one(spark, codes.remap_overseas, code) == want


@pytest.mark.parametrize("code, parent", [("75011", "75"), ("97400", "974"), ("20", "20"),
                                          ("98800", "988"), ("971", "971")])
def test_parent_area(spark, code, parent):
    assert one(spark, codes.parent_area, code) == parent


@pytest.mark.parametrize("code, outside", [("00000", True), ("97100", True), ("99999", True), ("", True),
                                           ("01000", False), ("97", False), (None, None)])
def test_outside_mainland(spark, code, outside):
    assert one(spark, codes.outside_mainland, code) is outside


def test_slug_and_email(spark):
    df = spark.createDataFrame([("DE LA RIVE", "Anne-Hélène"), ("CŒUR", "Zoë")], "n string, p string")
    rows = df.select(codes.recipient_slug(F.col("n"), F.col("p")),
                     derive_email(F.col("p"), F.col("n"), "domain")).collect()
    assert tuple(rows[0]) == ("DE_LA_RIVE,Anne-Hélène", "anne-helene.delarive@domain")
    assert tuple(rows[1]) == ("CŒUR,Zoë", "zoe.coeur@domain")


def test_slug_names_round_trip(spark):
    df = spark.createDataFrame([("DE LA RIVE", "Anne Marie")], "n string, p string")
    slug = codes.recipient_slug(F.col("n"), F.col("p"))
    nom, prenom = codes.slug_names(slug)
    assert tuple(df.select(nom, prenom).first()) == ("DE LA RIVE", "Anne Marie")
