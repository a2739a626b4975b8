"""Small cases: pools larger than the quota, repeated JSON keys, accents, odd keys and deep pages."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from lectern.functions.identity import strip_accents
from lectern.operators import packs, sampling
from lectern.sources import feed, listing


def test_areas_draw_from_their_department_s_whole_pool(spark):
    pool = spark.range(5000).select(F.concat(F.lit("1-"), "id").alias("reference"), F.lit("1").alias("theme"),
                                    F.lit("75999").alias("author_zip_code"))
    areas = spark.range(300).select(
        F.format_string("75%03d", "id").alias("code_postal"), F.lit("75056").alias("code_commune_insee"))
    none = spark.createDataFrame([], "reference string, nom string, prenom string, run_id string")
    contributions = pool.select("reference", "author_zip_code", F.col("reference").alias("id"))
    picks = sampling.area_selection(spark, contributions, areas, none, eligible_refs=pool).where(
        "tier = 'parent'").collect()
    assert len({p.reference for p in picks}) > 3000
    assert len({(p.area, p.reference) for p in picks}) == len(picks)
    assert set(Counter(p.area for p in picks).values()) == {25}


def test_repeated_json_keys_are_accepted(spark):
    # Made up for the test: both repeat a key, one of them inside an ignored value.
    bodies = ['{"id":"a","reference":"1-1","x":1,"x":2}',
              '{"id":"b","reference":"1-2","responses":[{"questionId":"q","value":{"k":1,"k":2}}]}']
    lines = spark.createDataFrame([("f", i, b, datetime(2019, 1, 1)) for i, b in enumerate(bodies)],
                                  "file_name string, line_no bigint, body string, received_at timestamp")
    assert sorted(r.id for r in feed.feed_documents(lines).collect()) == ["a", "b"]


def test_all_accented_latin_letters_lose_their_accents(spark):
    df = spark.createDataFrame([("ğțľģñ e\u0301Ø",)], "n string")
    assert df.select(strip_accents(F.col("n"))).first()[0] == "gtlgn eO"


def test_area_key_with_a_comma_has_a_cover(spark):
    empty = spark.createDataFrame([], "slug string, nom string, prenom string")
    reps = spark.createDataFrame([], "nom string, prenom string, code_dpt string, code_circ string, sexe string")
    areas = spark.createDataFrame([("75,01",)], "area string")
    names = spark.createDataFrame([], "code_postal string, communes string")
    labels = spark.createDataFrame([], "area string, display string")
    assert [r.recipient for r in packs.covers(empty, reps, areas, names, labels).collect()] == ["75,01"]


def test_deeply_nested_page():
    page = "<p>" * 3000 + ("<div class=ligne><i class=cellule>75001</i><i class=cellule></i>"
                           "<i class=cellule><a href=x>r</a></i><i class=cellule>o</i></div>")
    assert [row[5] for row in listing.page_links(1, page)] == ["x"]
