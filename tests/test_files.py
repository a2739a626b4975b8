"""Original file formats read back into the stored layouts."""

import json
import tempfile

from lectern.sources import exports, feed, files


def write(text: str, name: str, encoding: str = "utf-8") -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/{name}", "w", encoding=encoding) as handle:
        handle.write(text)
    return f"{folder}/{name}"


def test_district_csv_keeps_codes_as_text(spark):
    # Made-up district rows for the test.
    path = write("code_dpt,nom_dpt,code_commune,nom_commune,code_circ_legislative,code_canton,nom_canton\n"
                 '1,Ain,4,"Ambérieu, en ""Bugey""",5,02,Canton\n2A,Corse,004,Ajaccio,1,,\n', "circo.csv")
    rows = [tuple(r) for r in files.read_district_csv(spark, path).collect()]
    assert rows == [("1", "Ain", "4", 'Ambérieu, en "Bugey"', "5", "02", "Canton"),
                    ("2A", "Corse", "004", "Ajaccio", "1", None, None)]


def test_register_latin1_skips_preamble(spark):
    # Made-up register for the test, in Latin-1 with a preamble line.
    text = ("Liste des députés\n"
            "Département\tLibellé\tCirconscription\tLibellé\tNom\tPrénom\tSexe\tNaissance\tCSP\tLibellé CSP\n"
            "01\tAin\t01\t1re\tDE LA RIVE\tAnne-Hélène\tF\t01/01/1970\t23\tX\n")
    path = write(text, "deputes.tsv", "iso-8859-1")
    rows = files.read_register(spark, path).select("code_dpt", "code_circ", "nom", "prenom", "sexe").collect()
    assert [tuple(r) for r in rows] == [("01", "01", "DE LA RIVE", "Anne-Hélène", "F")]


def test_geojson_points(spark):
    # Made-up feature collection for the test.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code_commune_insee": "75111", "nom_de_la_commune": "PARIS 11",
                                           "code_postal": "75011", "libelle_d_acheminement": "PARIS"},
         "geometry": {"type": "Point", "coordinates": [2.38, 48.86]}},
        {"type": "Feature", "properties": {"code_commune_insee": "01004", "nom_de_la_commune": "AMBERIEU",
                                           "code_postal": "01500", "libelle_d_acheminement": "AMBERIEU"},
         "geometry": None}]}
    path = write(json.dumps(doc), "cp.geojson")
    rows = files.read_geojson_points(spark, path).collect()
    assert [(r.code_postal, r.geometry.coordinates if r.geometry else None) for r in rows] == [
        ("75011", [2.38, 48.86]), ("01500", None)]


def test_json_lines_parse_like_the_feed(spark):
    # Made-up export lines for the test: a document, an array, a broken line.
    lines = [json.dumps({"id": "a", "reference": "1-1", "responses": [{"questionTitle": "q", "value": {"x": 1},
                                                                         "formattedValue": "oui"}]}),
             json.dumps([{"id": "b", "reference": "2-2"}, {"id": 3, "reference": "2-3"}]),
             "{broken"]
    path = write("\n".join(lines) + "\n", "export.json")
    docs = feed.parsed_documents(exports.read_json_values(spark, path)).collect()
    assert sorted((d.id, d.reference, d.line_no) for d in docs) == [("a", "1-1", 1), ("b", "2-2", 2)]
    reasons = sorted((r.line_no, r.reason) for r in feed.quarantine(exports.read_json_values(spark, path)).collect())
    assert reasons == [(2, "missing_id"), (3, "invalid_json")]
