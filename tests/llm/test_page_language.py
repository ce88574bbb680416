"""Languages of pages made up for the test."""

import pytest

from questline.llm.page_language import language_models, page_languages_by_evidence, visible_text

TEXTS = {
    "en": "the house by the river was sold when the old owner moved to the city with his two sons",
    "fr": "la maison près de la rivière a été vendue quand le vieux propriétaire est allé à la ville",
    "de": "das haus am fluss wurde verkauft als der alte besitzer mit seinen söhnen in die stadt zog",
}


@pytest.fixture(scope="module")
def models(spark):
    return language_models(spark.createDataFrame([*TEXTS.items(), ("en", None), (None, "x")], "lang string, text string"))


def pages(spark, rows):
    return spark.createDataFrame([(k, *row, "mine", 7) for k, row in enumerate(rows)],
                                 "page_id long, url string, html string, host string, by_text int")


def test_evidence_is_fused_and_clashing_columns_stay(spark, models):
    rows = [("http://a.fr/1", f'<html lang="fr"><p>{TEXTS["fr"]}')] * 12 + [
        ("http://a.fr/2", "<p></p>"), ("http://a.fr/3", None), (None, f"<p>{TEXTS['de']}"),
        ("http://a.fr/4", f'<html lang="fr"><p>{TEXTS["en"]}'), ("http://b.com/", "")]
    found = page_languages_by_evidence(pages(spark, rows), *models).orderBy("page_id").collect()
    assert [r.lang for r in found[:16]] == ["fr"] * 14 + ["de", "en"]
    assert {(r.host, r.by_text) for r in found} == {("mine", 7)} and len(found) == len(rows)
    assert all(0 < r.probability <= 1 for r in found)


def test_long_foreign_texts_stand_against_a_large_host(spark, models):
    rows = [("http://a.fr/", f'<html lang="fr"><p>{TEXTS["fr"]}')] * 3000 + [
        ("http://a.fr/", f'<html lang="fr"><p>{TEXTS["de"]} {TEXTS["de"]}')]
    found = page_languages_by_evidence(pages(spark, rows), *models)
    assert [r.page_id for r in found.where("lang = 'de'").collect()] == [3000]


def test_character_references_are_decoded():
    assert visible_text("<p>caf&eacute; &amp; th&#233;</p>").split() == ["café", "&", "thé"]


def test_empty_tables_and_no_models(spark, models):
    none = pages(spark, [("http://a.fr/", "x")])
    assert page_languages_by_evidence(none.limit(0), *models).collect() == []
    assert page_languages_by_evidence(none, [], models[1]).first().lang is None
