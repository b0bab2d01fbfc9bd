"""The trained language detector on short phrases and languages that it never saw."""

from __future__ import annotations

from pyspark.sql import functions as F

from postwash.functions.language import language_voter
from postwash.operators.clean import filter_language
from postwash.operators.language_detector import LanguageDetector, count_letters
from postwash.plans import models
from postwash.sources.tables import read_table

POLISH_AND_CZECH = ["Wczoraj poszedłem do sklepu i kupiłem chleb", "To jest bardzo dobry film polecam każdemu",
                    "Dnes jsem šel do obchodu a koupil chleba", "Je to velmi dobrý film doporučuji všem"]


def test_phrases_of_five_words(spark, data_root):
    tables = str(data_root / "sf0.1")
    found = models.detect_phrase_languages_job(spark, tables).join(
        read_table(spark, tables, "rated_texts").select("rating_id", "lang"), "rating_id")
    share = found.where("detected IS NOT NULL OR lang = 'en'").agg(F.avg((F.col("lang") == F.col("detected")).cast("int")))
    assert share.first()[0] >= 0.98
    assert found.agg(F.avg(F.col("detected").isNull().cast("int"))).first()[0] <= 0.1


def test_other_languages_are_not_english(spark, sf001):
    detector = LanguageDetector(count_letters(read_table(spark, sf001, "rated_texts")))
    texts = spark.createDataFrame([(t,) for t in [*POLISH_AND_CZECH, "merci beaucoup", "guten Morgen", "123", "", None,
                                                  "thank you so much"]], "text string")
    assert [row.text for row in filter_language(texts, detector=detector).collect()] == ["thank you so much"]
    assert detector.judge(["merci beaucoup", "guten Morgen", None, "!?"]) == ["fr", "de", None, None]
    vote = language_voter()
    assert not any(vote(text) == "en" for text in POLISH_AND_CZECH)
    assert vote("We heard a symphony by Dvořák and it was the best of the whole evening") == "en"


def test_nothing_learned(spark, sf001):
    detector = LanguageDetector(count_letters(read_table(spark, sf001, "rated_texts").limit(0)))
    assert detector.judge(["text"]) == [None]
