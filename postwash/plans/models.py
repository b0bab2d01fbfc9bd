"""Model jobs: language detection, language profiles and sentiment models.

Held-out evaluation splits by text, not by id: a training row whose text also
appears in the held-out set is dropped, since the tables hold copies.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.functions.language import detect_language, is_english
from postwash.operators.clean import clean_fields, filter_language
from postwash.operators.language_detector import LanguageDetector, count_letters
from postwash.operators.language_profiles import detect_with_profiles, fit_language_profiles
from postwash.operators.sentiment_model import fit_sentiment_model, score_with_model
from postwash.plans.pipelines import route_posts_by_language
from postwash.plans.transforms import log
from postwash.schemas import POST_TOPIC
from postwash.session import run_folder
from postwash.sources.tables import read_table
from postwash.sources.transport import Transport, read_topic
from postwash.streaming.dedup import dedup_stream
from postwash.streaming.runner import run_stream

HOLD_OUT_MODULUS = 5


def _split(df: DataFrame, key: str, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(train, held_out): held out are rows with key % 5 = 0; training rows
    drop any text that a held-out row has."""
    held = df.where(F.pmod(F.col(key), F.lit(HOLD_OUT_MODULUS)) == 0)
    train = df.where(F.pmod(F.col(key), F.lit(HOLD_OUT_MODULUS)) != 0) \
        .join(held.select(text).distinct(), text, "left_anti")
    return train, held


def _split_by_text(df: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(train, held_out) with one text in five held out, chosen by the first 15
    hex digits of its SHA-256, so every copy of a text falls on the same side."""
    number = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
    held = F.coalesce(number % HOLD_OUT_MODULUS == 0, F.lit(False))
    return df.where(~held), df.where(held)


def record_accuracy(judged: DataFrame, label: str, predicted: str, path: str, *by: str) -> DataFrame:
    """Store how many of the labelled rows were judged right, per value of ``by``."""
    right = F.count_if(F.col(label).eqNullSafe(F.col(predicted)))
    (judged.where(F.col(label).isNotNull()).groupBy(*by)
     .agg(F.count(F.lit(1)).alias("rows"), right.alias("right"))
     .withColumn("accuracy", F.try_divide("right", "rows")).write.parquet(path))
    return judged.sparkSession.read.parquet(path)


def detect_language_job(spark: SparkSession, tables: str) -> DataFrame:
    samples = read_table(spark, tables, "lang_samples")
    return samples.select("sample_id", detect_language("text").alias("detected"))


def is_english_job(spark: SparkSession, tables: str) -> DataFrame:
    samples = read_table(spark, tables, "lang_samples")
    return samples.select("sample_id", is_english("text").alias("is_english"))


def language_accuracy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion table of the detector against the labels."""
    samples = read_table(spark, tables, "lang_samples").where(F.col("lang").isNotNull())
    return (samples.select(F.lower("lang").alias("label"), detect_language("text").alias("detected"))
            .groupBy("label", "detected").agg(F.count(F.lit(1)).alias("n")))


def fit_language_profiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Trigram profiles from all labelled samples, stored as a table."""
    path = f"{run_folder(spark, 'language_profiles')}/profiles"
    fit_language_profiles(read_table(spark, tables, "lang_samples")).write.parquet(path)
    return spark.read.parquet(path)


def stored_profiles(samples: DataFrame, run: str) -> DataFrame:
    """Profiles of the labelled samples, written below ``run`` and read back."""
    fit_language_profiles(samples).write.parquet(f"{run}/profiles")
    return samples.sparkSession.read.parquet(f"{run}/profiles")


def detect_language_profiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles fitted on training samples only, applied to the held-out samples.

    The run's folder also gets the profiles and their accuracy on held-out samples.
    """
    run = run_folder(spark, "language_profiles")
    train, held = _split_by_text(read_table(spark, tables, "lang_samples"))
    detected = held.withColumn("detected", detect_with_profiles("text", stored_profiles(train, run)))
    record_accuracy(detected.withColumn("lang", F.lower("lang")), "lang", "detected", f"{run}/accuracy")
    return detected.select("sample_id", "detected")


def phrases_of_five(texts: DataFrame) -> DataFrame:
    """(rating_id, phrase, words, lang): texts cut into phrases of five words.

    Fewer than five words left over belong to the phrase before, if there is one.
    """
    words = F.filter(F.split("text", r"[ \t\n\r]+"), lambda word: word != "")
    cut = (texts.select("rating_id", "lang", words.alias("words")).where(F.size("words") > 0)
           .withColumn("last", F.greatest(F.lit(1), F.floor(F.size("words") / 5).cast("int"))))
    taken = F.when(F.col("phrase") == F.col("last"), F.size("words")).otherwise(5)
    return (cut.withColumn("phrase", F.explode(F.sequence(F.lit(1), "last")))
            .select("rating_id", "phrase",
                    F.array_join(F.slice("words", 5 * F.col("phrase") - 4, taken), " ").alias("words"), "lang"))


def detect_phrase_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every phrase of held-out rated texts.

    The detector learns from the other rated texts and language samples, and is
    saved and loaded as a stream would load it.  Its accuracy is recorded beside it.
    """
    run = run_folder(spark, "language_detector")
    samples, rated = (_split_by_text(read_table(spark, tables, name).select(*columns, "text", "lang"))
                      for name, columns in (("lang_samples", []), ("rated_texts", ["rating_id"])))
    count_letters(samples[0].unionByName(rated[0].drop("rating_id"))).write.parquet(f"{run}/detector")
    detector = LanguageDetector.load(spark, f"{run}/detector")
    judged = phrases_of_five(rated[1]).withColumn("detected", detector.detect("words"))
    record_accuracy(judged, "lang", "detected", f"{run}/accuracy", "lang")
    return judged.select("rating_id", "phrase", "detected")


def detect_unseen_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of rated texts, null where no profile was learned for it."""
    profiles = stored_profiles(read_table(spark, tables, "lang_samples"), run_folder(spark, "language_profiles"))
    return read_table(spark, tables, "rated_texts").select(
        "rating_id", detect_with_profiles("text", profiles, known_only=True).alias("detected"))


def route_posts_by_language_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every post message published unchanged to a topic for its language.

    The second run, on the same checkpoint, stands for a restart: it publishes
    nothing again.
    """
    run = run_folder(spark, "route_posts")
    profiles = stored_profiles(read_table(spark, tables, "lang_samples"), run)
    output = Transport.files(f"{run}/topics")
    for _ in range(2):
        route_posts_by_language(spark, log(tables), POST_TOPIC, profiles, f"{run}/checkpoint", output)
    return spark.read.parquet(output.location).select(
        "partition_id", "log_offset", F.substring_index("topic", "-", -1).alias("lang"))


def _fit_and_score(ratings: DataFrame, run: str, *by: str) -> DataFrame:
    """Fit on training ratings, save the model, score and evaluate the held-out ratings."""
    train, held = _split(ratings, "rating_id")
    fit_sentiment_model(train).write().save(f"{run}/model")
    scored = score_with_model(held, PipelineModel.load(f"{run}/model"), score="score")
    record_accuracy(scored, "rating", "predicted", f"{run}/accuracy", *by)
    return scored.select("rating_id", "predicted", "score")


def fit_sentiment_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """A sentiment model of English ratings, applied to the held-out ratings."""
    return _fit_and_score(read_table(spark, tables, "post_ratings"), run_folder(spark, "sentiment_model"))


def fit_multilingual_sentiment_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """One sentiment model for all languages, evaluated per language on held-out ratings."""
    return _fit_and_score(read_table(spark, tables, "rated_texts"),
                          run_folder(spark, "multilingual_sentiment_model"), "lang")


def score_sentiment_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned English posts scored on a stream by a saved sentiment model."""
    run = run_folder(spark, "score_stream")
    fit_sentiment_model(read_table(spark, tables, "post_ratings")).write().save(f"{run}/model")
    model = PipelineModel.load(f"{run}/model")
    messages = read_topic(spark, log(tables), POST_TOPIC, stream=True)
    cleaned = dedup_stream(filter_language(clean_fields(messages)))
    scored = score_with_model(cleaned, model).drop("predicted")
    run_stream(scored.writeStream.format("parquet").option("path", f"{run}/out"),
               f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")
