"""A three-class sentiment classifier trained with Spark ML.

The pipeline takes lower-cased words (letters, digits, underscore and combining
marks), and single characters of Chinese, which has no spaces, hashes and counts
them and fits multinomial naive Bayes.  One model serves texts in any mix of
languages.  Every stage is row-local at scoring time, so a fitted model scores
streams as well as batches.  ``score`` is P(positive) - P(negative), in [-1, 1].
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERM_PATTERN = r"\p{IsHan}|[\p{L}\p{M}\p{N}_&&[^\p{IsHan}]]+"
#: Cells that terms are hashed to.
CELLS = 1 << 18


def sentiment_pipeline(text: str = "text", cells: int = CELLS) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=TERM_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=cells),
        NaiveBayes(featuresCol="_counts", labelCol="_label", modelType="multinomial",
                   smoothing=1.0),
    ])


def fit_sentiment_model(ratings: DataFrame, text: str = "text", rating: str = "rating") -> PipelineModel:
    """Fit on rows with rating -1, 0 or 1."""
    train = ratings.where(F.col(rating).isin(-1, 0, 1) & F.col(text).isNotNull()) \
        .withColumn("_label", (F.col(rating) + 1).cast("double"))
    return sentiment_pipeline(text).fit(train)


def score_with_model(df: DataFrame, model: PipelineModel, text: str = "text",
                     predicted: str = "predicted", score: str = "sentiment_score") -> DataFrame:
    """Add ``predicted`` in {-1, 0, 1} and ``score`` in [-1, 1]; null text scores as ''."""
    original = df.columns
    filled = df.withColumn("_text_in", F.coalesce(F.col(text), F.lit("")))
    model_in = filled.withColumnRenamed(text, "_text_orig").withColumnRenamed("_text_in", text)
    out = model.transform(model_in)
    probs = vector_to_array("probability")
    return (out.withColumn(predicted, (F.col("prediction") - 1).cast("int"))
            .withColumn(score, probs[2] - probs[0])
            .drop(text).withColumnRenamed("_text_orig", text)
            .select(*original, predicted, score))
