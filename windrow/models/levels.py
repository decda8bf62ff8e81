"""Naive Bayes classifier that predicts a log record's level from its ``message`` text."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, collect_set, lit, sqrt

from windrow.functions.text import mask_numbers, words
from windrow.storage import Folder, checkpoint

_NUM_FEATURES = 2**16


def _tokenize_message(message: Column) -> Column:
    return words(mask_numbers(message, "0")).alias("wording")


def _with_features(tokenized: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="wording", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(tokenized)


def train_level_model(labelled_messages: DataFrame, path: str) -> None:
    """Train and save a model that predicts ``level`` from ``message``; empty input saves nothing.

    Messages that differ only in numbers are aggregated into one example, weighted by the square
    root of their count so that very frequent messages do not dominate training.
    """
    examples = checkpoint(
        labelled_messages.groupBy("level", _tokenize_message(col("message"))).count()
    )
    levels = sorted(examples.agg(collect_set("level")).collect()[0][0])
    if levels:
        label = array_position(lit(levels), col("level")) - 1
        training = _with_features(examples).withColumns(
            {"label": label, "weight": sqrt("count")}
        )
        NaiveBayes(weightCol="weight", smoothing=0.01).fit(training).save(
            f"{path}/classifier"
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_level", labels=levels
        )
        label_converter.save(f"{path}/levels")


def predict_levels(messages: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_level`` using the model saved at ``path``; null if no model exists."""
    if not Folder(messages.sparkSession, path).exists():
        return messages.withColumn("predicted_level", lit(None).cast("string"))
    features = _with_features(messages.select("*", _tokenize_message(col("message"))))
    scored = NaiveBayesModel.load(f"{path}/classifier").transform(features)
    predictions = IndexToString.load(f"{path}/levels").transform(scored)
    return predictions.select(*messages.columns, "predicted_level")
