"""Sentiment labelling: the stand-in lexicon model, any supplied classifier, and a trainable one.

* :func:`lexicon_sentiment` runs the stand-in model as a JVM expression.
* :func:`classify` runs a supplied model in Arrow batches through
  ``predict_batch_udf``; the model factory runs once per Python worker and the
  loaded model is reused for every batch that worker scores.
* :func:`train_classifier` fits an MLlib pipeline on human-rated posts.
"""

from __future__ import annotations

from collections.abc import Callable

import sys

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VarianceThresholdSelector
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.shipping import ship_module
from postlake.functions.text import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    lexicon_score,
    model_text,
    score_label,
)

LABELS = ["positive", "negative", "neutral"]


def lexicon_sentiment(serving: DataFrame) -> DataFrame:
    """``id, score, sentiment`` of the stand-in lexicon model on each serving row."""
    scored = serving.select("id", model_text("cleaned_text").alias("t")).select(
        "id", lexicon_score("t").cast("int").alias("score")
    )
    return scored.withColumn("sentiment", score_label("score"))


def lexicon_model_factory() -> Callable[[np.ndarray], np.ndarray]:
    """Factory of the stand-in model as a batch predictor (text array to label array).

    Stands in for a pretrained classifier to test the scoring flow; its labels
    say nothing about real sentiment.
    """
    pos = set(POSITIVE_WORDS)
    neg = set(NEGATIVE_WORDS)

    def predict(texts: np.ndarray) -> np.ndarray:
        out = []
        for t in texts:
            score = 0
            for w in ("" if t is None else str(t)).split(" "):
                if w in pos:
                    score += 1
                elif w in neg:
                    score -= 1
            out.append("positive" if score > 0 else "negative" if score < 0 else "neutral")
        return np.array(out, dtype=object)

    return predict


def _text_key(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("text_key")


def classify(
    serving: DataFrame,
    make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    batch_size: int = 512,
) -> DataFrame:
    """``id, sentiment``: the model's top label for each row's first 512 cleaned characters.

    The text is cut in the JVM before it crosses to Python, so no row ships
    more than 512 characters to the model.  Each different text reaches the model
    once; its label goes back to all rows that have it by the text's hash.
    """
    mod = getattr(make_model, "__module__", None)
    if mod in sys.modules:
        ship_module(mod)
    predict = predict_batch_udf(make_model, return_type=T.StringType(), batch_size=batch_size)
    texts = serving.select(model_text("cleaned_text").alias("model_text")).distinct()
    labels = texts.select(_text_key("model_text"), predict("model_text").alias("sentiment"))
    return serving.select("id", _text_key(model_text("cleaned_text"))).join(labels, "text_key").select("id", "sentiment")


def training_pipeline(text_col: str = "cleaned_text", label_col: str = "sentiment") -> Pipeline:
    """Term presence of the cleaned text, L1-regularised multinomial logistic regression.

    Sentiment rests on a few words among many neutral ones; the L1 penalty
    keeps the model to those few, which generalises far better on a small
    rated sample than dense weights over the whole vocabulary.

    A term in a share ``p`` of the posts can only get a weight if ``p / (1 - p)`` is
    above the squared penalty, and so for the share without it.  Terms that cannot are
    left out first: each step of the fit sends a number per term and label to the driver.
    """
    penalty = 0.02
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=" ", gaps=True, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18, binary=True),
        VarianceThresholdSelector(featuresCol="features", outputCol="chosen", varianceThreshold=penalty**2 / (1 + penalty**2) ** 2),
        StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="chosen", maxIter=200, regParam=penalty, elasticNetParam=1.0, family="multinomial"),
    ])


def train_classifier(rated: DataFrame, text_col: str = "cleaned_text") -> PipelineModel:
    """Fit the pipeline on rated posts (``cleaned_text``, ``sentiment``)."""
    *words, choice, label, regression = training_pipeline(text_col).getStages()
    chosen = Pipeline(stages=[*words, choice]).fit(rated)
    if not chosen.stages[-1].selectedFeatures:  # no term tells the posts apart
        return Pipeline(stages=[*words, label, regression.copy({regression.featuresCol: "features"})]).fit(rated)
    rest = Pipeline(stages=[label, regression]).fit(chosen.transform(rated))
    return PipelineModel([*chosen.stages, *rest.stages])


def apply_classifier(model: PipelineModel, posts: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    """``id, sentiment`` predicted by a fitted pipeline."""
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = model.transform(posts.select("id", F.coalesce(F.col(text_col), F.lit("")).alias(text_col)))
    return to_label.transform(scored).select("id", F.col("predicted").alias("sentiment"))
