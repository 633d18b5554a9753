"""Payment comment classification, trained on labels derived from the mask lists."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    lit,
    regexp_replace,
    when,
)

from martflow.functions.expressions import named_columns
from martflow.functions.masks import char_ngrams
from martflow.operators.matching import distinct_masks, with_matched_lists
from martflow.plans.rules import FOOD_LIST, VEHICLE_LIST
from martflow.runtime.sizing import ensure_parallelism
from martflow.runtime.workspace import materialize

CATEGORIES = ("other", "vehicle", "food")

_HASHED_FEATURES = 1 << 13
# Convergence tolerance for the loss or gradient. Failing to converge raises an error.
_TOLERANCE = 1e-3
_MAX_STEPS = 1_000


def labelled_comments(postings: DataFrame, params: DataFrame) -> DataFrame:
    """Return the distinct comments of dated postings, with ``first_date`` and ``mask_label``."""
    comments = postings.dropna(subset=["op_comment", "date_op"])
    masks = distinct_masks(params, VEHICLE_LIST, FOOD_LIST)
    label = (
        when(array_contains("lists", VEHICLE_LIST), "vehicle")
        .when(array_contains("lists", FOOD_LIST), "food")
        .otherwise("other")
    )
    distinct_comments = comments.groupBy("op_comment").agg(
        F.min("date_op").alias("first_date")
    )
    matched = with_matched_lists(distinct_comments, "op_comment", masks, "lists")
    return matched.select("op_comment", "first_date", label.alias("mask_label"))


def classify_comments(examples: DataFrame, comments: DataFrame) -> DataFrame:
    """Train on the ``mask_label`` of ``examples`` and add a ``predicted_label`` to ``comments``.

    The model is a logistic regression on hashed character 4-grams, which generalize across
    inflections and spelling variants. Classes are weighted by inverse frequency. Examples that
    differ only in their numbers are merged before training.
    """
    label = array_position(lit(list(CATEGORIES)), col("mask_label")) - 1
    train_df = examples.groupBy(_normalized_comment(), label.alias("label")).count()
    train_df = materialize(train_df, "wordings")
    class_counts = dict(train_df.groupBy("label").agg(F.sum("count")).collect())
    if len(class_counts) < 2:
        return comments.withColumn(
            "predicted_label", lit(CATEGORIES[max(class_counts, default=0)])
        )

    class_size = lit([class_counts.get(i, 1) for i in range(len(CATEGORIES))])[
        col("label")
    ]
    weighted = ensure_parallelism(train_df).withColumn(
        "weight", col("count") / class_size
    )
    estimator = LogisticRegression(
        weightCol="weight",
        maxIter=_MAX_STEPS,
        tol=_TOLERANCE,
        regParam=1e-4,
        family="multinomial",
    )
    model = estimator.fit(_text_features(weighted))
    if model.summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(f"the comment model did not converge in {_MAX_STEPS} steps")
    scored = model.transform(
        _text_features(ensure_parallelism(comments).select("*", _normalized_comment()))
    )
    predicted_label = lit(list(CATEGORIES))[col("prediction").cast("int")]
    return scored.select(*comments.columns, predicted_label.alias("predicted_label"))


def _normalized_comment() -> Column:
    return regexp_replace("op_comment", r"\d+", "0").alias("wording")


def _text_features(df: DataFrame) -> DataFrame:
    with_ngrams = df.select(
        "*", *named_columns(runs=char_ngrams("'^ ' || wording || ' $'", 4))
    )
    hashing_tf = HashingTF(
        inputCol="runs", outputCol="features", numFeatures=_HASHED_FEATURES, binary=True
    )
    return hashing_tf.transform(with_ngrams)
