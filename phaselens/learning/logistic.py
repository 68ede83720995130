"""Logistic regression that returns the fitted model as a column expression."""

import json

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    expr,
    from_json,
    lit,
    transform,
    zip_with,
)

from phaselens.learning.convergence import warn_unconverged

_MAX_ITERATIONS = 500


def fit_logistic_regression(
    training_df: DataFrame, features_col: str, label_col: str, penalty: float
) -> Column:
    """Fit a model on feature arrays and labels 0, 1, ..., and return an expression for the class probability array.

    Unlike a fitted MLlib model, the expression does not serialise the session and the training data into tasks.
    """
    examples = training_df.select(
        array_to_vector(col(features_col)).alias("features"),
        expr(f"double({label_col}) AS label"),
    )
    model = LogisticRegression(
        family="multinomial", regParam=penalty, maxIter=_MAX_ITERATIONS, tol=1e-4
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warn_unconverged("the logistic regression", _MAX_ITERATIONS)
    biases = model.interceptVector.toArray()
    if np.isinf(biases).any():
        # MLlib returns an infinite bias when all examples have the same label.
        return lit(np.isinf(biases).astype(float).tolist())

    class_params = [
        {"bias": bias, "w": w}
        for bias, w in zip(biases.tolist(), model.coefficientMatrix.toArray().tolist())
    ]

    def compute_logit(params: Column) -> Column:
        return aggregate(
            zip_with(params.w, features_col, lambda w, x: w * x),
            params.bias,
            lambda acc, x: acc + x,
        )

    scores = transform(
        from_json(
            lit(json.dumps(class_params)), "array<struct<bias double, w array<double>>>"
        ),
        compute_logit,
    )
    # Bind the scores to a lambda variable so that they are evaluated only once.
    return transform(array(scores), _softmax)[0]


def _softmax(scores: Column) -> Column:
    return transform(
        scores,
        lambda score: 1
        / aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - score)),
    )
