"""Logistic regression, trained on earlier rows and applied to later ones."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit

from tillflow.sources.scratch import Scratch


def predict_held_out(
    examples: DataFrame, features: Sequence[Column], label_col: str, is_training: Column
) -> DataFrame:
    """Return the held-out examples with the predicted ``probability`` that the boolean ``label_col`` is true.

    Training examples with identical features are aggregated into one weighted row, so with low-cardinality
    features the solver's input stays small as the data grows.
    """
    feature_cols = [feature.cast("double") for feature in features]
    grouped = examples.filter(is_training).groupBy(array(*feature_cols).alias("point"))
    points = grouped.agg(
        count("*").alias("weight"), avg(col(label_col).cast("double")).alias("label")
    )
    with Scratch(examples.sparkSession) as scratch:
        probability = _fit_scoring_expression(scratch.keep(points), feature_cols)
    return examples.filter(~is_training).withColumn("probability", probability)


def _fit_scoring_expression(
    points: DataFrame, feature_cols: Sequence[Column]
) -> Column:
    """Fit the model and return it as a column expression, so scoring stays in whole-stage codegen."""
    row_count, positive_count, rates_differ = points.agg(
        F.sum("weight"),
        F.sum(col("weight") * col("label")),
        F.min("label") < F.max("label"),
    ).first()
    if not rates_differ:
        return lit(((positive_count or 0) + 1) / ((row_count or 0) + 2))

    # Iteratively reweighted least squares (IRLS) converges in a few passes, where a gradient method needs dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    model = estimator.fit(points.withColumn("features", array_to_vector(col("point"))))
    terms = [
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, feature_cols)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
