"""Least-squares regression with polynomial features, saved and reloaded whole.

Preprocessing (assembly and polynomial expansion) and the fitted model are
one MLlib ``PipelineModel``, so a saved artefact scores new rows exactly as
it scored the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame


def linear_regression_pipeline(features: Sequence[str], label: str, degree: int = 1) -> Pipeline:
    """Assemble, expand to ``degree`` (1 keeps the features as they are, no bias
    column), then ordinary least squares with an intercept."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="_x")]
    if degree > 1:
        stages.append(PolynomialExpansion(inputCol="_x", outputCol="_xp", degree=degree))
        vec = "_xp"
    else:
        vec = "_x"
    stages.append(LinearRegression(featuresCol=vec, labelCol=label, predictionCol="prediction",
                                   regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True))
    return Pipeline(stages=stages)


def fit_linear_regression(df: DataFrame, features: Sequence[str], label: str, degree: int = 1) -> PipelineModel:
    """Fit :func:`linear_regression_pipeline` on ``df``."""
    return linear_regression_pipeline(features, label, degree).fit(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline (preprocessing and model together) at ``path``."""
    model.write().overwrite().save(path)


def score_with_saved_model(path: str, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with ``prediction`` from the model saved at ``path``."""
    return PipelineModel.load(path).transform(df).drop("_x", "_xp")
