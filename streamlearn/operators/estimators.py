"""Fit and apply arbitrary `pyspark.ml` pipelines on point data.

Tables store vectors as `array<double>`. They are converted to `pyspark.ml` vectors only here.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, functions as F

from streamlearn.errors import TrainingDataError
from streamlearn.execution import cached, coalesce_for_iteration
from streamlearn.functions.algebra import nested_lit, dot


def require_training_rows(df: DataFrame, classes: int = 0) -> int:
    """Return the row count. Raise `TrainingDataError` if `df` is empty or any label in
    `range(classes)` is missing."""
    count_exprs = [f"count_if(label = {label})" for label in range(classes)]
    row_count, *class_counts = df.selectExpr("count(*)", *count_exprs).first()
    if missing_labels := [
        label for label, count in enumerate(class_counts) if count == 0
    ]:
        raise TrainingDataError(
            f"training needs the labels 0 to {classes - 1}, "
            f"but none of the {row_count} usable rows has label {' or '.join(map(str, missing_labels))}"
        )
    if row_count == 0:
        raise TrainingDataError("there are no usable training rows")
    return row_count


def fit_stages(
    points_df: DataFrame, stages: Sequence[Estimator | Transformer], classes: int = 0
) -> PipelineModel:
    """Fit the stages in order as a single pipeline.

    The input is parsed once and cached for all passes. See `require_training_rows` for `classes`.
    """
    columns = [name for name in ("label", "features") if name in points_df.columns]
    with cached(points_df.select(*columns)) as train_df:
        row_count = require_training_rows(train_df, classes)
        return Pipeline(stages=list(stages)).fit(
            _with_ml_vector(coalesce_for_iteration(train_df, row_count))
        )


def apply_model(points_df: DataFrame, model: Transformer) -> DataFrame:
    """Apply a fitted model to a batch or streaming DataFrame and convert vector columns to arrays."""
    transformed_df = model.transform(_with_ml_vector(points_df))
    vector_columns = [
        field.name
        for field in transformed_df.schema
        if isinstance(field.dataType, VectorUDT)
    ]
    return transformed_df.withColumns(
        {name: vector_to_array(F.col(name)) for name in vector_columns}
    )


def apply_one_vs_rest(points_df: DataFrame, model: OneVsRestModel) -> DataFrame:
    """Add per-label log-odds as `margins` and their argmax as `prediction` (lowest label on ties).

    This runs in the JVM, whereas the model's `transform` calls Python once per row and label.
    """
    margins = [
        dot(
            F.col("features"),
            nested_lit(binary_model.coefficients.toArray().tolist(), "array<double>"),
        )
        + binary_model.intercept
        for binary_model in model.models
    ]
    prediction = F.expr("double(array_position(margins, array_max(margins)) - 1)")
    return points_df.withColumn("margins", F.array(*margins)).withColumn(
        "prediction", prediction
    )


def _with_ml_vector(points_df: DataFrame) -> DataFrame:
    return points_df.withColumn("features", array_to_vector(F.col("features")))
