"""Jobs that train online linear and logistic models on a stream using gradient descent."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.functions.periods import period_index
from streamlearn.models import BUCKETS, create_local_df
from streamlearn.operators.descent import SGDSettings
from streamlearn.operators.features import with_bucket_counts
from streamlearn.operators.linear_models import (
    OnlineLinearRegression,
    OnlineLogisticRegression,
    OnlineTextClassifier,
    StepSizeComparison,
    evaluate_weights,
)
from streamlearn.operators.passes import KernelAggregator
from streamlearn.operators.records import check_labelled_lines, check_messages
from streamlearn.plans.inputs import REGRESSION_DIMENSION, read_line_stream, valid_lines
from streamlearn.plans.runs import create_job, trained
from streamlearn.schemas import LINE_KEY, RECORD_KEY, TEST, TRAINING
from streamlearn.sources.tables import Tables
from streamlearn.streaming.online import OnlineModel, Predictor, union_training_and_test


def online_linear_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a linear regression with each training batch, and predict that batch's test lines.

    The `linear` command does this for watched folders and resumes from the stored weights.
    """
    learner = OnlineLinearRegression(REGRESSION_DIMENSION)
    return _run_online_prediction(
        "online_linear", spark, data_dir, "regression_lines", learner, "prediction"
    )


def online_logistic_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a logistic regression with each training batch, and classify its test lines.

    The `logistic` command does this for watched folders and resumes from the stored weights.
    """
    learner = OnlineLogisticRegression(REGRESSION_DIMENSION)
    score_cols = ("p_positive", "prediction")
    return _run_online_prediction(
        "online_logistic", spark, data_dir, "binary_lines", learner, *score_cols
    )


def online_linear_test_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear regression's learning curve: MSE before and after training on each batch."""
    learner = OnlineLinearRegression(
        REGRESSION_DIMENSION, SGDSettings(steps=10), measured=True
    )
    training_df = _read_training_stream(spark, data_dir, "regression_lines")
    states = trained("online_linear_test_then_train", training_df, learner).read()
    return states.selectExpr(
        "batch_id", "points", "loss_before mse_before", "loss_after mse_after"
    )


def online_logistic_test_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a regularized logistic regression on each batch before and after training on it."""
    sgd_settings = SGDSettings(steps=10, penalty=0.01)
    learner = OnlineLogisticRegression(
        REGRESSION_DIMENSION, sgd_settings, measured=True
    )
    training_df = _read_training_stream(spark, data_dir, "binary_lines")
    states = trained("online_logistic_test_then_train", training_df, learner).read()
    metric_cols = ("correct_before", "loss_before", "loss_after")
    return states.select("batch_id", "points", *metric_cols, "weights")


def online_linear_step_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three regressions with different step sizes, and flag the best on the test set."""
    step_pcts = (1, 10, 50)
    learner = StepSizeComparison(
        REGRESSION_DIMENSION, [pct / 100 for pct in step_pcts], steps=10
    )
    training_df = _read_training_stream(spark, data_dir, "regression_lines")
    model_weights = [
        row["weights"]
        for row in trained("step_size_comparison", training_df, learner).latest()
    ]

    test_df = valid_lines(Tables(spark, data_dir), "regression_lines", TEST)
    results = evaluate_weights(
        KernelAggregator(test_df.select("label", "features")),
        model_weights,
        logistic=False,
    )
    best_result = min(results, key=lambda result: result.rank)
    records = [
        {
            "step_pct": pct,
            "weights": weights,
            "test_mse": result.loss,
            "is_best": result is best_result,
        }
        for pct, weights, result in zip(step_pcts, model_weights, results)
    ]
    schema = "step_pct int, weights array<double>, test_mse double, is_best boolean"
    return create_local_df(spark, records, schema)


def sampled_gradient_regression(
    spark: SparkSession, data_dir: str, sample_share: float = 0.25, seed: int = 0
) -> DataFrame:
    """Return the final weights of a regression that randomly samples the batch at each SGD step."""
    sgd_settings = SGDSettings(steps=10, sample_share=sample_share, seed=seed)
    learner = OnlineLinearRegression(REGRESSION_DIMENSION, sgd_settings)
    training_df = _read_training_stream(spark, data_dir, "regression_lines")
    final_state_df = trained(
        "sampled_gradient_regression", training_df, learner
    ).read_latest()
    return final_state_df.select(F.posexplode("weights").alias("feature_no", "weight"))


def online_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a text classifier from `topic-0` each minute, and score `input`."""
    tables = Tables(spark, data_dir)
    job = create_job(spark, "online_text_classifier")
    combined_df = union_training_and_test(
        check_labelled_lines(tables.training_messages.stream(["topic-0"]), classes=2),
        check_messages(tables.input_messages.stream(["input"])),
    )
    features_df = (
        with_bucket_counts(combined_df)
        .withColumn("batch_id", period_index("msg_ts", 60))
        .drop("words")
    )
    model = OnlineModel(
        OnlineTextClassifier(BUCKETS, SGDSettings(steps=10)), job, key=RECORD_KEY
    )
    output_cols = [
        "msg_partition",
        "msg_offset",
        "batch_id",
        "p_positive",
        "prediction",
    ]
    model.train_and_predict(features_df, output_cols)
    return job.output.read().withColumnRenamed("batch_id", "minute_id")


def _read_training_stream(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_line_stream(Tables(spark, data_dir), feed, TRAINING)


def _run_online_prediction(
    job_name: str,
    spark: SparkSession,
    data_dir: str,
    feed: str,
    learner: Predictor,
    *score_cols: str
) -> DataFrame:
    job = create_job(spark, job_name)
    # The training and test folders share one table, so a single scan yields both streams.
    lines = read_line_stream(Tables(spark, data_dir), feed, TRAINING, TEST)
    combined_df = lines.withColumn("is_training", F.col("folder") == TRAINING)
    output_cols = [*LINE_KEY, "batch_id", "label", *score_cols]
    OnlineModel(learner, job).train_and_predict(combined_df, output_cols)
    return job.output.read()
