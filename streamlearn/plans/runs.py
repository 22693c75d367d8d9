"""Helpers that run a built-in job's stream in a new run folder until all input is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlearn.schemas import LINE_KEY
from streamlearn.storage.locations import create_run_folder
from streamlearn.storage.states import StateHistory
from streamlearn.streaming.job import StreamJob
from streamlearn.streaming.online import Learner, OnlineModel


def create_job(spark: SparkSession, job_name: str) -> StreamJob:
    """Create a job that uses a new run folder and stops once all available input is processed."""
    return StreamJob(create_run_folder(spark, job_name))


def run_stream_to_table(
    job_name: str, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append the transformed rows of a stream to a new table, and return that table."""
    job = create_job(stream_df.sparkSession, job_name)
    job.serve(stream_df, lambda batch_df, _: transform(batch_df)).awaitTermination()
    return job.output.read()


def trained(
    job_name: str,
    training_df: DataFrame,
    learner: Learner,
    key: Sequence[str] = LINE_KEY,
) -> StateHistory:
    """Train a new online model on a stream and return its state history."""
    model = OnlineModel(learner, create_job(training_df.sparkSession, job_name), key)
    model.train(training_df)
    return model.states
