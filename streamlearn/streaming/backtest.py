"""Backtesting that compares each round's retrained model with a frozen baseline."""

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from streamlearn.operators.scoring import score_segment
from streamlearn.operators.timeline import VersionChanges, split_into_segments
from streamlearn.storage.registry import ModelRegistry
from streamlearn.streaming.retraining import FITTED, Retrainer


def backtest(lines: DataFrame, retrainer: Retrainer) -> DataFrame:
    """Replay a retrainer's rounds and evaluate them on the valid `lines` from its source.

    Each round is tested on the lines its topic received during that round, which no model has been
    trained on yet. Returns one row per fitted round with test data, holding the mean squared error
    of its model and of the baseline: the topic's first such model, fitted in `frozen_round`.
    """
    schedule = retrainer.schedule
    topic_index = F.pmod("round_id", F.lit(len(schedule.topics))).cast("int")
    test_df = lines.withColumn("round_id", schedule.round_of_record())
    test_df = test_df.filter(
        F.col("topic") == F.lit(list(schedule.topics))[topic_index]
    )
    round_ids = sorted(
        row.round_id for row in test_df.select("round_id").distinct().collect()
    )
    retrainer.run(round_ids)

    fitted = [n for n in round_ids if retrainer.entry(n)["status"] == FITTED]
    first_by_topic = {}
    frozen = [(n, first_by_topic.setdefault(schedule.topic_of(n), n)) for n in fitted]
    fresh_errors = _compute_test_errors(
        test_df, [(n, n) for n in fitted], retrainer.registry
    ).alias("fresh")
    return (
        retrainer.log()
        .filter(F.col("status") == FITTED)
        .join(fresh_errors, "round_id")
        .join(
            _compute_test_errors(test_df, frozen, retrainer.registry).alias("frozen"),
            "round_id",
        )
        .selectExpr(
            "round_id",
            "train_topic AS topic",
            "train_rows",
            "fresh.test_rows",
            "frozen.model_version AS frozen_round",
            "fresh.error AS fresh_error",
            "frozen.error AS frozen_error",
        )
    )


def _compute_test_errors(
    test_df: DataFrame, version_changes: VersionChanges, registry: ModelRegistry
) -> DataFrame:
    segments = split_into_segments(test_df, "round_id", version_changes, registry.load)
    scored = reduce(
        DataFrame.union, (score_segment(seg, registry.buckets) for seg in segments)
    )
    # Decimal addition is order-independent, which keeps each model's error deterministic.
    squared_error = ((F.col("p_positive") - F.col("label")) ** 2).cast(
        "decimal(16, 15)"
    )
    return scored.groupBy("round_id", "model_version").agg(
        F.count("*").alias("test_rows"),
        F.avg(squared_error).cast("double").alias("error"),
    )
