"""Test job behaviour when input tables are empty or contain no usable training data."""

import pytest

from streamlearn.cli.ready_made import discover_builtin_jobs
from tests.compare import assert_rows
from tests.dataset import Dataset
from tests.made_up_tables import (
    COLUMNS,
    generate_synthetic_rows,
    write_synthetic_tables,
)

JOBS = discover_builtin_jobs()
# Jobs that return one row per model, centre or setting, regardless of the input data.
FIXED_ROW_COUNTS = {
    "compare_classifier_settings": 6,
    "refit_saved_definition": 2,
    "retrain_on_recent_range": 2,
    "model_ranking_quality": 5,
    "online_kmeans_random_start": 4,
    "kmeans_batch_fit": 32,
    "choose_cluster_count": 7,
    "online_linear_step_size_comparison": 3,
    "sampled_gradient_regression": 8,
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    empty_tables = {
        name: [] for name in COLUMNS.keys() - {"start_centres", "model_log"}
    }
    return Dataset(
        write_synthetic_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
    )


@pytest.fixture(scope="module")
def untrainable(tmp_path_factory):
    """Return the path to a dataset with the default scoring rows and at most one training class."""
    rows = generate_synthetic_rows()
    messages = [(*row[:4], b"1;river", *row[5:]) for row in rows["training_messages"]]
    folder = write_synthetic_tables(
        tmp_path_factory.mktemp("untrainable"),
        training_messages=messages,
        labels=[(1, 1), (2, None)],
        vector_lines=[row for row in rows["vector_lines"] if "NaN" in row[4]],
        regression_lines=[row for row in rows["regression_lines"] if row[-1] == "test"],
        binary_lines=[row for row in rows["binary_lines"] if row[-1] == "test"],
    )
    return str(folder)


@pytest.mark.parametrize(
    "name, values",
    [
        (
            "retrain_and_serve",
            {"train_topic": None, "train_rows": None, "probability": None},
        ),
        ("retrain_round_log", {"status": "kept", "log_loss": None}),
        ("classify_long_documents", {"probability": None, "prediction": None}),
        ("online_logistic_train_and_predict", {"p_positive": 0.5, "prediction": 0}),
    ],
)
def test_jobs_return_defaults_without_trained_model(spark, untrainable, name, values):
    assert_rows(
        JOBS[name](spark, untrainable).select(*values).distinct(),
        [tuple(values.values())],
    )
