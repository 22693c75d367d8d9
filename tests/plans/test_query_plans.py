"""Check physical plan properties that affect performance at scale but not query results."""

import pytest

from streamlearn.plans import messages, published_models, text_features
from streamlearn.plans.inputs import read_message_texts
from streamlearn.sources.tables import Tables


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        messages.parse_labelled_lines,
        text_features.hashed_term_counts,
        published_models.score_by_coefficients,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, made_up, plan_of, job):
    plan = plan_of(job(spark, made_up.path))
    assert not any(node in plan for node in ("Exchange", "EvalPython", "MapInArrow"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, made_up, plan_of):
    plan = plan_of(
        read_message_texts(Tables(spark, made_up.path), "input").select("words")
    )
    assert "EqualTo(topic,input)" in plan
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan


def test_text_is_hashed_once_across_model_versions(spark, made_up, plan_of):
    assert (
        plan_of(published_models.probability_quantiles(spark, made_up.path)).count(
            "UDF("
        )
        == 1
    )


def test_tokens_are_aggregated_before_hashing(spark, made_up, plan_of):
    plan = plan_of(published_models.explain_model_buckets(spark, made_up.path))
    assert not [
        node for node in plan.splitlines() if "Filter " in node and "UDF(" in node
    ]
