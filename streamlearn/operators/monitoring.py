"""Monitoring reports for published classifiers. Each hashes a text once for all model versions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from streamlearn.functions.algebra import nested_lit, log_loss, sigmoid
from streamlearn.models import BucketModel, create_local_df
from streamlearn.operators.features import with_bucket_counts
from streamlearn.operators.quantiles import compute_quantiles
from streamlearn.operators.ranking import get_top_n_per_group
from streamlearn.operators.scoring import margin_of
from streamlearn.operators.timeline import MODELS_PER_PASS
from streamlearn.operators.vocabulary import get_top_tokens_per_bucket
from streamlearn.storage.locations import create_run_folder
from streamlearn.storage.registry import ModelRegistry
from streamlearn.storage.tables import AppendTable

Report = Callable[[DataFrame, Sequence[BucketModel]], DataFrame]

# Number and accuracy of the evenly spaced quantiles that summarise each class's margins.
# Together they bound the AUC error by 1/1000 + 2/5000.
_CURVE_POINTS = 1000
_CURVE_ACCURACY = 5000


def run_report_for_all_versions(
    report: Report, texts: DataFrame, registry: ModelRegistry, overlap: int = 0
) -> DataFrame:
    """Run a report for every registered version, with at most `MODELS_PER_PASS` per pass.

    With an `overlap` of 1, each pair of consecutive versions appears in exactly one pass.
    """
    versions = registry.versions()
    if not versions:
        raise LookupError(f"no model has been published to {registry.folder.path}")
    if len(versions) <= MODELS_PER_PASS:
        return report(texts, registry.load(versions))
    offsets = range(0, len(versions) - overlap, MODELS_PER_PASS - overlap)
    results = AppendTable(create_run_folder(texts.sparkSession, "model-report"))
    results.append(
        report(texts, registry.load(versions[n : n + MODELS_PER_PASS])) for n in offsets
    )
    return results.read()


def confusion_counts(examples: DataFrame, models: Sequence[BucketModel]) -> DataFrame:
    """Compute each model's confusion matrix and log loss on labelled rows from its own topic."""
    conditions = {
        "true_positives": "margin > 0 AND label = 1",
        "false_positives": "margin > 0 AND label = 0",
        "true_negatives": "margin <= 0 AND label = 0",
        "false_negatives": "margin <= 0 AND label = 1",
    }
    counts = [
        F.expr(f"count_if({cond})").alias(name) for name, cond in conditions.items()
    ]
    loss = F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss")
    report_df = (
        _compute_own_topic_margins(examples, models)
        .groupBy("model_version")
        .agg(*counts, loss)
    )
    return _fill_missing_versions(report_df, models).fillna(0, list(conditions))


def ranking_quality(examples: DataFrame, models: Sequence[BucketModel]) -> DataFrame:
    """Estimate each model's ROC AUC on its own topic, to within 0.0015.

    Exact AUC requires sorting all margins. Instead, each task builds a quantile sketch per class,
    and the AUC is computed from the two classes' quantiles.
    """
    probabilities = [(n + 0.5) / _CURVE_POINTS for n in range(_CURVE_POINTS)]
    quantiles = F.percentile_approx(
        "margin", nested_lit(probabilities, "array<double>"), _CURVE_ACCURACY
    )
    quantiles_df = (
        _compute_own_topic_margins(examples, models)
        .groupBy("model_version", "label")
        .agg(F.count("*").alias("lines"), quantiles.alias("curve"))
        .select("model_version", "label", "lines", F.explode("curve").alias("margin"))
    )
    # A range frame includes ties, so a tie is counted once below and once above.
    negatives = F.count_if(F.col("label") == 0)
    by_model = Window.partitionBy("model_version")
    below, above = (
        negatives.over(by_model.orderBy(key)) for key in ("margin", F.desc("margin"))
    )
    concordance = (below + _CURVE_POINTS - above) / (2 * _CURVE_POINTS)
    report_df = (
        quantiles_df.withColumn("beaten", concordance)
        .groupBy("model_version")
        .agg(
            F.expr("max(lines) FILTER (WHERE label = 1) AS positives"),
            F.expr("max(lines) FILTER (WHERE label = 0) AS negatives"),
            F.expr(
                "IF(min(label) = 0, avg(beaten) FILTER (WHERE label = 1), NULL) AS auc"
            ),
        )
    )
    return _fill_missing_versions(report_df, models).fillna(
        0, ["positives", "negatives"]
    )


def disagreement(texts: DataFrame, models: Sequence[BucketModel]) -> DataFrame:
    """Report prediction flips and mean absolute score change between consecutive models."""
    version_pairs = [
        {
            "swap_no": n,
            "model_version": current.version,
            "previous_version": previous.version,
        }
        for n, (previous, current) in enumerate(zip(models, models[1:]))
    ]
    margins_df = _featurize_texts(texts, models).select(
        F.array(*map(margin_of, models)).alias("margins")
    )
    pairs_df = margins_df.select(
        "margins",
        F.posexplode(F.slice("margins", 2, len(version_pairs))).alias("swap_no", "new"),
    )
    old_margin = F.col("margins")[F.col("swap_no")]
    new_margin = F.col("new")
    report_df = pairs_df.groupBy("swap_no").agg(
        F.count("*").alias("records"),
        F.count_if((old_margin <= 0) & (new_margin > 0)).alias("turned_positive"),
        F.count_if((old_margin > 0) & (new_margin <= 0)).alias("turned_negative"),
        F.avg(F.abs(sigmoid(new_margin) - sigmoid(old_margin))).alias("mean_change"),
    )
    schema = "swap_no int, model_version bigint, previous_version bigint"
    return (
        create_local_df(texts.sparkSession, version_pairs, schema)
        .join(report_df, "swap_no", "left")
        .fillna(0, ["records", "turned_positive", "turned_negative"])
        .drop("swap_no")
    )


def score_quantiles(
    texts: DataFrame,
    models: Sequence[BucketModel],
    pcts: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute percentiles of `p_positive` for each model and topic."""
    margins_df = _compute_margins(texts, models, margin_of, keep="topic")
    quantiles_df = compute_quantiles(
        margins_df, ["model_version", "topic"], "margin", pcts, count="records"
    )
    return quantiles_df.withColumn("p_positive", sigmoid(F.col("margin"))).drop(
        "margin"
    )


def get_top_weighted_buckets(
    texts: DataFrame, registry: ModelRegistry, buckets: int = 20, tokens: int = 3
) -> DataFrame:
    """Return each version's top `buckets` by absolute weight, with their most frequent `tokens`."""
    order_by = [F.abs("coef").desc(), "bucket_no"]
    top_buckets_df = get_top_n_per_group(
        registry.weights(), ["model_version"], order_by, buckets
    )
    top_tokens_df = get_top_tokens_per_bucket(texts, tokens, registry.buckets)
    return top_buckets_df.join(top_tokens_df, "bucket_no", "left").selectExpr(
        "model_version",
        "rank_no",
        "bucket_no",
        "coef",
        "coalesce(occurrences, 0) AS occurrences",
        "coalesce(top_tokens, array()) AS top_tokens",
    )


def _featurize_texts(texts: DataFrame, models: Sequence[BucketModel]) -> DataFrame:
    return with_bucket_counts(texts, len(models[0].coefs))


def _compute_margins(
    texts: DataFrame,
    models: Sequence[BucketModel],
    margin_fn: Callable[[BucketModel], Column],
    keep: str,
) -> DataFrame:
    margin_structs = [
        F.struct(
            F.lit(model.version).cast("bigint").alias("model_version"), margin_fn(model)
        )
        for model in models
    ]
    exploded_margins = F.inline(F.array(*margin_structs)).alias(
        "model_version", "margin"
    )
    return _featurize_texts(texts, models).select(keep, exploded_margins)


def _compute_own_topic_margins(
    examples: DataFrame, models: Sequence[BucketModel]
) -> DataFrame:
    def build_topic_margin(model: BucketModel) -> Column:
        return F.when(F.col("topic") == model.topic, margin_of(model))

    filtered_df = examples.filter(
        F.col("topic").isin([model.topic for model in models])
    )
    return _compute_margins(
        filtered_df, models, build_topic_margin, keep="label"
    ).filter("margin IS NOT NULL")


def _fill_missing_versions(
    report_df: DataFrame, models: Sequence[BucketModel]
) -> DataFrame:
    versions = [{"model_version": model.version} for model in models]
    versions_df = create_local_df(
        report_df.sparkSession, versions, "model_version bigint"
    )
    return versions_df.join(report_df, "model_version", "left")
