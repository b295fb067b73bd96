"""Jobs that evaluate previously trained models on their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import comparison, curves, metrics
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import materialize, output_folder, write_json
from claimsieve.sources.tables import read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def _ranked_models(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    scorecard = comparison.score_card(_read_predictions(spark, data_dir)).fillna(
        {"roc_auc": 0.0}
    )
    return comparison.mark_best(scorecard, settings.training.primary_metric)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix as counts and percentages."""
    return metrics.confusion_table(
        metrics.compute_confusion_counts(_read_predictions(spark, data_dir))
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1."""
    return metrics.per_class_metrics(
        metrics.compute_confusion_counts(_read_predictions(spark, data_dir))
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, mean squared error and R squared from each model's predicted classes."""
    counts = metrics.compute_confusion_counts(_read_predictions(spark, data_dir))
    return metrics.with_metrics(counts, "case_count", "accuracy", "mse", "r2").drop(
        *metrics.CONFUSION_CELLS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, both threshold-independent."""
    return curves.areas(curves.thresholds(_read_predictions(spark, data_dir)))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC within 0.002 and average precision within 0.01, usually without a sort."""
    return curves.estimated_areas(_read_predictions(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping points that do not affect its shape."""
    return curves.roc_curve(curves.thresholds(_read_predictions(spark, data_dir)))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold."""
    return curves.precision_recall_curve(
        curves.thresholds(_read_predictions(spark, data_dir))
    )


def model_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the models on five metrics and flag the best by the primary metric."""
    ranked = _ranked_models(spark, data_dir, settings)
    return ranked.select("model_name", *comparison.OVERALL_SCORES, "roc_auc", "is_best")


def model_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a deployment recommendation for the best model and warnings for models with weak fraud detection.

    Writes ``model_report`` as JSON.
    """
    metric = settings.training.primary_metric
    scorecard = materialize(_ranked_models(spark, data_dir, settings))
    write_json(
        comparison.report_document(scorecard, metric),
        f"{output_folder(spark, out_dir)}/model_report",
    )
    return comparison.recommendations(scorecard, metric)


def fold_score_table(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Summarize each model's five metrics across folds. Writes ``fold_scores`` as JSON."""
    summary = comparison.fold_summary(_read_predictions(spark, data_dir))
    return write_json(summary, f"{output_folder(spark, out_dir)}/fold_scores")


def prediction_risk_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each model's review workload: flagged claims and claims per risk level."""
    return comparison.risk_summary(_read_predictions(spark, data_dir), settings.risk)
