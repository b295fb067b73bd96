"""Binary classification metrics, derived from confusion matrix counts computed in a single aggregation.

The input has ``label`` and ``prediction`` columns; fraud is the positive class. Undefined ratios are 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BY_MODEL = ("model_name",)
# The cells of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_METRICS = ("precision", "recall", "f1")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"IF({denominator} = 0, 0D, ({numerator}) / ({denominator}))"


def _build_metric_formulas() -> dict[str, str]:
    total = "(tn + fp + fn + tp)"
    negatives = "(tn + fp)"
    positives = "(fn + tp)"
    formulas = {
        "case_count": total,
        "legitimate_support": negatives,
        "fraud_support": positives,
        "accuracy": _safe_divide_sql("tn + tp", total),
        "mse": _safe_divide_sql("fp + fn", total),
        "r2": f"1 - try_divide(double(fp + fn) * {total}, double({negatives}) * {positives})",
        "legitimate_precision": _safe_divide_sql("tn", "tn + fn"),
        "legitimate_recall": _safe_divide_sql("tn", negatives),
        "legitimate_f1": _safe_divide_sql("2 * tn", "2 * tn + fp + fn"),
        "fraud_precision": _safe_divide_sql("tp", "tp + fp"),
        "fraud_recall": _safe_divide_sql("tp", positives),
        "fraud_f1": _safe_divide_sql("2 * tp", "2 * tp + fp + fn"),
    }
    for metric in CLASS_METRICS:
        legit_sql = formulas[f"legitimate_{metric}"]
        fraud_sql = formulas[f"fraud_{metric}"]
        formulas[f"macro_{metric}"] = f"({legit_sql} + {fraud_sql}) / 2"
        formulas[f"weighted_{metric}"] = _safe_divide_sql(
            f"{negatives} * {legit_sql} + {positives} * {fraud_sql}", total
        )
    return formulas


# Maps each metric name to a SQL expression over the confusion matrix counts.
METRIC_FORMULAS = _build_metric_formulas()


def filter_evaluable(predictions: DataFrame) -> DataFrame:
    """Keep the rows that have both a known label and a predicted class."""
    return predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")


def compute_confusion_counts(
    predictions: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    *,
    packed: bool = False,
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` for each group that has evaluable rows.

    If ``packed`` is true, rows are treated as pre-aggregated and weighted by their ``cases`` column.
    """
    count_template = "sum(IF({}, cases, 0))" if packed else "count_if({})"
    aggs = [
        expr(
            count_template.format(f"label = {label} AND prediction = {prediction}")
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return filter_evaluable(predictions).groupBy(*group_cols).agg(*aggs)


def with_metrics(counts: DataFrame, *metric_names: str) -> DataFrame:
    """Add the named metrics from ``METRIC_FORMULAS`` to the output of ``compute_confusion_counts``."""
    return counts.selectExpr(
        "*", *(f"{METRIC_FORMULAS[name]} AS {name}" for name in metric_names)
    )


def confusion_table(
    counts: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Unpivot the confusion counts into four rows per group, each with its percentage of the label's support."""
    support = {
        0: METRIC_FORMULAS["legitimate_support"],
        1: METRIC_FORMULAS["fraud_support"],
    }
    stack_args = ", ".join(
        f"{label}, {prediction}, {cell}, try_divide(100 * {cell}, {support[label]})"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(
        *group_cols,
        f"stack(4, {stack_args}) AS (label, prediction, case_count, row_pct)",
    )


def per_class_metrics(
    counts: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision, recall and F1 for each class, plus their macro and weighted averages."""
    report_rows = {
        "0": ("legitimate", "legitimate_support"),
        "1": ("fraud", "fraud_support"),
        "macro avg": ("macro", "case_count"),
        "weighted avg": ("weighted", "case_count"),
    }
    stack_args = ", ".join(
        f"'{name}', {prefix}_precision, {prefix}_recall, {prefix}_f1, {support}, accuracy"
        for name, (prefix, support) in report_rows.items()
    )
    output_cols = (
        "class_name, precision_score, recall_score, f1_score, support, accuracy"
    )
    return with_metrics(counts, *METRIC_FORMULAS).selectExpr(
        *group_cols, f"stack(4, {stack_args}) AS ({output_cols})"
    )
