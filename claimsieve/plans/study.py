"""Exploratory analysis of labelled claims: distributions, correlations and three baseline models."""

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from claimsieve.columns import (
    ATTRIBUTES,
    ATTRIBUTES_AND_LABEL,
    CATEGORICAL_ATTRIBUTES,
    IS_LABELLED,
    LABEL,
    NUMERIC_ATTRIBUTES,
    ROW_ID,
)
from claimsieve.functions.numbers import double_sql
from claimsieve.models import selection
from claimsieve.models.classifier import (
    Classifier,
    importance_table,
    run_each,
    training_rows,
)
from claimsieve.operators import cleaning, distributions, metrics, profiling, segments
from claimsieve.operators.correlation import correlation_matrix
from claimsieve.operators.encoding import CategoryCodes
from claimsieve.operators.splitting import assign_folds, holdout_split
from claimsieve.parallel import run_concurrently
from claimsieve.plans.dashboard import write_value_box_plots
from claimsieve.plans.quality import filter_value_outliers, write_quality_report
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import (
    create_local_df,
    materialize,
    output_folder,
    collect_to_local_df,
    write_table,
    write_tables,
)
from claimsieve.sources.tables import read_table

PREVIEW_ROWS = 5


def _encode_claims(claims: DataFrame) -> DataFrame:
    decoded = cleaning.decode_issue_codes(claims)
    return CategoryCodes.fit(decoded, CATEGORICAL_ATTRIBUTES).encode(decoded)


def _correlations(encoded: DataFrame) -> DataFrame:
    return correlation_matrix(encoded, ATTRIBUTES_AND_LABEL).drop("pair_count")


def encoded_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all attributes and the label after dropping claim value outliers and encoding categoricals."""
    return _correlations(_encode_claims(filter_value_outliers(spark, data_dir)))


def _write_data_profile(raw_claims: DataFrame, folder: str) -> None:
    spark = raw_claims.sparkSession
    tables = {
        "numeric_summary": lambda: profiling.describe(
            raw_claims, [*NUMERIC_ATTRIBUTES, LABEL]
        ),
        "first_rows": raw_claims.orderBy(ROW_ID).limit(PREVIEW_ROWS),
        "category_class_shares": lambda: segments.category_shares(raw_claims),
        "class_histograms": lambda: distributions.histograms(raw_claims),
        "claim_value_density": lambda: distributions.kernel_densities(
            raw_claims, "claim_value"
        ),
    }
    run_concurrently(
        spark,
        [
            lambda: write_quality_report(raw_claims, folder),
            lambda: write_value_box_plots(raw_claims, folder),
            lambda: write_tables(spark, tables, folder),
        ],
    )


def _search_report(rows: DataFrame, settings: Settings) -> DataFrame:
    report = []
    for name, trials in selection.grid_search(
        rows, settings.study.searches, "accuracy", settings
    ).items():
        best = selection.best_trial(trials)
        report += [
            (name, json.dumps(asdict(trial.spec)), trial.mean, trial is best)
            for trial in trials
        ]
    schema = "model_name string, params string, mean_accuracy double, is_best boolean"
    return create_local_df(rows.sparkSession, report, schema)


def _compare_models(encoded: DataFrame, folder: str, settings: Settings) -> DataFrame:
    spark = encoded.sparkSession
    labelled = encoded.filter(IS_LABELLED)
    medians = cleaning.compute_medians(labelled, NUMERIC_ATTRIBUTES)
    features_sql = ", ".join(
        f"coalesce({name}, {double_sql(medians.get(name, 0))})" for name in ATTRIBUTES
    )
    split = holdout_split(
        labelled.selectExpr(ROW_ID, LABEL, f"array({features_sql}) AS features"),
        settings.splits.holdout_share,
        stratified=False,
        seed=settings.seed,
    )

    specs = {name: search.default for name, search in settings.study.searches.items()}
    specs["logistic_regression"] = settings.study.logistic_regression
    train = assign_folds(
        split.filter("split_name = 'train'"), settings.splits.folds, settings.seed
    )
    with training_rows(train, ROW_ID) as rows:
        fit_tasks = {
            name: partial(Classifier.fit, spec, rows, settings.seed)
            for name, spec in specs.items()
        }
        classifiers, search_report = run_concurrently(
            spark,
            [
                lambda: run_each(spark, fit_tasks, settings.parallel_fits),
                lambda: _search_report(rows, settings),
            ],
        )

    scored = {
        name: model.score(split.withColumnRenamed(LABEL, "label"))
        for name, model in classifiers.items()
    }
    counts = collect_to_local_df(
        metrics.compute_confusion_counts(
            selection.stack_models(scored), ["model_name", "split_name"]
        )
    )
    test_counts = counts.filter("split_name = 'test'").drop("split_name")
    tables = {
        "grid_search": search_report,
        "class_report": metrics.per_class_metrics(test_counts),
        "feature_importances": importance_table(
            spark, classifiers, ATTRIBUTES, len(ATTRIBUTES)
        ).filter("model_name <> 'logistic_regression'"),
    }
    write_tables(spark, tables, folder)
    train_metrics = counts.filter("split_name = 'train'").selectExpr(
        "model_name",
        f"{metrics.METRIC_FORMULAS['case_count']} AS train_rows",
        f"{metrics.METRIC_FORMULAS['accuracy']} AS train_accuracy",
    )
    return train_metrics.join(
        broadcast(metrics.with_metrics(test_counts, "accuracy", "mse", "r2")),
        "model_name",
    )


def exploratory_study(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile the raw claims, then compare a decision tree, random forest and logistic regression on a holdout set.

    The models and correlations exclude claim value outliers. Writes the profile, chart tables,
    correlations, grid search results, classification reports and feature importances under ``study``.
    """
    raw_claims = read_table(spark, data_dir, "warranty")
    folder = f"{output_folder(spark, out_dir)}/study"

    def run_modelling() -> DataFrame:
        encoded = materialize(
            _encode_claims(cleaning.drop_outliers(raw_claims, "claim_value"))
        )
        write_table(_correlations(encoded), f"{folder}/encoded_correlations")
        return _compare_models(encoded, folder, settings)

    return run_concurrently(
        spark, [run_modelling, lambda: _write_data_profile(raw_claims, folder)]
    )[0]
