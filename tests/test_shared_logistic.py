"""Compare logistic regression models fitted in shared data passes with individual MLlib fits."""

import numpy as np
import pytest

from claimsieve.models.classifier import Classifier, fit_shared, training_rows
from claimsieve.models.shared_passes import Fit
from claimsieve.models.specs import Logistic
from claimsieve.operators.balancing import class_sizes
from tests.quick_settings import QUICK_SETTINGS


@pytest.mark.usefixtures("large_fits")
def test_coefficients_match_mllib_for_each_penalty(spark):
    df = spark.range(2000).selectExpr(
        "id",
        "int(sin(id) + cos(7 * id) > 1) AS fraud",
        "array(sin(id), 9 * cos(3 * id), id % 2, 0) AS features",
    )
    specs = [
        Logistic(c=0.01),
        Logistic(c=0.02, penalty="l1"),
        Logistic(penalty="elasticnet", balanced=True),
    ]
    with training_rows(df, "id") as train_df:
        conditions = {spec: f"id % 3 <> {fold}" for fold, spec in enumerate(specs)}
        tasks = {
            spec: Fit(spec, train_df, cond, class_sizes(train_df.filter(cond)))
            for spec, cond in conditions.items()
        }
        shared_fits = fit_shared(tasks, QUICK_SETTINGS)
        for spec, condition in conditions.items():
            reference = Classifier.fit(
                spec, train_df.filter(condition), QUICK_SETTINGS.seed
            ).model
            np.testing.assert_allclose(
                shared_fits[spec].model.terms,
                [*reference.coefficients, reference.intercept],
                atol=2e-3,
            )


def test_training_rows_preserves_features_as_double_arrays(spark):
    with training_rows(
        spark.range(3).selectExpr("id", "array(double(id)) AS features"), "id"
    ) as train_df:
        assert dict(train_df.dtypes)["features"] == "array<double>"
        assert [row.features for row in train_df.collect()] == [[0], [1], [2]]
