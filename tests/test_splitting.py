import numpy as np
import pandas as pd
import pytest

from claimsieve.operators import splitting
from claimsieve.plans import dashboard
from claimsieve.settings import DEFAULTS
from tests.comparing import run_sql


def make_labelled_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id AS row_id", "int(id % 7 = 0) AS fraud")


def query_row_ids(data_dir: str, condition: str) -> list[int]:
    return run_sql(
        f"SELECT row_id FROM warranty WHERE {condition} ORDER BY 1", data_dir
    )["row_id"].to_pylist()


@pytest.mark.parametrize("count", [0, 1, 9, 200_003])
def test_stratified_split_has_exact_proportions(spark, count):
    sizes = (
        splitting.three_way_split(make_labelled_df(spark, count))
        .groupBy("fraud", "split_name")
        .count()
        .toPandas()
    )
    assert sizes["count"].sum() == count
    for _, class_counts in sizes.groupby("fraud"):
        counts_by_split = class_counts.set_index("split_name")["count"]
        for name in ("test", "validation"):
            assert abs(counts_by_split.get(name, 0) - 0.2 * counts_by_split.sum()) < 1


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def assign_splits(df, settings=DEFAULTS) -> pd.Series:
        return (
            splitting.three_way_split(df, settings)
            .toPandas()
            .set_index("row_id")
            .split_name.sort_index()
        )

    df = make_labelled_df(spark, 6000)
    baseline = assign_splits(df)
    assert baseline.equals(assign_splits(df.orderBy(-df.row_id).repartition(5)))
    assert (
        baseline == assign_splits(df, DEFAULTS.updated({"seed": 1}))
    ).mean() == pytest.approx(0.44, abs=0.03)
    assert abs(np.corrcoef(baseline.index, baseline == "test")[0, 1]) < 0.05


def test_folds_are_independent_of_the_split(spark):
    assignments = splitting.assign_folds(
        splitting.three_way_split(make_labelled_df(spark, 20000)), 5, DEFAULTS.seed
    ).toPandas()
    assert np.allclose(
        pd.crosstab(assignments.split_name, assignments.fold, normalize="index"),
        0.2,
        atol=0.03,
    )


def test_holdout_split_rejects_fraction_that_leaves_no_training_rows(spark):
    with pytest.raises(ValueError, match="leave rows"):
        splitting.holdout_split(
            make_labelled_df(spark, 10), 1.0, stratified=False, seed=1
        )


def test_scatter_sample_selects_ten_percent_of_each_class(spark, medium_dir):
    sample = dashboard.scatter_sample(spark, medium_dir).toPandas()
    assert sample.row_id.is_unique and sample.equals(
        dashboard.scatter_sample(spark, medium_dir).toPandas()
    )
    for fraud, class_sample in sample.groupby("fraud"):
        eligible_ids = query_row_ids(
            medium_dir,
            f"fraud = {fraud} AND product_age + claim_value + call_details IS NOT NULL",
        )
        assert set(class_sample.row_id) <= set(eligible_ids)
        assert (
            abs(len(class_sample) - 0.1 * len(eligible_ids))
            <= 1.5 * len(eligible_ids) ** 0.5
        )
