import numpy as np
import pandas as pd
import pytest
from claimsieve.plans import evaluation
from claimsieve.plans.definitions import sql_definition
from claimsieve.sources.storage import create_local_df
from tests.comparing import run_sql, read_json_output


@pytest.fixture(scope="module")
def six_cases(spark):
    cases = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.4), (1, 0.4), (0, 0.1)]
    return create_local_df(
        spark,
        [("m", *case) for case in cases],
        "model_name string, label int, probability double",
    )


def assert_ranking_metrics_close(estimated: pd.DataFrame, exact: pd.DataFrame) -> None:
    estimated, exact = (
        pdf.set_index("model_name").sort_index() for pdf in (estimated, exact)
    )
    assert estimated[["positives", "negatives"]].equals(
        exact[["positives", "negatives"]]
    )
    np.testing.assert_allclose(estimated.roc_auc, exact.roc_auc, atol=0.002)
    np.testing.assert_allclose(
        estimated.average_precision, exact.average_precision, atol=0.01
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "empty_dir"])
def test_approx_ranking_metrics_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimated = evaluation.approx_ranking_metrics(spark, data_dir).toArrow().to_pandas()
    assert_ranking_metrics_close(
        estimated, run_sql(sql_definition("ranking_metrics"), data_dir).to_pandas()
    )


def test_report_selects_first_model_on_tie(spark, odd_dir, out_dir):
    recommendations = evaluation.model_recommendations(
        spark, odd_dir, out_dir=out_dir
    ).collect()
    (report,) = read_json_output(f"{out_dir}/model_report")
    assert (
        report["best_model"],
        report["best_score"],
        len(report["model_comparison"]),
    ) == ("silent", 1, 7)
    assert report["recommendations"] == [
        row.asDict() for row in sorted(recommendations)
    ]


def test_saved_fold_scores_include_formatted_mean_and_std(spark, small_dir, out_dir):
    scores_df = evaluation.fold_score_table(spark, small_dir, out_dir=out_dir)
    saved_rows = read_json_output(f"{out_dir}/fold_scores")
    assert len(saved_rows) == scores_df.count() > 0
    for row in saved_rows:
        display_parts = row["display"].split(" ± ")
        assert [len(part) for part in display_parts] == [5, 5]
        assert list(map(float, display_parts)) == pytest.approx(
            [row["mean_score"], row["std_score"]], abs=0.000501
        )
