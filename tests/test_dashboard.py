from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from claimsieve.columns import NUMERIC_ATTRIBUTES
from claimsieve.operators.correlation import correlation_matrix
from claimsieve.plans import dashboard, quality
from tests.comparing import assert_matches_definition, run_sql, read_parquet_output
from tests.tables import write_tables


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_density_approximates_exact_gaussian_kde(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    claims = (
        run_sql("SELECT fraud, claim_value FROM warranty", data_dir)
        .to_pandas()
        .dropna()
    )
    actual = (
        dashboard.claim_value_density(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    for fraud in (0, 1):
        values = claims.claim_value[claims.fraud == fraud].to_numpy()
        curve = actual[actual.fraud == fraud]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100
        )
        expected = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.claim_value, grid)
        np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())


def test_constant_valued_class_has_single_bin_and_no_density(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        warranty=[{"row_id": n, "fraud": 1, "claim_value": 0.1} for n in range(9)],
    )
    assert dashboard.claim_value_density(spark, data_dir).isEmpty()
    bins = dashboard.class_histograms(spark, data_dir).collect()
    assert [tuple(row) for row in bins] == [("claim_value", 1, 0, 0.1, 0.1, 9)]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "empty_dir"])
def test_approx_column_profile_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    claims = run_sql("SELECT * EXCLUDE (row_id) FROM warranty", data_dir).to_pandas()
    profile = quality.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(claims)
    for name, null_count, distinct_count, *quartiles in profile:
        values = claims[name].dropna()
        assert null_count == len(claims) - len(values)
        assert distinct_count == pytest.approx(values.nunique(), rel=0.05)
        if name not in NUMERIC_ATTRIBUTES or values.empty:
            assert quartiles == [None] * 3
            continue
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                (values < estimate).mean() - 0.01
                <= probability
                <= (values <= estimate).mean() + 0.01
            )


def test_correlation_matrix_handles_large_offsets_nulls_and_multiple_batches(spark):
    rng = np.random.default_rng(6)
    signal = np.sort(rng.normal(size=30000))
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + signal,
            "upper": np.where(signal > 0, signal + rng.normal(size=30000), np.nan),
            "lower": np.where(signal < 0, -signal, np.nan),
            "step": np.where(signal > 0, 0.1, signal),
        }
    )
    df = spark.createDataFrame(pdf).coalesce(2)
    actual = correlation_matrix(df, list(pdf)).toPandas()
    actual = actual.pivot(
        index="column_a", columns="column_b", values="correlation"
    ).loc[list(pdf), list(pdf)]
    np.testing.assert_allclose(
        actual, pdf.assign(offset=pdf.offset - 1e9).corr(), atol=1e-6
    )
    assert np.isnan(actual.upper.step) and actual.offset.offset == 1
    np.testing.assert_array_equal(actual, actual.T)


def test_centre_fraud_rates_round_half_even(spark, tmp_path):
    counts_by_centre = {10: (1, 16), 11: (3, 16), 12: (0, 4), 13: (1, 20)}
    rows = [
        {
            "row_id": centre * 100 + n,
            "service_centre": centre,
            "fraud": int(n < fraud_count),
        }
        for centre, (fraud_count, total) in counts_by_centre.items()
        for n in range(total)
    ]
    matrix_df = dashboard.centre_risk_matrix(
        spark, write_tables(tmp_path, warranty=rows)
    )
    assert [
        tuple(row)
        for row in matrix_df.select("fraud_rate", "risk_score", "risk_level").collect()
    ] == [
        (Decimal("0.188"), Decimal("3.01"), "High"),
        (Decimal("0.050"), Decimal("1.00"), "Low"),
        (Decimal("0.062"), Decimal("0.99"), "Medium"),
        (0, 0, None),
    ]


def test_overview_overwrites_every_chart_table(spark, small_dir, odd_dir, out_dir):
    for data_dir in (small_dir, odd_dir):
        summary = dashboard.dashboard_overview(spark, data_dir, out_dir=out_dir).first()
    charts = (
        "product_class_counts",
        "fraud_rates_by_segment",
        "class_histograms",
        "numeric_correlations",
    )
    for name in (*charts, "claim_value_boxes"):
        assert_matches_definition(
            read_parquet_output(f"{out_dir}/overview/{name}"), name, odd_dir
        )
    box_plots, outliers, counts, scatter = (
        read_parquet_output(f"{out_dir}/overview/{name}").to_pandas()
        for name in (
            "claim_value_boxes",
            "claim_value_outliers",
            "class_counts",
            "scatter_sample",
        )
    )
    assert outliers.fraud.value_counts().to_dict() == dict(
        zip(box_plots.fraud, box_plots.outlier_count, strict=True)
    )
    assert counts.claim_count.sum() == summary.fraud_claims + summary.legitimate_claims
    assert len(scatter) == dashboard.scatter_sample(spark, odd_dir).count()


def test_business_insights_writes_four_recommendations(spark, small_dir, out_dir):
    insights = dashboard.business_insights(spark, small_dir, out_dir=out_dir).first()
    recommendations = dict(
        zip(
            *read_parquet_output(f"{out_dir}/insights/recommendations")
            .to_pydict()
            .values(),
            strict=True,
        )
    )
    assert (
        insights.riskiest_product in recommendations["product"]
        and insights.riskiest_region in recommendations["region"]
    )
    assert f" {insights.high_risk_centres} " in recommendations["centres"]
    assert f"{insights.avg_fraud_value:,.0f}" in recommendations["early_warning"]
    assert_matches_definition(
        read_parquet_output(f"{out_dir}/insights/centre_risk_matrix"),
        "centre_risk_matrix",
        small_dir,
    )


def test_saved_quality_report_includes_column_types(spark, small_dir, out_dir):
    quality.data_quality_report(spark, small_dir, out_dir=out_dir)
    types = {
        row["item"]: row["column_type"]
        for row in read_parquet_output(f"{out_dir}/quality_report").to_pylist()
    }
    assert (types["city"], types["claim_value"], types["fraud"], types["all"]) == (
        "string",
        "double",
        "int",
        None,
    )
