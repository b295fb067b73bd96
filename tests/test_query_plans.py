"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from claimsieve.jobs import JOBS


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan_text: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_text))
        )
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    trend_plan = plan("monthly_risk_trend")
    assert "GreaterThanOrEqual(claim_date,2024-12-15)" in trend_plan
    assert columns_read(trend_plan) == {
        "claim_id",
        "claim_date",
        "claim_amount",
        "score",
    }
    assert "GreaterThan(claim_amount,0.00)" in plan("service_center_risk")
    assert "product_type" not in columns_read(plan("repeat_customer_summary"))
    assert columns_read(plan("class_report")) == {"model_name", "label", "prediction"}


@pytest.mark.parametrize(
    "name",
    ["service_center_risk", "repeat_customer_profiles", "repeat_customer_summary"],
)
def test_distinct_counts_avoid_expand_collect_set_and_joins(plan, name):
    assert not re.search("Expand|collect_set|Join", plan(name))


def test_top_investigations_avoids_global_sort(plan):
    plan_text = plan("top_investigations")
    assert (
        "TakeOrderedAndProject" in plan_text
        and "rangepartitioning" not in plan_text
        and "SinglePartition" not in plan_text
    )


@pytest.mark.parametrize(
    "name", ["filter_value_outliers", "scale_robust", "scatter_sample"]
)
def test_fitted_transforms_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name", ["investigation_savings_curve", "precision_recall_points"]
)
def test_running_sum_windows_are_partitioned_by_slice(plan, name):
    partition_cols = re.findall(
        r"windowspecdefinition\((\w+)[^\]]*? AS running_", plan(name)
    )
    assert partition_cols and set(partition_cols) == {"_slice"}


@pytest.mark.parametrize(
    "name", ["derive_features", "encode_new_claims", "roc_points", "high_risk_centres"]
)
def test_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan(name))


def test_python_udf_receives_only_bodies_spark_cannot_parse(plan):
    plan_text = plan("validation_failure_counts")
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_text)
    (udf_argument,) = re.findall(r"Arguments: \[reduce_bodies\((.*)", plan_text)
    assert "isnull(wrapped" in udf_argument


def test_investigation_summary_reuses_exchange_without_materializing(
    spark, small_dir, capsys
):
    summary_df = JOBS["investigation_summary"](spark, small_dir)
    summary_df.collect()
    summary_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
    assert all(small_dir in file for file in summary_df.inputFiles())


def test_lookup_above_broadcast_limit_uses_sort_merge_join(plan, request):
    assert "SortMergeJoin" not in plan("centre_risk_lookup")
    request.getfixturevalue("large_lookups")
    assert "SortMergeJoin" in plan("centre_risk_lookup")
