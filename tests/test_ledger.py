import re
import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from claimsieve.plans import ledger
from claimsieve.settings import DEFAULTS
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    read_parquet_output,
)
from tests.tables import make_edge_case_tables, write_tables

PURCHASE_DATE = date(2026, 1, 1)


@pytest.fixture(scope="module")
def one_centre(spark, tmp_path_factory) -> str:
    """Write ten claims of 1050 each for eight customers; claim n is filed 12 + n days after purchase."""
    claims = [
        (
            f"C{n}",
            n % 8,
            "Hub",
            "TV",
            PURCHASE_DATE,
            PURCHASE_DATE + timedelta(12 + n),
            Decimal(1050),
            ["Yes", "YES"][n % 2],
        )
        for n in range(10)
    ]
    scores = [(f"C{n}", Decimal(n) / 10) for n in range(10)]
    return write_tables(
        tmp_path_factory.mktemp("centre"), claims=claims, claim_scores=scores
    )


def test_centre_risk_score_matches_manual_calculation(spark, one_centre):
    centre = ledger.service_center_risk(spark, one_centre).first()
    assert (centre.early_failure_pct, centre.claims_per_customer) == (
        30,
        Decimal("1.25"),
    )
    assert centre.risk_score == Decimal("12") + Decimal("1.5") + Decimal("0.15")


def test_fraud_label_is_case_sensitive_unless_ignore_label_case_is_set(
    spark, one_centre
):
    ignore_case_settings = DEFAULTS.updated({"ledger": {"ignore_label_case": True}})
    assert ledger.product_fraud_loss(spark, one_centre).first().confirmed_fraud == 5
    assert (
        ledger.product_fraud_loss(spark, one_centre, settings=ignore_case_settings)
        .first()
        .confirmed_fraud
        == 10
    )


@pytest.mark.parametrize(
    ("job", "falling"),
    [
        (ledger.service_center_risk, "nvl(risk_score, -1)"),
        (ledger.product_fraud_loss, "fraud_rate_pct"),
        (ledger.invalid_date_breakdown, "invalid_claims"),
        (ledger.monthly_risk_trend, "claim_year * 12 + claim_month"),
        (ledger.top_investigations, "-investigation_rank"),
    ],
)
def test_reports_are_sorted(spark, odd_dir, job, falling):
    values = [row[0] for row in job(spark, odd_dir).selectExpr(falling).collect()]
    assert len(values) > 2 and values == sorted(values, reverse=True)


def test_analysis_run_writes_all_reports_and_overwrites_on_rerun(
    spark, odd_dir, one_centre, out_dir
):
    reports_dir = Path(out_dir, "ledger_analysis")
    status = ledger.claims_analysis_run(spark, odd_dir, out_dir=out_dir).collect()
    assert [row.report_no for row in status] == list(range(1, 9))
    assert len({(row.status, row.executed_at) for row in status}) == 1
    for row in status:
        report = read_parquet_output(reports_dir / row.report_name)
        assert report.num_rows == row.row_count
        assert_matches_definition(report, row.report_name, odd_dir)

    overrides = {
        "early_failure_days": 16,
        "top_k": 4,
        "min_group_claims": 2,
        "as_of": "2028-01-21",
    }
    settings = DEFAULTS.updated({"ledger": overrides, "risk": {"high": 0.9}})
    ledger.claims_analysis_run(spark, one_centre, out_dir=out_dir, settings=settings)
    assert read_parquet_output(reports_dir / "top_investigations")[
        "claim_id"
    ].to_pylist() == ["C9", "C8", "C7", "C6"]
    assert read_parquet_output(reports_dir / "investigation_summary")[
        "high_risk_in_top_k"
    ].to_pylist() == [1]
    assert read_parquet_output(reports_dir / "service_center_risk")[
        "early_failure_pct"
    ].to_pylist() == [50]
    assert read_parquet_output(reports_dir / "monthly_risk_trend")[
        "total_claims"
    ].to_pylist() == [2]


def test_analysis_run_shares_scan_and_ranks_flagged_claims_once(
    spark, one_centre, out_dir, monkeypatch
):
    scans_by_report = {}
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path, **options):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        scans_by_report[Path(path).name] = [
            leaves.apply(i).simpleString(100) for i in range(leaves.size())
        ]
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    ledger.claims_analysis_run(spark, one_centre, out_dir=out_dir)
    scans = [scan for report_scans in scans_by_report.values() for scan in report_scans]
    assert sum(bool(re.match("FileScan.*purchase_date", scan)) for scan in scans) == 3
    assert (
        sum(
            scan.startswith("InMemoryTableScan")
            for scan in scans_by_report["investigation_summary"]
        )
        == 1
    )


@pytest.mark.parametrize("copies", [0, 2], ids=["no rows", "repeated and null ids"])
def test_analysis_run_matches_standalone_reports(spark, tmp_path, out_dir, copies):
    tables = make_edge_case_tables()
    invalid_claim = {
        "service_center": "Annex",
        "product_type": "Fan",
        "purchase_date": PURCHASE_DATE,
        "fraud_label": "Yes",
    }
    claims = [
        *tables["claims"],
        {},
        invalid_claim,
        invalid_claim | {"claim_date": PURCHASE_DATE - timedelta(3)},
    ]
    scores = [
        (claim_id, score) for claim_id, score in tables["claim_scores"] if score
    ] + [(None, Decimal(1))]
    data_dir = write_tables(
        tmp_path, claims=claims * copies, claim_scores=scores * copies
    )
    for row in ledger.claims_analysis_run(spark, data_dir, out_dir=out_dir).collect():
        report = read_parquet_output(f"{out_dir}/ledger_analysis/{row.report_name}")
        assert report.num_rows == row.row_count
        assert_same_rows(
            report, getattr(ledger, row.report_name)(spark, data_dir).toArrow()
        )
        assert_matches_definition(report, row.report_name, data_dir)


def test_failed_analysis_run_clears_previous_status(
    spark, one_centre, tmp_path, out_dir
):
    ledger.claims_analysis_run(spark, one_centre, out_dir=out_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ledger.claims_analysis_run(spark, str(tmp_path / "nothing"), out_dir=out_dir)
    assert read_parquet_output(f"{out_dir}/ledger_analysis/status").num_rows == 0


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        """SELECT service_center, count(*) AS n, count(DISTINCT customer_id) AS customers,
                  count(DISTINCT product_type) AS products
           FROM claims WHERE claim_date >= purchase_date AND claim_amount > 0 GROUP BY 1 HAVING n >= 10""",
        data_dir,
    ).to_pylist()
    estimates = {
        row.service_center: row
        for row in ledger.approx_center_reach(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for centre in exact_counts:
        row = estimates[centre["service_center"]]
        assert row.total_claims == centre["n"]
        assert row.customer_estimate == pytest.approx(centre["customers"], rel=0.05)
        assert row.product_estimate == pytest.approx(centre["products"], rel=0.05)
        assert (row.claims_per_customer is None) == (centre["customers"] == 0)


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1, 2)])
def test_upsert_is_idempotent_and_independent_of_batch_order(
    spark, odd_dir, tmp_path, out_dir, order
):
    tables = make_edge_case_tables()
    for batch_index in order:
        updates = tables["score_updates"][batch_index::3]
        data_dir = write_tables(
            tmp_path, claim_scores=tables["claim_scores"], score_updates=updates
        )
        merged_df = ledger.upsert_claim_scores(spark, data_dir, out_dir=out_dir)
    assert_matches_definition(merged_df.toArrow(), "upsert_claim_scores", odd_dir)


def test_upsert_accepts_previous_output_as_input(spark, odd_dir, tmp_path, out_dir):
    tables = make_edge_case_tables()
    updates = tables["score_updates"]
    first_dir = write_tables(
        tmp_path / "a", claim_scores=tables["claim_scores"], score_updates=updates[::2]
    )
    ledger.upsert_claim_scores(spark, first_dir, out_dir=out_dir)
    second_dir = write_tables(tmp_path / "b", score_updates=updates[1::2])
    shutil.copytree(f"{out_dir}/merged_scores", f"{second_dir}/claim_scores.parquet")
    incremental_df, full_df = (
        ledger.upsert_claim_scores(spark, path).drop("change_type")
        for path in (second_dir, odd_dir)
    )
    assert_same_rows(incremental_df.toArrow(), full_df.toArrow())


def test_trend_as_of_date_defaults_to_today(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("CLAIMSIEVE_AS_OF")
    claims = [
        {"claim_id": str(days), "claim_date": date.today() - timedelta(days)}
        for days in (0, 725, 735)
    ]
    trend_df = ledger.monthly_risk_trend(
        spark, write_tables(tmp_path, claims=claims, claim_scores=[])
    )
    assert sum(row.total_claims for row in trend_df.collect()) == 2


def test_refiled_claims_finds_duplicates_in_view_and_writes_deduplicated_ledger(
    spark, tmp_path, out_dir
):
    centres = {
        "c3": "Hub",
        "c1": "Hub",
        "C2": "Hub",
        "c4": "hub",
        "c5": "",
        "c6": None,
        "c7": None,
    }
    claims = [
        {"claim_id": key, "service_center": centre, "fraud_label": key}
        for key, centre in centres.items()
    ]
    claims_df = spark.read.parquet(
        f"{write_tables(tmp_path, claims=claims)}/claims.parquet"
    )
    claims_df.selectExpr("*", "'kept' AS remark").createOrReplaceGlobalTempView(
        "claims"
    )
    duplicates = ledger.refiled_claims(
        spark, "catalog:global_temp", out_dir=out_dir
    ).collect()
    assert sorted(row[:4] for row in duplicates) == [
        ("c1", "C2", 2, 3),
        ("c3", "C2", 3, 3),
        ("c7", "c6", 2, 2),
    ]

    deduplicated = read_parquet_output(f"{out_dir}/filed_once/claims.parquet")
    assert sorted(deduplicated["claim_id"].to_pylist()) == ["C2", "c4", "c5", "c6"]
    assert "remark" in deduplicated.column_names
    assert ledger.refiled_claims(spark, f"{out_dir}/filed_once").count() == 0
    with pytest.raises(ValueError, match="replace the input"):
        ledger.refiled_claims(spark, f"{out_dir}/filed_once/", out_dir=out_dir)


def test_upsert_quarantines_each_invalid_update_once(spark, odd_dir, out_dir):
    for _ in range(2):
        ledger.upsert_claim_scores(spark, odd_dir, out_dir=out_dir)
    rejected = read_parquet_output(f"{out_dir}/rejected_updates")
    expected_sql = "SELECT DISTINCT * FROM score_updates WHERE claim_id IS NULL OR score IS NULL OR scored_at IS NULL"
    assert_same_rows(rejected.drop(["reason"]), run_sql(expected_sql, odd_dir))
    assert all(
        ("claim_id" in row["reason"]) == (row["claim_id"] is None)
        for row in rejected.to_pylist()
    )
    assert_matches_definition(
        read_parquet_output(f"{out_dir}/merged_scores").drop(["update_id"]),
        "upsert_claim_scores",
        odd_dir,
    )


def test_profile_partition_count_scales_with_claim_count(spark, small_dir, monkeypatch):
    monkeypatch.setattr("claimsieve.operators.ledger.CLAIMS_PER_TASK", 50)
    profiles_df = ledger.repeat_customer_profiles(spark, small_dir)
    assert (
        profiles_df.rdd.getNumPartitions()
        >= spark.read.parquet(f"{small_dir}/claims.parquet").count() / 50
    )
    assert_matches_definition(
        profiles_df.toArrow(), "repeat_customer_profiles", small_dir
    )


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def make_customer_claims(customer_ids: list) -> list[tuple]:
    """Build one claim with valid dates per entry, using repeated and null centres, products and amounts."""
    centres = ["Hub", "", None]
    products = ["TV", "TV", "tv", None]
    amounts = [Decimal(-5), None, None, Decimal(70), 0]
    return [
        (
            f"C{n}",
            customer_id,
            centres[n % 3],
            products[n % 4],
            PURCHASE_DATE,
            PURCHASE_DATE + timedelta(n % 97),
            amounts[n % 5],
            None,
        )
        for n, customer_id in enumerate(customer_ids)
    ]


@pytest.mark.parametrize("large", [-1, None])
def test_profiles_shuffle_claims_once_and_preaggregate_skewed_keys(
    spark, tmp_path, large
):
    data_dir = write_tables(
        tmp_path,
        claims=make_customer_claims([n // 2 for n in range(2000)] + [large] * 1000),
    )
    profiles_df = ledger.repeat_customer_profiles(spark, data_dir)
    profiles_df.collect()
    assert (
        2000
        <= count_shuffled_rows(profiles_df._jdf.queryExecution().executedPlan())
        < 2100
    )
    assert_matches_definition(
        profiles_df.toArrow(), "repeat_customer_profiles", data_dir
    )


@pytest.mark.parametrize(
    "customers",
    [
        [],
        [7],
        [None] * 9,
        [*range(200), *range(100), None, None],
        [*range(200), None, None, *[5, 6] * 100],
    ],
    ids=["no rows", "one claim", "all unknown", "none large", "two large"],
)
def test_profiles_are_correct_regardless_of_key_skew(spark, tmp_path, customers):
    claims = make_customer_claims(customers)
    undated_claims = [
        {"customer_id": customer_id, "service_center": "Annex"}
        for customer_id in customers[::7]
    ]
    data_dir = write_tables(tmp_path, claims=[*claims, *claims[1::10], *undated_claims])
    profiles_df = ledger.repeat_customer_profiles(spark, data_dir)
    assert_matches_definition(
        profiles_df.toArrow(), "repeat_customer_profiles", data_dir
    )
