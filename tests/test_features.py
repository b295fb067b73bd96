import json
from pathlib import Path

import numpy as np
import pytest

from claimsieve.columns import ATTRIBUTES, IS_LABELLED
from claimsieve.operators import cleaning
from claimsieve.operators.encoding import CategoryCodes
from claimsieve.operators.preprocessing import Preprocessor
from claimsieve.operators.scaling import Scaler
from claimsieve.plans import features, quality
from claimsieve.plans.definitions import sql_definition
from claimsieve.settings import DEFAULTS
from claimsieve.sources.storage import create_local_df
from claimsieve.sources.tables import read_table
from tests.comparing import assert_matches_definition, assert_same_rows, run_sql
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    """Return the model matrix for the edge-case tables and the output directory holding its fitted preprocessor."""
    out_dir = str(tmp_path_factory.mktemp("matrix"))
    return features.build_model_matrix(spark, odd_dir, out_dir=out_dir), out_dir


def test_clean_warranty_matches_hand_computed_values(spark, tmp_path, out_dir):
    rows = [
        {
            "row_id": 5,
            "city": "b",
            "claim_value": 1.0,
            "product_age": -4,
            "ac_1001_issue": 2,
        },
        {
            "row_id": 1,
            "city": "b",
            "claim_value": 1.0,
            "product_age": -4,
            "ac_1001_issue": 2,
        },
        {
            "row_id": 2,
            "city": "Z",
            "claim_value": 400000.0,
            "product_age": 9,
            "ac_1001_issue": 7,
        },
        {"row_id": 3},
    ]
    cleaned_df = quality.clean_warranty(
        spark, write_tables(tmp_path, warranty=rows), out_dir=out_dir
    )
    actual_df = cleaned_df.select(
        "row_id", "city", "claim_value", "product_age", "ac_1001_issue", "area", "fraud"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, "b", 1, 0, "replacement", None, None),
        (2, "Z", 100000, 9, "replacement", None, None),
        (3, "Z", 100000, 2.5, "replacement", None, None),
    ]
    assert json.loads(Path(out_dir, "cleaning_report.json").read_text()) == {
        "rows_kept": 3,
        "duplicates_removed": 1,
    }


def test_saved_fill_values_impute_new_claims(spark, odd_dir, out_dir):
    quality.fit_fill_values(spark, odd_dir, out_dir=out_dir)
    fill_values = cleaning.fill_values_from_report(
        spark.read.parquet(f"{out_dir}/fill_values")
    )
    cleaned_df = cleaning.clean_claims(
        read_table(spark, odd_dir, "new_claims"), fill_values
    )
    expected_sql = f"SELECT * EXCLUDE (row_id, fraud) FROM ({sql_definition('cleaned_claims')}) WHERE row_id IS NULL"
    assert_same_rows(cleaned_df.toArrow(), run_sql(expected_sql, odd_dir))


def test_deduplication_is_idempotent(spark, odd_dir):
    deduplicated_df = quality.drop_duplicate_claims(spark, odd_dir).drop("copies")
    assert cleaning.deduplicate_claims(deduplicated_df).where("copies > 1").isEmpty()


def test_category_codes_use_code_point_order_and_map_unseen_to_zero(spark):
    sorted_values = ["", "Z", "a", None, "～", "\U00020bb7"]
    df = create_local_df(
        spark,
        list(enumerate([*sorted_values, "nan", "unseen"])),
        "place int, city string",
    )
    encoded_df = CategoryCodes.fit(df.where("place < 6"), ["city"]).encode(df, "unseen")
    assert [row[1:] for row in sorted(encoded_df.collect())] == [
        *((code, 0) for code in range(6)),
        (3, 0),
        (0, 1),
    ]


def test_saved_preprocessor_reproduces_training_features(spark, odd_dir, built):
    matrix_df, out_dir = built
    claims_df = (
        cleaning.deduplicate_claims(read_table(spark, odd_dir, "warranty"))
        .drop("copies")
        .where(IS_LABELLED)
    )
    assert_same_rows(
        Preprocessor.load(spark, f"{out_dir}/preprocessing")
        .transform(claims_df)
        .toArrow(),
        matrix_df.toArrow(),
    )


def test_prepare_new_claims_requires_only_saved_preprocessor(
    spark, odd_dir, built, tmp_path, large_lookups
):
    new_claims_dir = write_tables(
        tmp_path, new_claims=make_edge_case_tables()["new_claims"]
    )
    prepared_df = features.prepare_new_claims(spark, new_claims_dir, out_dir=built[1])
    assert prepared_df.columns[1:] == built[0].columns[1:-1]
    assert_matches_definition(prepared_df.toArrow(), "prepare_new_claims", odd_dir)


def test_encode_new_claims_requires_only_saved_category_codes(
    spark, odd_dir, tmp_path, out_dir
):
    features.fit_category_codes(spark, odd_dir, out_dir=out_dir)
    new_claims_dir = write_tables(
        tmp_path, new_claims=make_edge_case_tables()["new_claims"]
    )
    encoded_df = features.encode_new_claims(spark, new_claims_dir, out_dir=out_dir)
    assert_matches_definition(encoded_df.toArrow(), "encode_new_claims", odd_dir)


def test_derived_features_and_scaling_are_configurable(spark, small_dir):
    settings = DEFAULTS.updated({"features": {"derived": False, "scaling": "minmax"}})
    matrix = features.build_model_matrix(spark, small_dir, settings=settings).toPandas()
    assert list(matrix) == ["row_id", *ATTRIBUTES, "fraud"]
    assert np.allclose(matrix[list(ATTRIBUTES)].agg(["min", "max"]).T, [0, 1])


@pytest.mark.parametrize("method", ["standard", "minmax", "robust"])
def test_reloaded_scaler_maps_constant_column_to_zero(spark, out_dir, method):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS constant", "int(NULL) AS absent"
    )
    Scaler.fit(df, df.columns, method).save(spark, out_dir)
    assert [
        tuple(row) for row in Scaler.load(spark, out_dir).scale(df).distinct().collect()
    ] == [(0, None)]


def test_rejects_unknown_scaling_method(spark):
    with pytest.raises(ValueError, match="standard, minmax, robust"):
        Scaler.fit(spark.range(3), ["id"], "log")
