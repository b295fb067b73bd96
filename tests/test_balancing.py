"""Test nearest-neighbour search and oversampling against brute-force pairwise distances."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from claimsieve.columns import NUMERIC_ATTRIBUTES
from claimsieve.operators.balancing import oversample
from claimsieve.sources.storage import materialize
from tests.comparing import assert_same_rows, run_sql

NUMERIC_COLUMNS = list(NUMERIC_ATTRIBUTES)


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.sqrt(np.square(vectors[:, None] - vectors).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return distances


def read_complete_rows(data_dir: str, condition: str) -> pd.DataFrame:
    table = run_sql(
        f"SELECT row_id, fraud, {', '.join(NUMERIC_COLUMNS)} FROM warranty WHERE {condition}",
        data_dir,
    )
    return table.to_pandas().dropna().set_index("row_id").sort_index()


def test_oversamples_small_negative_class_uniformly_and_deterministically(spark):
    df = spark.range(6006).selectExpr(
        "id AS row_id", "int(id >= 6) AS fraud", "sqrt(id) AS x"
    )
    balanced = oversample(df, {"x": 1}).toArrow()
    assert_same_rows(balanced, oversample(df.repartition(3), {"x": 1}).toArrow())
    synthetic = balanced.to_pandas().query("synthetic")
    assert set(synthetic.fraud) == {0} and set(synthetic.row_id.value_counts()) == {999}
    assert (
        synthetic.groupby(["row_id", "neighbour_id"]).size().between(150, 250).sum()
        == 30
    )
    np.testing.assert_allclose(
        synthetic.gap.quantile([0, 0.25, 0.5, 0.75, 1]),
        [0, 0.25, 0.5, 0.75, 1],
        atol=0.03,
    )


def test_oversample_adds_no_rows_to_balanced_classes(spark):
    df = spark.range(20).selectExpr("id AS row_id", "int(id % 2) AS fraud", "id AS x")
    assert oversample(df, {"x": 1}).count() == 20


def test_oversample_requires_six_rows_per_class(spark):
    df = spark.range(50).selectExpr("id AS row_id", "int(id < 5) AS fraud", "id AS x")
    with pytest.raises(
        ValueError, match="at least 6 rows in each class, but class 1 has 5"
    ):
        oversample(df, {"x": 1})
