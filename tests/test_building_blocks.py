"""Test rounding, running totals, quantiles, lookups and storage against Python reference results."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from claimsieve.functions.numbers import rounded_ratio
from claimsieve.operators.lookups import ROW_BYTES, look_up
from claimsieve.operators.ordering import running_totals, rank_top_n
from claimsieve.operators.quantiles import (
    Quartiles,
    quantiles,
    quartiles,
    values_at_ranks,
)
from claimsieve.parallel import run_concurrently
from claimsieve.sources import storage
from claimsieve.sources.storage import create_local_df
from tests.tables import write_tables


@pytest.mark.parametrize(
    ("half_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_ratio_avoids_double_rounding(spark, half_even, mode):
    just_below_midpoint = (4_999_999_999_999, 10**15)
    pairs = [
        (1, 8),
        (3, 8),
        (-1, 8),
        (-3, 8),
        (2, 3),
        (0, 5),
        (10**18, 7),
        just_below_midpoint,
    ]
    df = create_local_df(spark, [*pairs, (1, 0), (None, 2)], "a long, b long")
    actual = [
        row[0]
        for row in df.select(
            rounded_ratio("a", "b", 22, 2, half_even=half_even)
        ).collect()
    ]
    assert actual == [
        *((Decimal(a) / b).quantize(Decimal("0.01"), mode) for a, b in pairs),
        None,
        None,
    ]


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "team": rng.choice(["hot"] * 6 + ["a", "z"], 3000),
            "place": rng.permutation(3000),
        }
    ).assign(amount=rng.integers(-5, 50, 3000))
    actual = running_totals(
        spark.createDataFrame(pdf),
        group_by=["team"],
        order_by=[desc("place")],
        measures=["amount"],
    )
    actual = actual.toPandas().sort_values("place", ascending=False)
    assert actual.running_amount.equals(actual.groupby("team").amount.cumsum())
    assert actual.total_amount.equals(actual.groupby("team").amount.transform("sum"))
    assert len(actual) == 3000


def test_rank_top_n_assigns_consecutive_ranks(spark):
    top_rows = rank_top_n(spark.range(5000), [desc("id")], 1500, "rank").collect()
    assert [tuple(row) for row in top_rows] == [
        (5000 - rank, rank) for rank in range(1, 1501)
    ]


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "spread": rng.normal(0, 1e4, 4001),
            "tied": rng.choice([-0.0, 0.0, 0.0, 1.0, 2.5], 4001),
            "adjacent": np.append(
                1e9 + np.spacing(1e9) * rng.integers(0, 500, 4000), 1.001e9
            ),
            "magnitudes": rng.choice([-1, 1], 4001)
            * 10.0 ** rng.uniform(-300, 300, 4001),
        }
    )
    probabilities = [0, 0.1234, 0.25, 0.5, 0.75, 1]
    actual = quantiles(spark.createDataFrame(pdf), list(pdf), probabilities)
    for name in pdf:
        np.testing.assert_allclose(
            actual[name], np.quantile(pdf[name], probabilities), rtol=1e-15
        )


def test_order_statistics_skip_nulls_and_out_of_range_ranks(spark):
    df = create_local_df(
        spark,
        [(9, None), (None, None), (1, None), (4, None), (2, None)],
        "x int, y int",
    )
    x_stats, y_stats = values_at_ranks(
        df, ["x", "y"], lambda count: [0, count - 1, count]
    )
    assert (x_stats.count, x_stats.at, y_stats.count) == (4, {0: 1, 3: 9}, 0)
    assert quartiles(df, ["x", "y"]) == {
        "x": Quartiles(1.75, 3, 5.25),
        "y": Quartiles(),
    }


def test_values_on_iqr_bounds_are_not_outliers(spark):
    df = create_local_df(
        spark, [(-2.0,), (-2.001,), (6.0,), (6.001,), (None,)], "x double"
    )
    actual = df.selectExpr(Quartiles(1, 2, 3).is_outlier("x")).collect()
    assert [row[0] for row in actual] == [False, True, False, True, False]


@pytest.mark.parametrize("hot_key", ["0", "777", "NULL"])
def test_large_lookup_preserves_rows_and_mitigates_key_skew(
    spark, large_lookups, hot_key
):
    df = spark.range(0, 8000, 1, 8).selectExpr(
        "id", f"IF(id % 4 > 0, {hot_key}, nullif(id % 1000, 8)) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id + 1 AS found")
    joined = (
        look_up(df, lookup_df, "key", 500 * ROW_BYTES)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined.id) == list(range(8000))
    assert joined.found.equals((joined.key + 1).where(joined.key < 500))
    assert joined.task.value_counts().max() < 3500


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(10)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, [lambda: storage.materialize(spark.range(5))]
        )
        assert inner_df.count() == 5
    assert outer_df.count() == 3 and not storage.exists(spark, inner_df.inputFiles()[0])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.session_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_publish_invalidates_previous_manifest(spark, out_dir):
    with storage.publishing(spark, out_dir) as manifest:
        manifest["edition"] = 1
    assert storage.require_manifest(spark, out_dir)["edition"] == 1
    with pytest.raises(OSError), storage.publishing(spark, out_dir):
        raise OSError("disk full")
    assert storage.read_manifest(spark, out_dir) is None


def test_default_fitted_folder_depends_on_data_and_settings(spark, tmp_path):
    source = f"{write_tables(tmp_path, warranty=[{'row_id': 1}])}/warranty.parquet"
    original_dir = storage.fitted_folder(spark, None, source)
    assert storage.fitted_folder(spark, None, source) == original_dir
    assert storage.fitted_folder(spark, None, source, "other settings") != original_dir
    write_tables(tmp_path, warranty=[{"row_id": 1}, {"row_id": 2}])
    assert storage.fitted_folder(spark, None, source) != original_dir
