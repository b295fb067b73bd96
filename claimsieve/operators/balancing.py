"""Class balancing with class weights or synthetic oversampling (SMOTE)."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimsieve.columns import CLASSES, IS_LABELLED, LABEL, ROW_ID
from claimsieve.functions.numbers import double_sql
from claimsieve.functions.randomness import random_bits, uniform
from claimsieve.operators.lookups import get_shuffle_partitions
from claimsieve.operators.neighbours import Layout, nearest_neighbours
from claimsieve.operators.splitting import assign_splits
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import materialize

# Each row's draws are batched into runs of this length to maintain parallelism even for a tiny minority class.
DRAWS_PER_RUN = 64
# Approximate nearest neighbours are sufficient for oversampling, so cap the search cost per row.
OVERSAMPLING_LAYOUT = Layout(max_visits=24)


class BalancedDataset(NamedTuple):
    """Original and synthetic ``rows``, plus ``keys`` (``row_id``, ``draw``, label) that need no neighbour search."""

    rows: DataFrame
    keys: DataFrame


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each of the two classes."""
    class_counts = df.selectExpr(
        *(f"count_if({LABEL} = {label})" for label in CLASSES)
    ).first()
    return dict(zip(CLASSES, class_counts, strict=True))


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Compute the row count, proportion and balancing weight of each class present."""
    return (
        df.filter(IS_LABELLED)
        .groupBy(LABEL)
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            "*",
            "row_count / sum(row_count) OVER () AS class_share",
            "sum(row_count) OVER () / (count(*) OVER () * row_count) AS class_weight",
        )
    )


def find_scaled_neighbours(
    df: DataFrame, scales: Mapping[str, float], k: int, layout: Layout = Layout()
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``row_id`` after dividing each feature by its value in ``scales``."""
    vector_sql = ", ".join(
        f"{name} / {double_sql(scale)}" for name, scale in scales.items()
    )
    points_df = df.selectExpr(f"{ROW_ID} AS id", f"array({vector_sql}) AS vector")
    return nearest_neighbours(points_df, len(scales), k, layout).withColumnRenamed(
        "id", ROW_ID
    )


def _explode_runs(base_df: DataFrame) -> DataFrame:
    return base_df.filter("draws > 0").selectExpr(
        "*", f"explode(sequence(1L, draws, {DRAWS_PER_RUN})) AS first_draw"
    )


def _explode_draws(runs_df: DataFrame) -> DataFrame:
    last_draw_sql = f"least(first_draw + {DRAWS_PER_RUN - 1}, draws)"
    return runs_df.selectExpr(
        "*", f"explode(sequence(first_draw, {last_draw_sql})) AS draw"
    )


def _synthesize(
    minority_df: DataFrame,
    num_minority: int,
    num_synthetic: int,
    scales: Mapping[str, float],
    settings: Settings,
) -> BalancedDataset:
    seed = settings.seed
    num_neighbours = settings.features.neighbours
    draws_per_row, remainder = divmod(num_synthetic, num_minority)
    split_df, neighbours_df = run_concurrently(
        minority_df.sparkSession,
        [
            lambda: assign_splits(
                minority_df,
                "spared",
                [remainder / num_minority],
                stratified=False,
                seed=seed,
            ),
            lambda: find_scaled_neighbours(
                minority_df, scales, num_neighbours, OVERSAMPLING_LAYOUT
            ),
        ],
    )
    base_df = split_df.selectExpr("*", f"{draws_per_row + 1}L - spared AS draws")
    # Duplicate rows share the same few neighbours. At distance 0, join each row to itself instead
    # so that those neighbours do not become hot join keys.
    pairs_df = neighbours_df.selectExpr(
        "*", f"IF(distance = 0, {ROW_ID}, neighbour_id) AS far_id"
    )
    neighbour_features_df = minority_df.selectExpr(
        f"{ROW_ID} AS far_id", f"struct({', '.join(scales)}) AS far"
    )
    runs_df = _explode_runs(
        pairs_df.join(base_df, ROW_ID).join(neighbour_features_df, "far_id")
    )
    if draws_per_row >= DRAWS_PER_RUN:
        runs_df = runs_df.repartition(
            get_shuffle_partitions(runs_df), ROW_ID, "first_draw"
        )
    sampled_rank = (
        random_bits(32, seed, "neighbour", ROW_ID, "draw") % num_neighbours + 1
    )
    synthetic_df = (
        _explode_draws(runs_df)
        .filter(col("neighbour_rank") == sampled_rank)
        .withColumn("gap", uniform(seed, "gap", ROW_ID, "draw"))
        .selectExpr(
            ROW_ID,
            "draw",
            "neighbour_id",
            "gap",
            "true AS synthetic",
            LABEL,
            *(f"{name} + gap * (far.{name} - {name}) AS {name}" for name in scales),
        )
    )
    return BalancedDataset(
        synthetic_df,
        _explode_draws(_explode_runs(base_df)).select(ROW_ID, "draw", LABEL),
    )


def oversample(
    df: DataFrame, scales: Mapping[str, float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the original and synthetic rows from ``balance_classes``."""
    return balance_classes(df, scales, settings).rows


def balance_classes(
    df: DataFrame, scales: Mapping[str, float], settings: Settings = DEFAULTS
) -> BalancedDataset:
    """Oversample the minority class until both classes are the same size (SMOTE, Chawla et al. 2002).

    Each synthetic row is interpolated by a random fraction ``gap`` from the original row ``row_id``
    towards one of its nearest same-class neighbours, ``neighbour_id``. The number of synthetic rows
    per minority row differs by at most one. ``draw`` is 0 for original rows and numbers the
    synthetic rows generated from each.

    ``scales`` maps each feature to the divisor used when computing distances. All rows must have
    those features and a label.
    """
    class_counts = class_sizes(df)
    minority_label = min(class_counts, key=class_counts.get)
    if class_counts[minority_label] <= settings.features.neighbours:
        raise ValueError(
            f"Oversampling needs at least {settings.features.neighbours + 1} rows in each class, "
            f"but class {minority_label} has {class_counts[minority_label]}."
        )
    feature_exprs = [f"double({name}) AS {name}" for name in scales]
    original_df = df.selectExpr(
        ROW_ID,
        "0L AS draw",
        "bigint(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        "false AS synthetic",
        LABEL,
        *feature_exprs,
    )
    num_synthetic = max(class_counts.values()) - class_counts[minority_label]
    keys_df = original_df.select(ROW_ID, "draw", LABEL)
    if not num_synthetic:
        return BalancedDataset(original_df, keys_df)
    minority_df = materialize(
        df.filter(f"{LABEL} = {minority_label}").selectExpr(
            ROW_ID, LABEL, *feature_exprs
        )
    )
    synthetic = _synthesize(
        minority_df, class_counts[minority_label], num_synthetic, scales, settings
    )
    return BalancedDataset(
        original_df.unionByName(synthetic.rows), keys_df.unionByName(synthetic.keys)
    )


def balance_report(balanced_df: DataFrame) -> DataFrame:
    """Count the rows in each class before and after ``oversample``."""
    return balanced_df.groupBy(LABEL).agg(
        expr("count_if(NOT synthetic) AS rows_before"), expr("count(*) AS rows_after")
    )
