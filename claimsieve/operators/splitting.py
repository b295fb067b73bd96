"""Exact-size random splits without shuffling the rows.

Each row gets a pseudorandom number derived from its key. A few counting passes over the keys find
the thresholds that give exact split sizes, so assigning a row is just a comparison. Splits are
deterministic for the same rows and seed, regardless of ordering, partitioning or task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsieve.columns import CLASSES, LABEL, ROW_ID
from claimsieve.functions.numbers import double_sql
from claimsieve.functions.randomness import uniform
from claimsieve.operators.quantiles import values_at_ranks
from claimsieve.settings import DEFAULTS, Settings


def assign_splits(
    df: DataFrame,
    output_col: str,
    fractions: Sequence[float],
    *,
    key: str = ROW_ID,
    stratified: bool,
    seed: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Assign each row a 0-based split index, with split boundaries at the cumulative ``fractions``.

    ``key`` must be unique. If ``stratified``, every row must be labelled, and each class is split
    separately. Different ``output_col`` names give independent assignments. If ``df`` is expensive
    to compute, ``keys`` can supply just its keys and labels for the counting passes.
    """

    def get_boundary_ranks(count: int) -> list[int]:
        return [int(count * fraction + 0.5) for fraction in fractions]

    random_df = df.withColumn(output_col, uniform(seed, output_col, key))
    strata = [f"{LABEL} = {value}" for value in CLASSES] if stratified else ["true"]
    scan_df = (
        random_df
        if keys is None
        else keys.withColumn(output_col, uniform(seed, output_col, key))
    )
    order_stats = values_at_ranks(
        scan_df,
        [f"IF({stratum}, {output_col}, NULL)" for stratum in strata],
        get_boundary_ranks,
    )
    when_clauses = " ".join(
        f"WHEN {stratum} AND {output_col} < {double_sql(stats.at.get(rank, 1))} THEN {split_idx}"
        for stratum, stats in zip(strata, order_stats, strict=True)
        for split_idx, rank in enumerate(get_boundary_ranks(stats.count))
    )
    return random_df.withColumn(
        output_col, expr(f"CASE {when_clauses} ELSE {len(fractions)} END")
    )


def _assign_named_splits(
    df: DataFrame,
    holdout_shares: dict[str, float],
    key: str,
    stratified: bool,
    seed: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    if min(holdout_shares.values()) < 0 or sum(holdout_shares.values()) >= 1:
        raise ValueError(
            f"The held-out shares {holdout_shares} must not be negative and must leave rows to train on."
        )
    fractions = list(accumulate(holdout_shares.values()))
    split_df = assign_splits(
        df,
        "split_name",
        fractions,
        key=key,
        stratified=stratified,
        seed=seed,
        keys=keys,
    )
    names_sql = ", ".join(f"'{name}'" for name in (*holdout_shares, "train"))
    return split_df.withColumn("split_name", expr(f"elt(split_name + 1, {names_sql})"))


def three_way_split(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    key: str = ROW_ID,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``split_name``: 'train', 'validation' or 'test', stratified by class."""
    holdout_shares = {
        "test": settings.splits.test_share,
        "validation": settings.splits.validation_share,
    }
    return _assign_named_splits(df, holdout_shares, key, True, settings.seed, keys)


def holdout_split(
    df: DataFrame, test_share: float, *, stratified: bool, seed: int, key: str = ROW_ID
) -> DataFrame:
    """Add ``split_name``: 'test' for ``test_share`` of the rows and 'train' for the rest."""
    return _assign_named_splits(df, {"test": test_share}, key, stratified, seed)


def assign_folds(
    df: DataFrame, num_folds: int, seed: int, key: str = ROW_ID
) -> DataFrame:
    """Add a stratified ``fold`` index; within a class, fold sizes differ by at most one row."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    fractions = [i / num_folds for i in range(1, num_folds)]
    return assign_splits(df, "fold", fractions, key=key, stratified=True, seed=seed)
