"""Exact order statistics and quartiles by histogram refinement, without sorting or shuffling the values.

Spark's exact percentile collects all distinct values of a column in a single task. Instead, the first
scan builds a logarithmic histogram to locate the bin containing each target rank. Subsequent
scans subdivide only those bins until each holds a single value. This usually takes two or three
scans, and double precision bounds it at six. Only bin counts leave the executors.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from claimsieve.functions.numbers import double_sql
from claimsieve.sources.storage import create_local_df

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

BINS_PER_DOUBLING = 128
# The bin budget per refinement scan, shared across its ranges, and the minimum number of bins per range.
BINS_PER_SCAN = 2**17
MIN_BINS = 2**10


@dataclass
class OrderStatistics:
    """The non-null count of a series and its values at selected 0-based ranks."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)


class _ValueRange(NamedTuple):
    """The values of a series from ``low`` to ``high`` inclusive, starting at rank ``first_rank``."""

    series: int
    low: float
    high: float
    first_rank: int


def _count_bins(
    values_df: DataFrame, group_col: str, *bin_exprs: str
) -> dict[int, list[tuple[float, float, int]]]:
    """Return ``(min, max, count)`` for each bin in ascending order, keyed by ``group_col``."""
    counts_df = values_df.groupBy(group_col, *map(F.expr, bin_exprs)).agg(
        F.expr("min(value) AS least"),
        F.expr("max(value) AS greatest"),
        F.expr("count(*) AS size"),
    )
    columns = (
        counts_df.select(group_col, "least", "greatest", "size")
        .toArrow()
        .to_pydict()
        .values()
    )
    bins = defaultdict(list)
    for key, *bin_stats in sorted(zip(*columns, strict=True)):
        bins[key].append(tuple(bin_stats))
    return bins


def _subdivide_ranges(
    values_df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[int, list[tuple[float, float, int]]]:
    ranges_df = create_local_df(
        values_df.sparkSession,
        [(range_idx, *value_range) for range_idx, value_range in enumerate(ranges)],
        "number int, series int, low double, high double, first_rank long",
    )
    in_range_df = values_df.join(broadcast(ranges_df), "series").filter(
        "value BETWEEN low AND high"
    )
    num_bins = max(BINS_PER_SCAN // len(ranges), MIN_BINS)
    return _count_bins(
        in_range_df, "number", f"floor((value - low) / (high - low) * {num_bins})"
    )


def values_at_ranks(
    df: DataFrame, exprs: Sequence[str], ranks_fn: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    """Return the non-null values at ranks ``ranks_fn(count)`` for each numeric expression in ``exprs``.

    Ranks beyond the last value are ignored. ``df`` is scanned several times and must be deterministic.
    """
    if not exprs:
        return []
    doubles_sql = ", ".join(f"double({expr})" for expr in exprs)
    values_df = df.selectExpr(
        f"posexplode(array({doubles_sql})) AS (series, value)"
    ).dropna()
    results = [OrderStatistics() for _ in exprs]
    pending_ranks: dict[_ValueRange, list[int]] = defaultdict(list)

    def resolve_ranks(
        series_idx: int,
        first_rank: int,
        bins: Sequence[tuple],
        target_ranks: Iterable[int],
    ) -> None:
        start_ranks = list(
            accumulate((size for _, _, size in bins), initial=first_rank)
        )
        for rank in target_ranks:
            bin_idx = bisect_right(start_ranks, rank) - 1
            low, high, size = bins[bin_idx]
            if low == high or rank == start_ranks[bin_idx]:
                results[series_idx].at[rank] = low
            elif rank == start_ranks[bin_idx] + size - 1:
                results[series_idx].at[rank] = high
            else:
                pending_ranks[
                    _ValueRange(series_idx, low, high, start_ranks[bin_idx])
                ].append(rank)

    log_bin_sql = f"floor(log2(abs(value)) * {BINS_PER_DOUBLING})"
    for series_idx, bins in _count_bins(
        values_df, "series", "value > 0", log_bin_sql
    ).items():
        count = results[series_idx].count = sum(size for _, _, size in bins)
        resolve_ranks(
            series_idx, 0, bins, {rank for rank in ranks_fn(count) if rank < count}
        )
    while pending_ranks:
        ranges, target_ranks = zip(*pending_ranks.items(), strict=True)
        pending_ranks.clear()
        for range_idx, bins in _subdivide_ranges(values_df, ranges).items():
            resolve_ranks(
                ranges[range_idx].series,
                ranges[range_idx].first_rank,
                bins,
                target_ranks[range_idx],
            )
    return results


def quantiles(
    df: DataFrame, exprs: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the quantiles of each expression with non-null values, interpolated at position p * (n - 1)."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (floor, ceil)
        ]

    def interpolate(stats: OrderStatistics, p: float) -> float:
        position = p * (stats.count - 1)
        lower = stats.at[floor(position)]
        upper = stats.at[ceil(position)]
        return lower + position % 1 * (upper - lower)

    return {
        expr: [interpolate(stats, p) for p in probabilities]
        for expr, stats in zip(
            exprs, values_at_ranks(df, exprs, get_bounding_ranks), strict=True
        )
        if stats.count
    }


class Quartiles(NamedTuple):
    """The quartiles of a series; all are None if it has no values."""

    q1: float | None = None
    median_value: float | None = None
    q3: float | None = None

    def is_outlier(self, expr: str) -> str:
        """Return a SQL predicate: true where ``expr`` is strictly outside the IQR fences, false for null."""
        if self.q1 is None:
            return "false"
        margin = IQR_MULTIPLIER * (self.q3 - self.q1)
        outlier_sql = f"{expr} < {double_sql(self.q1 - margin)} OR {expr} > {double_sql(self.q3 + margin)}"
        return f"({expr} IS NOT NULL AND ({outlier_sql}))"


def quartiles(df: DataFrame, exprs: Sequence[str]) -> Mapping[str, Quartiles]:
    """Return the exact quartiles of each numeric expression."""
    quartiles_by_expr = quantiles(df, exprs, list(QUARTILES.values()))
    return {expr: Quartiles(*quartiles_by_expr.get(expr, ())) for expr in exprs}
