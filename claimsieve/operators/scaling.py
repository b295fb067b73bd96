"""Standard, min-max and robust scaling of numeric columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import frexp, ldexp, sqrt

from pyspark.sql import DataFrame, SparkSession

from claimsieve.functions.numbers import double_sql
from claimsieve.operators.quantiles import QUARTILES, quantiles
from claimsieve.operators.wide_rows import unpivot_and_aggregate
from claimsieve.sources.storage import publishing, require_manifest

# Values in [0, 1] are summed in fixed point as three integer limbs of this many bits, which allows
# trillions of rows without overflow.
_LIMB_BITS = 20


def _fit_minmax(rows: DataFrame, columns: Sequence[str]) -> Iterable[tuple]:
    bounds = rows.selectExpr(
        *(f"array(min(double({name})), max(double({name})))" for name in columns)
    ).first()
    return [
        (name, low, high - low)
        for name, (low, high) in zip(columns, bounds, strict=True)
        if low is not None
    ]


def _limb_sums(normalized_sql: str) -> str:
    fixed_point = f"bigint({normalized_sql} * {double_sql(2 ** (3 * _LIMB_BITS))})"
    mask = 2**_LIMB_BITS - 1
    limbs = (
        f"{fixed_point} & {mask}",
        f"shiftright({fixed_point}, {_LIMB_BITS}) & {mask}",
        f"shiftright({fixed_point}, {2 * _LIMB_BITS})",
    )
    return f"array({', '.join(f'sum({limb})' for limb in limbs)})"


def _fit_standard(rows: DataFrame, columns: Sequence[str]) -> Iterable[tuple]:
    """Compute the mean and standard deviation from integer sums, so results are identical for any row order."""
    ranges = {
        name: (low, ldexp(1, frexp(width)[1]))
        for name, low, width in _fit_minmax(rows, columns)
    }
    if not ranges:
        return
    normalized_df = rows.selectExpr(
        *(
            f"({name} - {double_sql(low)}) / {double_sql(scale)} AS {name}"
            for name, (low, scale) in ranges.items()
        )
    )
    # Unpivot first: seven aggregates per column would be too many for Spark to compile into one fast loop.
    agg_exprs = (
        "count(value) AS cells",
        f"{_limb_sums('value')} AS sums",
        f"{_limb_sums('value * value')} AS squares",
    )
    for name, count, *moments in unpivot_and_aggregate(
        normalized_df, list(ranges), "double", [], *agg_exprs
    ).collect():
        low, scale = ranges[name]
        mean, mean_square = (
            Fraction(
                sum(limb << i * _LIMB_BITS for i, limb in enumerate(limbs)),
                count << 3 * _LIMB_BITS,
            )
            for limbs in moments
        )
        yield name, float(Fraction(low) + Fraction(scale) * mean), scale * sqrt(
            max(mean_square - mean**2, 0)
        )


def _fit_robust(rows: DataFrame, columns: Sequence[str]) -> Iterable[tuple]:
    quartiles_by_col = quantiles(rows, columns, list(QUARTILES.values()))
    return [
        (name, median, q3 - q1) for name, (q1, median, q3) in quartiles_by_col.items()
    ]


# Each fit function produces a (name, centre, spread) tuple per column.
SCALING_METHODS = {
    "standard": _fit_standard,
    "minmax": _fit_minmax,
    "robust": _fit_robust,
}


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(x - centre) / spread``. A spread of 0 is treated as 1; nulls are preserved."""

    method: str
    centres: Mapping[str, float | None]
    spreads: Mapping[str, float]

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> "Scaler":
        """Fit on the non-null values. With method 'none', the scaler only casts the columns to double."""
        if method == "none":
            return cls(method, dict.fromkeys(columns, 0.0), dict.fromkeys(columns, 1.0))
        if method not in SCALING_METHODS:
            raise ValueError(
                f"Scaling must be one of {', '.join(SCALING_METHODS)} or none, not {method!r}."
            )
        centres = dict.fromkeys(columns)
        spreads = dict.fromkeys(columns, 1.0)
        for name, centre, spread in SCALING_METHODS[method](rows, columns):
            centres[name], spreads[name] = centre, spread or 1.0
        return cls(method, centres, spreads)

    def scale(self, rows: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"({name} - {double_sql(centre)}) / {double_sql(self.spreads[name])} AS {name}"
            for name, centre in self.centres.items()
        }
        return rows.selectExpr(*(scaled_exprs.get(name, name) for name in rows.columns))

    def save(self, spark: SparkSession, path: str) -> None:
        with publishing(spark, path) as manifest:
            manifest.update(
                method=self.method, centres=self.centres, spreads=self.spreads
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        manifest = require_manifest(spark, path)
        return cls(manifest["method"], manifest["centres"], manifest["spreads"])
