"""Preprocessing from raw claim attributes to model features, fitted once and applied to any claims."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from claimsieve.columns import (
    ATTRIBUTES,
    CATEGORICAL_ATTRIBUTES,
    DERIVED_CATEGORIES,
    DERIVED_FEATURES,
    IS_LABELLED,
)
from claimsieve.operators.cleaning import FillValues, clean_claims, compute_fill_values
from claimsieve.operators.encoding import CategoryCodes
from claimsieve.operators.features import CentreRates, with_row_features
from claimsieve.operators.scaling import Scaler
from claimsieve.operators.wide_rows import codegen_barrier
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, Limits, Settings
from claimsieve.sources.storage import (
    fingerprint,
    materialize,
    publishing,
    require_manifest,
)
from claimsieve.sources.versions import current_version


def _build_unscaled_features(
    cleaned_df: DataFrame, codes: CategoryCodes, centre_rates: CentreRates | None
) -> DataFrame:
    if centre_rates is not None:
        derived_df = centre_rates.attach(with_row_features(cleaned_df))
        cleaned_df = derived_df.selectExpr(*cleaned_df.columns, *DERIVED_FEATURES)
    return codes.encode(codegen_barrier(cleaned_df))


@dataclass(frozen=True)
class Preprocessor:
    """Cleans, derives, encodes and scales features using only fitted state, so rows are independent.

    ``centre_rates`` is None when derived features are disabled.
    """

    feature_order: tuple[str, ...]
    fills: FillValues
    limits: Limits
    centre_rates: CentreRates | None
    codes: CategoryCodes
    scaler: Scaler

    @classmethod
    def fit_transform(
        cls, claims_df: DataFrame, settings: Settings = DEFAULTS
    ) -> tuple["Preprocessor", DataFrame]:
        """Fit on ``claims_df`` and return the preprocessor and the features of the labelled claims.

        Fill values need no label and are computed from all rows; the rest is fitted on labelled rows.
        ``claims_df`` is scanned several times, so it should be a materialized table or a filter on one.
        """
        fills = compute_fill_values(claims_df)
        cleaned_df = clean_claims(claims_df.filter(IS_LABELLED), fills, settings.limits)
        if settings.features.derived:
            feature_order = ATTRIBUTES + DERIVED_FEATURES
            categorical_cols = CATEGORICAL_ATTRIBUTES + DERIVED_CATEGORIES
            codes, centre_rates = run_concurrently(
                claims_df.sparkSession,
                [
                    lambda: CategoryCodes.fit(
                        with_row_features(cleaned_df), categorical_cols
                    ),
                    lambda: CentreRates.fit(cleaned_df),
                ],
            )
        else:
            feature_order = ATTRIBUTES
            codes = CategoryCodes.fit(cleaned_df, CATEGORICAL_ATTRIBUTES)
            centre_rates = None

        unscaled_df = _build_unscaled_features(cleaned_df, codes, centre_rates)
        if settings.features.scaling != "none":
            unscaled_df = materialize(unscaled_df)
        scaler = Scaler.fit(unscaled_df, feature_order, settings.features.scaling)
        preprocessor = cls(
            feature_order, fills, settings.limits, centre_rates, codes, scaler
        )
        return preprocessor, scaler.scale(unscaled_df)

    def transform(self, claims_df: DataFrame) -> DataFrame:
        """Replace the attribute columns with features; all other columns pass through."""
        cleaned_df = clean_claims(claims_df, self.fills, self.limits)
        return self.scaler.scale(
            _build_unscaled_features(cleaned_df, self.codes, self.centre_rates)
        )

    def assemble(self, features_df: DataFrame) -> DataFrame:
        """Assemble the feature columns into the ``features`` array column.

        Nulls are replaced with 0. They occur only if the feature was entirely null in the training data.
        """
        passthrough_cols = [
            name for name in features_df.columns if name not in self.feature_order
        ]
        features_sql = ", ".join(f"coalesce({name}, 0D)" for name in self.feature_order)
        return features_df.selectExpr(
            *passthrough_cols, f"array({features_sql}) AS features"
        )

    @property
    def fingerprint(self) -> str:
        """An identifier derived from the fitted state."""
        return fingerprint(self.feature_order, self.fills, self.limits, self.scaler)

    def save(self, path: str) -> None:
        spark = self.codes.table.sparkSession
        save_actions = [
            lambda: self.codes.save(f"{path}/category_codes"),
            lambda: self.scaler.save(spark, f"{path}/scaling"),
        ]
        if self.centre_rates is not None:
            save_actions.append(lambda: self.centre_rates.save(f"{path}/centre_rates"))
        with publishing(spark, path) as manifest:
            run_concurrently(spark, save_actions)
            manifest.update(
                feature_order=self.feature_order,
                fill_values=self.fills,
                limits=asdict(self.limits),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        path = current_version(spark, path)
        manifest = require_manifest(spark, path)
        has_derived_features = "service_centre_risk" in manifest["feature_order"]
        return cls(
            feature_order=tuple(manifest["feature_order"]),
            fills=manifest["fill_values"],
            limits=Limits(
                **{name: tuple(bounds) for name, bounds in manifest["limits"].items()}
            ),
            centre_rates=(
                CentreRates.load(spark, f"{path}/centre_rates")
                if has_derived_features
                else None
            ),
            codes=CategoryCodes.load(spark, f"{path}/category_codes"),
            scaler=Scaler.load(spark, f"{path}/scaling"),
        )
