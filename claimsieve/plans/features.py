"""Feature derivation, encoding and scaling jobs, as individual steps and as a full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.columns import (
    CATEGORICAL_ATTRIBUTES,
    DERIVED_FEATURES,
    LABEL,
    NUMERIC_ATTRIBUTES,
    ROW_ID,
)
from claimsieve.operators.cleaning import (
    decode_issue_codes,
    materialize_distinct_claims,
)
from claimsieve.operators.encoding import CategoryCodes
from claimsieve.operators.features import CentreRates, with_row_features
from claimsieve.operators.preprocessing import Preprocessor
from claimsieve.operators.scaling import Scaler
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import fitted_folder, output_folder
from claimsieve.sources.tables import read_table, table_path
from claimsieve.sources.versions import folder_lock, is_saved, new_version


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive value and age bands, centre fraud rate, region-product and value per day for each raw claim."""
    claims = read_table(spark, data_dir, "warranty")
    row_features = with_row_features(claims).select(
        ROW_ID,
        "service_centre",
        *(name for name in DERIVED_FEATURES if name != "service_centre_risk"),
    )
    return (
        CentreRates.fit(claims)
        .attach_known(row_features)
        .select(ROW_ID, *DERIVED_FEATURES)
    )


def centre_risk_lookup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Look up the historical fraud rate of each new claim's centre, falling back to the overall rate.

    Writes ``centre_rates``.
    """
    folder = f"{output_folder(spark, out_dir)}/centre_rates"
    CentreRates.fit(read_table(spark, data_dir, "warranty")).save(folder)
    new_claims = read_table(spark, data_dir, "new_claims").select(
        "intake_id", "service_centre"
    )
    enriched = CentreRates.load(spark, folder).attach(new_claims)
    return enriched.select(*new_claims.columns, "known_centre", "service_centre_risk")


def _fit_and_save_codes(
    spark: SparkSession, data_dir: str, folder: str
) -> CategoryCodes:
    claims = decode_issue_codes(read_table(spark, data_dir, "warranty"))
    codes = CategoryCodes.fit(claims, CATEGORICAL_ATTRIBUTES)
    with new_version(spark, folder) as version_dir:
        codes.save(version_dir)
    return codes


def fit_category_codes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit an ordinal encoding for each categorical attribute of the raw claims, with codes in sort order.

    Writes ``category_codes``.
    """
    return _fit_and_save_codes(
        spark, data_dir, f"{output_folder(spark, out_dir)}/category_codes"
    ).table


def encode_new_claims(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Encode new claims with the saved ``category_codes``, fitting them first if missing."""
    folder = f"{fitted_folder(spark, out_dir, table_path(data_dir, 'warranty'))}/category_codes"
    with folder_lock(folder):
        if not is_saved(spark, folder):
            _fit_and_save_codes(spark, data_dir, folder)
    new_claims = read_table(spark, data_dir, "new_claims").select(
        "intake_id", *CATEGORICAL_ATTRIBUTES
    )
    return CategoryCodes.load(spark, folder).encode(
        decode_issue_codes(new_claims), "unseen_count"
    )


def _scale(
    spark: SparkSession, data_dir: str, out_dir: str | None, method: str
) -> DataFrame:
    claims = read_table(spark, data_dir, "warranty").select(ROW_ID, *NUMERIC_ATTRIBUTES)
    scaler = Scaler.fit(claims, NUMERIC_ATTRIBUTES, method)
    scaler.save(spark, f"{output_folder(spark, out_dir)}/{method}_scaling")
    return scaler.scale(claims)


def scale_standard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric attributes to zero mean and unit variance. Writes ``standard_scaling``."""
    return _scale(spark, data_dir, out_dir, "standard")


def scale_minmax(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale the numeric attributes to [0, 1]. Writes ``minmax_scaling``."""
    return _scale(spark, data_dir, out_dir, "minmax")


def scale_robust(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Scale the numeric attributes by median and interquartile range. Writes ``robust_scaling``."""
    return _scale(spark, data_dir, out_dir, "robust")


def fit_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor on all deduplicated claims and return it with the labelled claims' feature matrix."""
    return Preprocessor.fit_transform(
        materialize_distinct_claims(read_table(spark, data_dir, "warranty")), settings
    )


def build_model_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the scaled feature matrix for training from the deduplicated, labelled claims.

    Writes ``preprocessing``: fill values, centre rates, category codes, scaling and feature order.
    """
    preprocessor, matrix = fit_feature_matrix(spark, data_dir, settings)
    with new_version(
        spark, f"{output_folder(spark, out_dir)}/preprocessing"
    ) as version_dir:
        preprocessor.save(version_dir)
    return matrix.selectExpr(ROW_ID, *preprocessor.feature_order, LABEL)


def prepare_new_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Transform new claims into features with the saved ``preprocessing``, fitting it first if missing."""
    out_dir = fitted_folder(spark, out_dir, table_path(data_dir, "warranty"), settings)
    folder = f"{out_dir}/preprocessing"
    with folder_lock(folder):
        if not is_saved(spark, folder):
            build_model_matrix(spark, data_dir, out_dir=out_dir, settings=settings)
    preprocessor = Preprocessor.load(spark, folder)
    matrix = preprocessor.transform(read_table(spark, data_dir, "new_claims"))
    return matrix.selectExpr("intake_id", *preprocessor.feature_order)
