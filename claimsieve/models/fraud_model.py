"""A classifier bundled with its preprocessor for end-to-end scoring of raw claims."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from claimsieve.columns import ISSUE_COLUMNS, LABEL, ROW_ID
from claimsieve.functions.attributes import NO_ISSUE
from claimsieve.functions.risk import risk_level
from claimsieve.models.classifier import Classifier, training_rows, with_vectors
from claimsieve.models.large_boosting import can_boost
from claimsieve.models.shared_trees import can_grow
from claimsieve.models.specs import ModelSpec
from claimsieve.operators.preprocessing import Preprocessor
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, RiskThresholds
from claimsieve.sources.storage import publishing, read_manifest
from claimsieve.sources.versions import current_version, new_version

VERDICT_COLUMNS = ("is_fraud", "fraud_probability", "confidence", "risk_level")


@dataclass(frozen=True)
class FraudModel:
    """A fitted preprocessor and classifier.

    ``details`` holds metadata saved with the model, such as hyperparameters and metrics.
    ``version`` is the path the model was loaded from.
    """

    name: str
    preprocessor: Preprocessor
    classifier: Classifier
    details: Mapping[str, object] = field(default_factory=dict)
    version: str | None = None

    @classmethod
    def fit(
        cls,
        name: str,
        spec: ModelSpec,
        preprocessor: Preprocessor,
        train_df: DataFrame,
        seed: int,
        compact: bool = False,
    ) -> "FraudModel":
        """Fit a classifier on ``train_df``, the labelled output of ``preprocessor``.

        If ``compact`` is set, supported tree models are trained on binned features (one byte each) instead of by MLlib.
        """
        features_df = preprocessor.assemble(train_df).select(ROW_ID, LABEL, "features")
        use_compact = compact and can_grow(spec)
        with training_rows(
            (
                features_df
                if use_compact or can_boost(spec)
                else with_vectors(features_df)
            ),
            ROW_ID,
        ) as df:
            classifier = (Classifier.grow if use_compact else Classifier.fit)(
                spec, df, seed
            )
        return cls(name, preprocessor, classifier, {"settings": asdict(spec)})

    def score(self, claims: DataFrame) -> DataFrame:
        """Replace the attribute columns with ``probability`` and ``prediction``; other columns pass through.

        Missing issue columns default to ``NO_ISSUE``.
        """
        issue_defaults = {
            name: lit(NO_ISSUE) for name in ISSUE_COLUMNS if name not in claims.columns
        }
        preprocessed_df = self.preprocessor.transform(
            claims.withColumns(issue_defaults)
        )
        return self.classifier.score(self.preprocessor.assemble(preprocessed_df))

    def verdicts(
        self, claims: DataFrame, thresholds: RiskThresholds = DEFAULTS.risk
    ) -> DataFrame:
        """Score claims like ``score``, but output ``VERDICT_COLUMNS`` and ``model_version``.

        Rounding does not affect the predicted class or risk level.
        """
        return (
            self.score(claims)
            .withColumns(
                {
                    "is_fraud": col("prediction"),
                    "fraud_probability": expr("round(probability, 4)"),
                    "confidence": expr(
                        "round(greatest(probability, 1 - probability), 4)"
                    ),
                    "risk_level": risk_level("probability", thresholds),
                    "model_version": lit(self.version).cast("string"),
                }
            )
            .drop("probability", "prediction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        with new_version(spark, path) as version, publishing(
            spark, version
        ) as manifest:
            save_tasks = [
                lambda: self.preprocessor.save(f"{version}/preprocessing"),
                lambda: self.classifier.save(spark, f"{version}/classifier"),
            ]
            run_concurrently(spark, save_tasks)
            manifest.update(
                model_name=self.name,
                feature_order=self.preprocessor.feature_order,
                details=dict(self.details),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load the latest version under ``path``, or a specific version if ``path`` points to one."""
        path = current_version(spark, path)
        manifest = read_manifest(spark, path)
        if not manifest or "model_name" not in manifest:
            raise FileNotFoundError(f"No model has been completely saved in {path}.")
        load_tasks = [
            lambda: Preprocessor.load(spark, f"{path}/preprocessing"),
            lambda: Classifier.load(spark, f"{path}/classifier"),
        ]
        return cls(
            manifest["model_name"],
            *run_concurrently(spark, load_tasks),
            manifest["details"],
            path,
        )
