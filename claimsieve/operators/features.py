"""The five derived features of a claim."""

from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimsieve.columns import IS_LABELLED
from claimsieve.functions.attributes import bucketize
from claimsieve.functions.numbers import double_sql
from claimsieve.operators.lookups import ROW_BYTES, look_up
from claimsieve.sources.storage import (
    materialize,
    publishing,
    require_manifest,
    require_row_count,
    write_table,
)

# Inclusive upper bounds of the claim value and product age (days) buckets.
VALUE_BANDS = {"Low": 5000, "Medium": 15000, "High": 30000, "Very_High": inf}
AGE_BANDS = {"New": 30, "Recent": 365, "Old": 1095, "Very_Old": inf}


def with_row_features(claims: DataFrame) -> DataFrame:
    """Add the four row-level features, which depend only on a claim's own values."""
    return claims.withColumns(
        {
            "claim_value_category": bucketize("claim_value", VALUE_BANDS),
            "product_age_category": bucketize("product_age", AGE_BANDS),
            "region_product": expr("concat(region, '_', product_type)"),
            "claim_product_ratio": expr("try_divide(claim_value, product_age + 1D)"),
        }
    )


@dataclass(frozen=True)
class CentreRates:
    """Fraud rates of the labelled claims, per service centre and overall."""

    table: DataFrame
    centre_count: int
    overall: float | None

    @classmethod
    def fit(cls, claims: DataFrame) -> "CentreRates":
        rates = materialize(
            claims.filter(IS_LABELLED)
            .groupBy("service_centre")
            .agg(expr("count(*) AS total_claims"), expr("sum(fraud) AS fraud_count"))
            .withColumn("service_centre_risk", expr("fraud_count / total_claims"))
        )
        return cls(
            rates,
            *rates.selectExpr(
                "count(*)", "sum(fraud_count) / sum(total_claims)"
            ).first(),
        )

    def attach_known(self, claims: DataFrame) -> DataFrame:
        """Add ``service_centre_risk``, which is null for null or unseen centres."""
        rates = self.table.select("service_centre", "service_centre_risk")
        return look_up(claims, rates, "service_centre", self.centre_count * ROW_BYTES)

    def attach(self, claims: DataFrame) -> DataFrame:
        """Add ``known_centre`` and ``service_centre_risk``, falling back to the overall rate for unknown centres."""
        return self.attach_known(claims).withColumns(
            {
                "known_centre": expr("service_centre_risk IS NOT NULL"),
                "service_centre_risk": expr(
                    f"coalesce(service_centre_risk, {double_sql(self.overall)})"
                ),
            }
        )

    def save(self, path: str) -> None:
        with publishing(self.table.sparkSession, path) as manifest:
            write_table(self.table, f"{path}/rates")
            manifest.update(centre_count=self.centre_count, overall_rate=self.overall)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentreRates":
        manifest = require_manifest(spark, path)
        rates = spark.read.parquet(f"{path}/rates")
        require_row_count(f"{path}/rates", rates.count(), manifest["centre_count"])
        return cls(rates, manifest["centre_count"], manifest["overall_rate"])
