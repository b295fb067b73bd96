"""Explain scores by feature ablation, replacing one feature at a time with its training mean."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsieve.models.fraud_model import FraudModel

REASON_COUNT = 3


def explain(model: FraudModel, claims: DataFrame, key: str) -> DataFrame:
    """Return ``fraud_probability``, per-feature ``effects`` and the top ``reasons`` for each unique ``key``.

    An effect is the original probability minus the probability with that feature set to 0, so the method
    is model-agnostic. The reasons name the features with the largest positive effects, with ties broken
    by feature order. A claim's variants are generated and scored in the same task, then partially
    aggregated to one row before the shuffle.
    """
    if model.preprocessor.scaler.method != "standard":
        raise ValueError(
            "Only a model of standardised features can be explained, since 0 must be their mean."
        )
    feature_names = model.preprocessor.feature_order
    indices = range(len(feature_names))
    features_sql = ", ".join(f"IF(left_out = {i}, 0D, features[{i}])" for i in indices)
    variants = (
        model.preprocessor.assemble(model.preprocessor.transform(claims))
        .selectExpr(
            key, "features", f"explode(sequence(-1, {indices[-1]})) AS left_out"
        )
        .selectExpr(key, "left_out", f"array({features_sql}) AS features")
    )

    def probability_sql(ablated_index: int) -> str:
        return f"max(IF(left_out = {ablated_index}, probability, NULL))"

    effects_sql = ", ".join(
        f"{probability_sql(-1)} - {probability_sql(i)}" for i in indices
    )
    candidates_sql = ", ".join(
        f"struct(-effects[{i}] AS fall, {i}, '{feature_names[i]}' AS name)"
        for i in indices
    )
    reasons_sql = f"slice(sort_array(filter(array({candidates_sql}), each -> each.fall < 0)), 1, {REASON_COUNT}).name"
    return (
        model.classifier.score(variants)
        .groupBy(key)
        .agg(
            expr(f"{probability_sql(-1)} AS fraud_probability"),
            expr(f"array({effects_sql}) AS effects"),
        )
        .withColumn("reasons", expr(reasons_sql))
    )
