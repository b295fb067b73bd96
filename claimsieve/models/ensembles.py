"""MLlib tree ensembles that avoid eagerly creating a Python wrapper for every tree.

While listing a new model's parameters, PySpark evaluates the cached property ``trees``, which
builds a Python object for every tree at about 80 JVM calls each. In a grid search this can take as
long as training itself. Overriding ``trees`` as a plain property defers evaluation until it is accessed.
"""

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class _ForestModel(RandomForestClassificationModel):
    @property
    def trees(self):
        return super().trees


class _BoostedModel(GBTClassificationModel):
    @property
    def trees(self):
        return super().trees


class ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _ForestModel(java_model)


class BoostingEstimator(GBTClassifier):
    def _create_model(self, java_model) -> GBTClassificationModel:
        return _BoostedModel(java_model)
