"""Fraud classifiers on Spark MLlib: configuration, training, cross-validation and persistence."""
