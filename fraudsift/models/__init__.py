"""Classifiers, anomaly detection and decompositions, as ``pyspark.ml`` estimators and models."""
