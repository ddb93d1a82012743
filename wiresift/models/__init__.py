"""Anomaly detection models and classifiers for feature tables."""
