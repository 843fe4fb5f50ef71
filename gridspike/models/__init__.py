"""Gradient-boosted spike classifiers on MLlib pipelines."""
