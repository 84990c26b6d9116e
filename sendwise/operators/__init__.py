"""Splits, ranking, features, preprocessing, models, metrics, targeting and explanations."""
