"""Arrest classifiers on MLlib: features, training, tuning and scoring."""
