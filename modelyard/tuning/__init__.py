"""Hyperparameter tuning and model selection."""
