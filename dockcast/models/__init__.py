"""Demand models: features, fitting, tuning, evaluation, explanation, registry and scoring."""
