"""Reusable DataFrame transformations: cleaning, joins, resampling, validation, drift detection."""
