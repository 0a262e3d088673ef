"""Composed jobs: the fitted click model, training, scoring and reports."""
