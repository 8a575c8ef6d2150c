"""Forecasting and scoring models trained on warehouse data."""
