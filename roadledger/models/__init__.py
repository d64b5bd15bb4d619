"""Forecasting, prediction and anomaly detection models trained on historical fleet data."""
