"""Holt-Winters forecasting for many monthly time series in parallel."""
