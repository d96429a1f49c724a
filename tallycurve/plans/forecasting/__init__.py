"""Forecasts with prediction intervals for every series."""
