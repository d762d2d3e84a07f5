"""Fitted models: seasonal gap filling, load shapes, usage forecasts and the risk of missing data."""
