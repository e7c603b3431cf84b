"""Demand forecasting models: global and per-product gradient-boosted trees, and smoothing methods."""
