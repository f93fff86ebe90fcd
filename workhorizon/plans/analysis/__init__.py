"""Analyses that supplement the dashboard: sheet reshaping, time series, occupations and regions."""
