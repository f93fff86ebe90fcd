"""Forecast release history: changes between releases, point-in-time queries and backtesting."""
