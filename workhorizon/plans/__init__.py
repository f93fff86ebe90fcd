"""Batch jobs and queries, with one package per subject area.

Each query takes a SparkSession and the input table folder and returns a DataFrame. A package's
``sql`` module provides equivalent DuckDB queries, and the tests compare the results of the two.
"""
