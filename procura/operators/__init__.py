"""Operators: pure functions from DataFrames to a DataFrame.

Derivations turn raw feeds into the procurement model; reports, extracts and
dashboards aggregate the model. None of them triggers a Spark action.
"""
