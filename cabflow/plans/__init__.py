"""Batch jobs and reports, one subpackage per topic.

A topic's modules operate on DataFrames and stored tables. Its ``queries`` module runs them with
default parameters on a dataset directory. A ``.sql`` file provides an independent reference
implementation in plain DuckDB SQL, which the tests compare with the Spark result.
"""
