"""Batch jobs: each reads its inputs from ``data_dir``, chains operators and returns a DataFrame.

Jobs that write output take an ``out_dir``, which defaults to a new directory under the session's
shared checkpoint directory. Each ``*_sql`` module reimplements the corresponding jobs in DuckDB SQL,
which the tests use as an independent reference.
"""
