"""Preconfigured entry points for the jobs and reports.

Each plan is a function of ``(spark, tables)`` that returns a DataFrame. ``tables`` gives the locations of the
inputs listed in :mod:`tillflow.plans.inputs`. Any output is written to a new folder in the shared scratch
space. Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching plan module, used in tests.
"""
