"""The analyses: functions from export DataFrames to result DataFrames.

Plans know nothing about paths or formats; :mod:`ledgerlens.jobs` binds them
to table folders. Several modules also carry the same analysis written as
DuckDB SQL over views named like the tables (constants ending in ``_SQL``);
the test suite runs both and compares them.
"""
