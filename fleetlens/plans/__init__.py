"""Whole jobs: read a folder of exported tables and run one report.

Each ``run_*`` function takes ``(spark, tables_dir)`` (plus the report's own
options) and returns a lazy DataFrame.  Jobs that store tables write them
under the shared checkpoint folder (see :mod:`fleetlens.session`) unless a
target folder is given.  The ``*_SQL`` constants beside them state the same
results in plain SQL over the raw tables; the test suite runs them in DuckDB
as an independent check.
"""
