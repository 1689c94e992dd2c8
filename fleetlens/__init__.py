"""fleetlens: Spark jobs for database-fleet telemetry and table profiling.

Every report is a lazy function from DataFrames to a DataFrame, so it runs the
same on one server's export or on years of snapshots from thousands of servers.
Sub-packages:

* ``sources``   declared schemas, typed readers and idempotent table stores
* ``functions`` column expressions shared by the reports (decoding, text cuts)
* ``operators`` the reports themselves, grouped by subject
* ``plans``     whole jobs that read a folder of tables and run one report
* ``streaming`` the stateful counter-delta stream
"""

__version__ = "0.1.0"
