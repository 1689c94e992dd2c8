"""Server error log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import errorlog
from fleetlens.sources.readers import read_table


def run_stitch_error_log(spark: SparkSession, tables_dir: str, errors_only: bool = False,
                         search: str | None = None) -> DataFrame:
    return errorlog.stitch_error_log(read_table(spark, tables_dir, "error_log"), errors_only=errors_only,
                                     search=search)


def run_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return errorlog.error_trend(read_table(spark, tables_dir, "error_log"))


STITCH_ERROR_LOG_SQL = r"""
WITH l AS (SELECT DISTINCT server_id, log_date, process_info, regexp_replace(text, '\s+$', '') AS text
           FROM error_log),
h AS (SELECT * FROM l WHERE starts_with(text, 'Error:')),
b AS (SELECT * FROM l WHERE NOT starts_with(text, 'Error:'))
SELECT h.server_id, h.log_date, h.process_info, h.text || ' ' || b.text AS text
FROM h JOIN b USING (server_id, log_date, process_info)
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.server_id = b.server_id AND h.log_date = b.log_date
                                                  AND h.process_info = b.process_info)
"""

# Errors per server, day, number and severity, stated independently of the DataFrame code.
ERROR_TREND_SQL = r"""
WITH l AS (SELECT DISTINCT server_id, log_date, process_info, regexp_replace(text, '\s+$', '') AS text
           FROM error_log),
h AS (SELECT server_id, log_date,
             CAST(regexp_extract(text, '^Error: (\d+), Severity: (\d+)', 1) AS INT) AS error_number,
             CAST(regexp_extract(text, '^Error: (\d+), Severity: (\d+)', 2) AS INT) AS severity
      FROM l WHERE regexp_matches(text, '^Error: (\d+), Severity: (\d+)'))
SELECT server_id, CAST(log_date AS DATE) AS day, error_number, severity, count(*) AS occurrences,
       min(log_date) AS first_seen, max(log_date) AS last_seen
FROM h GROUP BY ALL
"""
