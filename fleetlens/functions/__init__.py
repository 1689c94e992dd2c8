"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from fleetlens.functions.decode import (
    BACKUP_TYPE_TEXT,
    JOB_STATUS_TEXT,
    backup_type_text,
    code_text,
    int_div,
    packed_duration_seconds,
    packed_run_start,
    unsigned_32,
)
from fleetlens.functions.text import (
    counter_object_name,
    cut_statement,
    rstrip_spaces,
    rstrip_ws,
)
