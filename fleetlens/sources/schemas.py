"""Declared schemas of the exported telemetry tables.

Schemas are fixed, never inferred: a column that an older server does not
export is simply absent from its files and reads as NULL.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "wait_kinds": "wait_type string, kind string, wait_class string, is_idle boolean",
    "databases": (
        "server_id long, database_id int, name string, create_date timestamp_ntz, state_desc string, "
        "recovery_model string, compatibility_level int, user_access_desc string, is_read_only boolean, "
        "is_auto_shrink_on boolean, log_reuse_wait_desc string, last_log_backup_lsn decimal(25,0)"
    ),
    "wait_samples": (
        "server_id long, snapshot_ts timestamp_ntz, wait_type string, kind string, waiting_tasks_count long, "
        "wait_time_ms long, max_wait_time_ms long, signal_wait_time_ms long, received_ts timestamp_ntz"
    ),
    "file_io_samples": (
        "server_id long, snapshot_ts timestamp_ntz, database_id int, file_id int, logical_name string, "
        "type_desc string, physical_name string, volume_mount_point string, size_pages long, used_pages long, "
        "max_size_pages long, growth long, is_percent_growth boolean, num_of_reads long, num_of_bytes_read long, "
        "io_stall_read_ms long, num_of_writes long, num_of_bytes_written long, io_stall_write_ms long, "
        "volume_total_bytes long, volume_available_bytes long"
    ),
    "perf_counters": (
        "server_id long, snapshot_ts timestamp_ntz, object_name string, counter_name string, "
        "instance_name string, cntr_value long, cntr_type int"
    ),
    "query_stats": (
        "server_id long, snapshot_ts timestamp_ntz, query_hash string, sql_handle string, plan_handle string, "
        "database_id int, statement_start_offset int, statement_end_offset int, creation_time timestamp_ntz, "
        "last_execution_time timestamp_ntz, execution_count long, total_worker_time long, max_worker_time long, "
        "total_elapsed_time long, max_elapsed_time long, total_logical_reads long, total_logical_writes long, "
        "total_physical_reads long, cacheobjtype string, objtype string, usecounts int, size_in_bytes long, "
        "query_plan string"
    ),
    "sql_texts": "server_id long, sql_handle string, text string",
    "session_requests": (
        "server_id long, snapshot_ts timestamp_ntz, session_id int, blocking_session_id int, "
        "is_user_process boolean, is_collector boolean, database_id int, status string, command string, "
        "wait_type string, wait_time_ms long, total_elapsed_time_ms int, open_transaction_count int, "
        "transaction_begin_ts timestamp_ntz, last_read_ts timestamp_ntz, last_write_ts timestamp_ntz, "
        "sql_handle string, statement_start_offset int, statement_end_offset int, granted_memory_kb long, "
        "login_name string, host_name string, program_name string, client_net_address string, "
        "held_locks array<struct<resource_type: string, resource_description: string, request_mode: string, "
        "request_status: string, object_id: long, index_id: int>>"
    ),
    "job_history": (
        "instance_id long, server_id long, job_id string, job_name string, step_id int, step_name string, "
        "run_status int, run_date int, run_time int, run_duration int, message string, operator_emailed string"
    ),
    "backup_sets": (
        "backup_set_id long, server_id long, media_set_id long, database_name string, type string, "
        "recovery_model string, is_copy_only boolean, backup_start_date timestamp_ntz, "
        "backup_finish_date timestamp_ntz, backup_size long, compressed_backup_size long, "
        "physical_device_name string"
    ),
    "error_log": "server_id long, log_date timestamp_ntz, process_info string, text string",
    "index_stats": (
        "server_id long, snapshot_ts timestamp_ntz, database_id int, object_id long, schema_name string, "
        "table_name string, index_id int, index_name string, index_type string, is_unique boolean, "
        "fill_factor int, partition_number int, key_columns string, included_columns string, page_count long, "
        "record_count long, avg_fragmentation_pct double, avg_page_space_used_pct double, user_seeks long, "
        "user_scans long, user_lookups long, user_updates long, last_user_seek timestamp_ntz, "
        "leaf_insert_count long"
    ),
    "lineitem": (
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "orders": (
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "replica_databases": (
        "server_id long, snapshot_ts timestamp_ntz, group_name string, replica_server_name string, database_id int, "
        "synchronization_state int, synchronization_health int, is_suspended boolean, log_send_queue_kb long, "
        "log_send_rate long, redo_queue_kb long, redo_rate long, last_hardened_lsn decimal(25,0), "
        "last_commit_ts timestamp_ntz"
    ),
    "principals": (
        "server_id long, database_id int, principal_id int, name string, type string, sid string, "
        "default_database_name string, is_fixed_role boolean, is_disabled boolean, role_principal_ids array<int>, "
        "permissions array<struct<permission_name: string, grantor_principal_id: int>>"
    ),
}

# Exports that hold records of several kinds: the columns beside the records, and each kind's fields.
RECORD_SCOPES: dict[str, str] = {"server_export": "server_id long, session_id int", "database_export": "server_id long, database_id int"}
RECORDS: dict[str, dict[str, str]] = {
    "server_export": {
        "replicas": (
            "group_name string, replica_server_name string, is_local boolean, primary_replica string, role_desc string, "
            "availability_mode_desc string, failover_mode_desc string, group_health int"
        ),
        "replica_listeners": "group_name string, dns_name string, port int, ip_address string, state_desc string, is_dhcp boolean",
        "workers": (
            "snapshot_ts timestamp_ntz, worker_id int, cpu_id int, state string, ms_ticks long, wait_started_ms_ticks long, "
            "wait_resumed_ms_ticks long, context_switch_count long"
        ),
        "job_schedules": (
            "schedule_id long, job_id string, schedule_name string, enabled boolean, freq_type int, freq_interval int, "
            "freq_subday_type int, freq_subday_interval int, freq_relative_interval int, freq_recurrence_factor int, "
            "next_run_date int, next_run_time int, active_start_date int, active_start_time int, active_end_date int, "
            "active_end_time int"
        ),
        "alerts": (
            "alert_id int, name string, enabled boolean, message_id int, severity int, occurrence_count int, "
            "last_occurrence_date int, last_occurrence_time int, job_id string"
        ),
        "alert_messages": "message_id int, language_id int, text string",
        "mail_items": (
            "mailitem_id long, send_request_date timestamp_ntz, sent_date timestamp_ntz, sent_status int, recipients string, "
            "subject string, profile_name string, account_name string"
        ),
        "mail_events": "event_id long, mailitem_id long, event_type string, log_date timestamp_ntz, description string",
        "ring_buffer": "snapshot_ts timestamp_ntz, ms_ticks long, record_ticks long, record string",
    },
    "database_export": {
        "catalog": (
            "object_id long, schema_name string, name string, type string, parent_object_id long, is_startup boolean, "
            "trigger_events array<string>, temporal_type int, history_table_id long, create_date timestamp_ntz, "
            "modify_date timestamp_ntz"
        ),
        "catalog_columns": (
            "object_id long, column_id int, name string, type_name string, max_length int, is_nullable boolean, "
            "generated_always_type int"
        ),
        "catalog_statistics": (
            "object_id long, stats_id int, name string, column_ids array<int>, last_updated timestamp_ntz, rows long, "
            "rows_sampled long, modification_counter long"
        ),
        "catalog_partitions": (
            "object_id long, index_id int, partition_number int, partition_id long, hobt_id long, function_id int, rows long"
        ),
        "catalog_units": "unit_id long, type int, container_id long, total_pages long, used_pages long, data_pages long",
        "catalog_bounds": "function_id int, boundary_id int, value string",
        "catalog_candidates": (
            "candidate_id long, object_id long, equality_columns string, inequality_columns string, included_columns string, "
            "user_seeks long, user_scans long, avg_user_impact double, avg_total_user_cost double"
        ),
        "catalog_keys": (
            "object_id long, parent_object_id long, referenced_object_id long, "
            "columns array<struct<column_id: int, referenced_column_id: int>>, is_disabled boolean, is_not_trusted boolean"
        ),
        "catalog_properties": "object_id long, column_id int, name string, value string",
        "row_groups": (
            "object_id long, partition_number int, row_group_id int, state int, state_description string, total_rows long, "
            "deleted_rows long, size_in_bytes long"
        ),
        "column_segments": (
            "object_id long, partition_number int, row_group_id int, column_id int, encoding_type int, on_disk_size long"
        ),
        "buffer_pages": "file_id int, page_id long, is_modified boolean",
    },
}


def schema_of(name: str) -> str:
    """The declared schema of a known table, as a DDL string for ``DataFrameReader.schema``."""
    return SCHEMAS[name]
