"""Declared schemas, typed readers and idempotent table stores."""
