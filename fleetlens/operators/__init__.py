"""Reports over telemetry DataFrames, grouped by subject.

Each operator takes DataFrames (and keyword arguments) and returns a lazy
DataFrame; none collects data or reads the clock.
"""
