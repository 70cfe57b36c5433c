"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from lavka.functions.columns import (
    full_name,
    midnight,
    money,
    month_start,
    report_line,
    timestamp_literal,
    wall_clock_micros,
)

__all__ = ["full_name", "midnight", "money", "month_start", "report_line", "timestamp_literal", "wall_clock_micros"]
