"""Column expressions with the store's NULL, time and money rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL (``concat`` propagates NULL)."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def midnight(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a zone-free timestamp literal.

    Comparing the stored column with a literal (never casting the column) keeps the
    predicate pushable into the Parquet scan and folds to a constant.
    """
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def timestamp_literal(moment: dt.datetime) -> Column:
    """A zone-free timestamp literal with microseconds, independent of the session time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a zone-free timestamp; NULL stays NULL."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month").cast("timestamp_ntz")


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp's wall-clock value.

    Computed from the date and time fields, so no session time zone (and no daylight
    saving gap or overlap) can make two different stored times equal.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)
    return (days * 86400 + seconds) * 1_000_000 + F.date_format(col, "SSSSSS").cast("long")


def money(amount: Column) -> Column:
    """Exact decimal money turned into double, done only in a result's last projection."""
    return amount.cast("double")


# Fixed-width layout of the order report: id, date, customer, product and quantity are
# left-aligned in at least 3, 19, 15, 20 and 8 characters; status is not padded. Values
# are never cut. Java formatting prints NULL as the word "null".
REPORT_LINE_FORMAT = "%-3s | %-19s | %-15s | %-20s | %-8s | %s"
REPORT_HEADER = REPORT_LINE_FORMAT % ("ID", "Date", "Customer", "Product", "Quantity", "Status")
REPORT_RULE = "-" * len(REPORT_HEADER)


def report_line(id_: Column, date_order: Column, first_name: Column, last_name: Column,
                description: Column, quantity: Column, status: Column) -> Column:
    """One bar-separated report line; a NULL quantity prints 0, other NULLs print ``null``."""
    return F.format_string(
        REPORT_LINE_FORMAT,
        id_.cast("string"),
        F.date_format(date_order, "yyyy-MM-dd HH:mm:ss"),
        F.format_string("%s %s", first_name, last_name),
        description,
        F.coalesce(quantity, F.lit(0)).cast("string"),
        status,
    )
