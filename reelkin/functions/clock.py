"""Helpers for ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

MICROS_PER_MINUTE = 60_000_000


def epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    return expr(
        f"bigint(CAST({column} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS decimal(18, 6)) * 1000000)"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain datetime literal would be interpreted in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
