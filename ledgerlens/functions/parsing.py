"""Parsing of the ledger's text columns into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ledger time texts: a full timestamp or a bare calendar day.
LEDGER_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
# Accepted amount text: optional minus, digits, optional '.' and 1-2 digits.
AMOUNT_TEXT = r"^-?\d+(\.\d{1,2})?$"


def parse_ledger_time(text: Column) -> Column:
    """Trimmed text as a timestamp; impossible or other formats give null.

    The exact shape is checked by one regular expression, so the lenient
    layouts the string-to-timestamp cast also accepts never get through;
    the cast itself rejects impossible calendar values (null via try_cast).
    """
    t = F.trim(text)
    return F.when(t.rlike(LEDGER_TIME), t.try_cast("timestamp"))


def parse_amount(text: Column) -> Column:
    """Trimmed signed amount text as decimal(18,2); anything else null."""
    t = F.trim(text)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(18,2)"))


def unix_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC as a double, microseconds kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
