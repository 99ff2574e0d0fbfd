"""Structured Streaming jobs: fan-out, archiver and live series."""

from .archiver import archive_rows, start_archiver
from .fanout import (
    FANOUT_TOPICS,
    await_all,
    await_any,
    fanout_output,
    keyed_output,
    run_fanout,
    start_fanout,
    transactions_of,
)
from .live import SERIES, compact_live_table, live_hours, live_snapshot, live_totals, start_live_series

__all__ = [
    "FANOUT_TOPICS",
    "archive_rows",
    "await_all",
    "await_any",
    "fanout_output",
    "keyed_output",
    "SERIES",
    "live_totals",
    "compact_live_table",
    "live_hours",
    "live_snapshot",
    "run_fanout",
    "start_archiver",
    "start_fanout",
    "start_live_series",
    "transactions_of",
]
