"""Column-level building blocks shared by the operators."""

from .amounts import EXACT_SUM_TYPE, btc_total, exact, exact_sum, to_btc
from .envelope import is_valid_envelope, parse_envelope
from .messages import row_json, to_messages
from .timefn import (
    DAY_MICROS,
    HOUR_MICROS,
    MAX_EPOCH_SECONDS,
    MAX_MICROS,
    MIN_MICROS,
    bucket_bounds,
    bucket_start,
    duration_micros,
    has_window,
    event_time,
)

__all__ = [
    "DAY_MICROS",
    "HOUR_MICROS",
    "MAX_EPOCH_SECONDS",
    "MAX_MICROS",
    "MIN_MICROS",
    "EXACT_SUM_TYPE",
    "btc_total",
    "bucket_bounds",
    "bucket_start",
    "exact",
    "exact_sum",
    "duration_micros",
    "has_window",
    "event_time",
    "is_valid_envelope",
    "parse_envelope",
    "row_json",
    "to_btc",
    "to_messages",
]
