"""DataFrame-to-DataFrame operators; each works on batch and streaming frames
unless its docstring says otherwise."""

from .addresses import active_addresses, address_statements
from .audit import topic_audit
from .components import connected_components
from .decode import decode_records, decode_text, filter_unconfirmed, judge_text, message_view
from .fees import fee_rates
from .rankings import first_totals, rank_windows, top_addresses, top_overall, top_per_window, top_transactions
from .series import activity, hourly_totals, series_from_totals, volume, windowed
from .tracing import largest_spender, trace_funds
from .transactions import (
    legs,
    legs_in,
    legs_out,
    normalize_transactions,
    processing_stamp,
    transaction_totals,
    tx_headers,
)
from .wallets import address_wallets, wallet_flows

__all__ = [
    "active_addresses",
    "activity",
    "address_statements",
    "address_wallets",
    "connected_components",
    "decode_records",
    "decode_text",
    "fee_rates",
    "filter_unconfirmed",
    "first_totals",
    "hourly_totals",
    "judge_text",
    "largest_spender",
    "legs",
    "legs_in",
    "legs_out",
    "message_view",
    "normalize_transactions",
    "processing_stamp",
    "rank_windows",
    "series_from_totals",
    "top_addresses",
    "top_overall",
    "top_per_window",
    "top_transactions",
    "topic_audit",
    "trace_funds",
    "transaction_totals",
    "tx_headers",
    "volume",
    "wallet_flows",
    "windowed",
]
