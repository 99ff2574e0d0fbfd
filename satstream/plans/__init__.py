"""Jobs and named datasets built from the operators."""

from .incremental import update_report
from .ledger import build_ledger
from .report import (
    REPORT_TOPICS,
    archive_transactions,
    fused_results,
    report_messages,
    report_results,
    run_report,
)

__all__ = [
    "REPORT_TOPICS",
    "archive_transactions",
    "build_ledger",
    "fused_results",
    "report_messages",
    "report_results",
    "run_report",
    "update_report",
]
