"""Amounts: satoshis are summed exactly and converted to BTC once.

Sums run on DECIMAL(38,0).  A valid message may carry any amount that fits
64 bits, and a 64-bit sum of a few absurd amounts would overflow and, in
ANSI mode, fail the whole job; the decimal sum stays exact for any number
of legs a cluster can hold.  Converting the exact total to BTC once keeps
totals, rankings and ties independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import SATS_PER_BTC

EXACT_SUM_TYPE = "decimal(38,0)"


def exact(satoshis: Column) -> Column:
    """An amount (or partial sum) in the exact sum type."""
    return satoshis.cast(EXACT_SUM_TYPE)


def exact_sum(satoshis: Column) -> Column:
    """Aggregate: exact sum of satoshi amounts; null amounts are ignored and
    the sum is null when every amount is null."""
    return F.sum(exact(satoshis))


def to_btc(satoshis: Column) -> Column:
    """An amount or exact total in BTC, as a double."""
    return satoshis.cast("double") / F.lit(float(SATS_PER_BTC))


def btc_total(satoshis: Column) -> Column:
    """Aggregate: exact satoshi sum converted to BTC once."""
    return to_btc(exact_sum(satoshis))
