"""Transactions, their headers and their legs.

A leg is one input or one output of a transaction.  Legs keep the exact
satoshi amount (``value_sat``) for aggregation; the published leg rows show
the amount in BTC.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import EXACT_SUM_TYPE, event_time, exact, to_btc

SIDES = ("inputs", "outputs")


def normalize_transactions(unconfirmed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per transaction: ``timestamp, hash, size, inputs, outputs``.

    ``inputs`` and ``outputs`` are narrow lists of ``(address, value_sat)``
    in message order: an input takes the address and amount of the output
    it spends (both null without ``prev_out``).  A missing list stays null
    and an empty list stays empty.  Only the two leg fields are carried, so
    scripts and other wide fields never reach a shuffle or a cache.  Columns
    named in ``keep`` stay in front.
    """
    x = F.col("x")
    spent = x["inputs"]["prev_out"]
    return unconfirmed.select(
        *keep,
        event_time(x["time"]).alias("timestamp"),
        x["hash"].alias("hash"),
        x["size"].alias("size"),
        _narrow(spent).alias("inputs"),
        _narrow(x["out"]).alias("outputs"),
    )


def _narrow(leg_list: Column) -> Column:
    """``(address, value_sat)`` of each leg, zipped from the two field arrays."""
    return F.arrays_zip(leg_list["addr"].alias("address"), leg_list["value"].alias("value_sat"))


def tx_headers(transactions: DataFrame) -> DataFrame:
    """One header per transaction: ``timestamp, hash, size``; nulls kept."""
    return transactions.select("timestamp", "hash", "size")


def legs(transactions: DataFrame, side: str, keep: Sequence[str] = ()) -> DataFrame:
    """Exact legs of one side: ``keep..., timestamp, hash, address, value_sat``.

    One row per list element; a null or empty list gives no row.  Besides columns
    of ``transactions``, ``keep`` may name ``position``, the leg's place in its list from 0.
    """
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    leg = F.posexplode(F.col(side)).alias("position", "_leg") if "position" in keep else F.explode(F.col(side)).alias("_leg")
    return transactions.select(*[c for c in keep if c != "position"], "timestamp", "hash", leg).select(
        *keep,
        "timestamp",
        "hash",
        F.col("_leg.address").alias("address"),
        F.col("_leg.value_sat").alias("value_sat"),
    )


def processing_stamp(as_of: dt.datetime | None = None) -> Column:
    """The run time, or a fixed instant for repeatable results.

    A naive ``as_of`` is read as UTC, whatever the local or session zone.
    """
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def legs_in(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Published input legs: ``timestamp, hash, address, value`` (BTC)."""
    return legs(transactions, "inputs", keep).select(
        *keep,
        "timestamp", "hash", "address", to_btc(F.col("value_sat")).alias("value")
    )


def legs_out(transactions: DataFrame, as_of: dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Published output legs, stamped with the processing time."""
    return legs(transactions, "outputs", keep).select(
        *keep,
        "timestamp",
        "hash",
        "address",
        to_btc(F.col("value_sat")).alias("value"),
        processing_stamp(as_of).alias("processed_at"),
    )


def _side_totals(leg_list: str) -> tuple[Column, Column]:
    """Per-transaction leg count and exact amount sum of one side, no explode.

    Both read only the amounts of the list, so a Parquet scan of staged
    transactions skips the addresses.
    """
    values = F.col(leg_list)["value_sat"]
    count = F.when(values.isNull(), F.lit(0)).otherwise(F.size(values))
    zero = exact(F.lit(0))
    total = F.aggregate(
        F.filter(values, lambda v: v.isNotNull()),
        F.lit(None).cast(EXACT_SUM_TYPE),
        lambda acc, v: F.coalesce(acc, zero) + exact(v),
    )
    return count, total


def transaction_totals(transactions: DataFrame) -> DataFrame:
    """``timestamp, hash, size`` with each side's leg count and satoshi sum.

    The sums skip null amounts and are null when no amount is known, so
    adding them up per window or per hash gives the same totals as adding
    up the legs themselves.
    """
    in_n, in_sat = _side_totals("inputs")
    out_n, out_sat = _side_totals("outputs")
    return transactions.select(
        "timestamp",
        "hash",
        "size",
        in_n.alias("in_n"),
        in_sat.alias("in_sat"),
        out_n.alias("out_n"),
        out_sat.alias("out_sat"),
    )
