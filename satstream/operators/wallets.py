"""Wallets: addresses that are spent together, and what passes through them.

Whoever signs a transaction holds the keys of all its inputs, so their
addresses belong to one owner.  Chains of such pairs join addresses that never
meet in one transaction.  Outputs say nothing about who owns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact, exact_sum, to_btc
from .components import connected_components


def address_wallets(transactions: DataFrame) -> DataFrame:
    """``address, wallet, received_sat, spent_sat``, one row per address.

    A wallet is named by its smallest address in code-point order; an address
    that is never spent with another is a wallet of its own.  Amounts are exact
    sums over output and input legs; null amounts count as 0, null addresses are
    left out.

    Each transaction gives one edge per address, to its smallest one, so a payment
    from hundreds of inputs adds hundreds of edges, not their square.  Amounts are
    added per address before wallets are joined, so a busy address is one row by then.
    """
    held = F.array_distinct(F.filter(F.col("inputs")["address"], lambda a: a.isNotNull()))
    edges = transactions.select(held.alias("held")).where("size(held) > 1")
    edges = edges.select(F.explode("held").alias("a"), F.array_min("held").alias("b"))
    wallets = connected_components(edges).select(F.col("node").alias("address"), F.col("component").alias("wallet"))

    def amounts(side: str, name: str):
        """Legs of a side with their amount under ``name``."""
        columns = ("received_sat", "spent_sat")
        leg = lambda l: F.struct(l["address"].alias("address"), *[exact(l["value_sat"] if c == name else F.lit(0)).alias(c) for c in columns])
        return F.transform(F.coalesce(side, F.array()), leg)

    legs = transactions.select(F.inline(F.concat(amounts("outputs", "received_sat"), amounts("inputs", "spent_sat"))))
    totals = legs.where("address IS NOT NULL").groupBy("address").agg(*[F.coalesce(F.sum(c), exact(F.lit(0))).alias(c) for c in ("received_sat", "spent_sat")])
    return totals.join(wallets, "address", "left").select("address", F.coalesce("wallet", "address").alias("wallet"), "received_sat", "spent_sat")


def wallet_flows(addresses: DataFrame) -> DataFrame:
    """``wallet, addresses, received, spent, net`` (BTC) from the rows of :func:`address_wallets`.

    Sums and the difference are taken in satoshis and divided once.
    """
    flows = addresses.groupBy("wallet").agg(F.count("*").alias("addresses"), exact_sum(F.col("received_sat")).alias("received"), exact_sum(F.col("spent_sat")).alias("spent"))
    return flows.select("wallet", "addresses", to_btc(F.col("received")).alias("received"), to_btc(F.col("spent")).alias("spent"), to_btc(F.col("received") - F.col("spent")).alias("net"))
