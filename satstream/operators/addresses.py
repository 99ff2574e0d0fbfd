"""What addresses do over time: who is active, and what each one holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import DAY_MICROS, MAX_MICROS, bucket_bounds, bucket_start, exact, to_btc

#: Days over which an address counts as active, with the column that counts it.
SPANS = {"active_day": 1, "active_week": 7, "active_month": 28}


def active_addresses(transactions: DataFrame) -> DataFrame:
    """``window_start, window_end`` (a UTC day), ``active_day, active_week, active_month, new_addresses``.

    Counts the distinct addresses that an input or output names in the 1, 7 and 28
    days ending with each day, and those never named before.  Days without any address give no row.

    No day's addresses are gathered: an activity counts on its own day and on those after it, until the span is
    over or the address is active again.  So each address counts once a day, and adding up starts and ends
    of these periods gives the distinct number.
    """
    named = F.concat(*[F.coalesce(F.col(side)["address"], F.array()) for side in ("inputs", "outputs")])
    days = transactions.select(bucket_start(F.col("timestamp"), DAY_MICROS).alias("day"), F.explode(named).alias("address"))
    days = days.where("day IS NOT NULL AND address IS NOT NULL").distinct()
    of_address = Window.partitionBy("address").orderBy("day")
    spans = days.select("day", F.lead("day").over(of_address).alias("again"), F.lag("day").over(of_address).isNull().alias("new"))

    def ends(length: int) -> Column:
        # Near the end of all timestamps a period never ends.
        over = F.when(F.col("day") <= F.lit(MAX_MICROS - length * DAY_MICROS), F.col("day") + F.lit(length * DAY_MICROS))
        return F.least(over, "again")

    starts = F.struct("day", F.lit(1).alias("change"), *[F.lit(1).alias(s) for s in SPANS], F.col("new").cast("int").alias("new"))
    changes = [F.struct(ends(n).alias("day"), F.lit(0).alias("change"), *[F.lit(-1 if s == t else 0).alias(s) for s in SPANS], F.lit(0).alias("new")) for t, n in SPANS.items()]
    events = spans.select(F.inline(F.array(starts, *changes))).where("day IS NOT NULL")
    # From here on there is one row per day.
    per_day = events.groupBy("day").agg(F.sum("change").alias("seen"), *[F.sum(s).alias(s) for s in SPANS], F.sum("new").alias("new_addresses"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = per_day.select("day", "seen", *[F.sum(s).over(so_far).alias(s) for s in SPANS], "new_addresses").where("seen > 0")
    return counted.select(*bucket_bounds(F.col("day"), DAY_MICROS), *SPANS, "new_addresses").orderBy("window_start")


def address_statements(transactions: DataFrame) -> DataFrame:
    """``address, timestamp, hash, received, spent, balance`` (BTC): each address's movements with its running balance.

    ``transactions`` hold each transaction once.  One row per address and transaction that names it, in the order
    of time and hash; those without a time and legs without an address are left out.  A null amount
    counts as 0.  The balance starts at 0, as older history is unknown, and may be negative.

    An address's balance is carried from day to day before its movements are ordered, so that a task orders
    one day of a busy address, never all its history.
    """
    columns = ("received", "spent")

    def moved(side: str, name: str) -> Column:
        leg = lambda l: F.struct(l["address"].alias("address"), *[exact(F.coalesce(l["value_sat"], F.lit(0)) if c == name else F.lit(0)).alias(c) for c in columns])
        return F.transform(F.coalesce(side, F.array()), leg)

    legs = transactions.where("timestamp IS NOT NULL").select("timestamp", "hash", F.inline(F.concat(moved("outputs", "received"), moved("inputs", "spent"))))
    moves = legs.where("address IS NOT NULL").groupBy("address", "timestamp", "hash").agg(*[F.sum(c).alias(c) for c in columns])
    moves = moves.withColumn("day", F.floor(F.unix_micros("timestamp") / F.lit(DAY_MICROS)))
    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moves.groupBy("address", "day").agg(F.sum(F.col("received") - F.col("spent")).alias("net"))
    days = days.select("address", "day", F.coalesce(F.sum("net").over(before), exact(F.lit(0))).alias("carried"))
    in_day = Window.partitionBy("address", "day").orderBy("timestamp", "hash").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("carried") + F.sum(F.col("received") - F.col("spent")).over(in_day)
    rows = moves.join(days, ["address", "day"]).withColumn("balance", balance)
    return rows.select("address", "timestamp", "hash", *[to_btc(F.col(c)).alias(c) for c in (*columns, "balance")])
