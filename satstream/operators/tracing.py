"""Following money forward in time through transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_folder
from .rankings import top_addresses
from .transactions import legs


def largest_spender(transactions: DataFrame) -> str | None:
    """The address with the largest total of inputs; of equal ones the first in code-point order."""
    first = top_addresses(legs(transactions, "inputs").where("address IS NOT NULL"), n=1).first()
    return first and first.address


def trace_funds(transactions: DataFrame, source: str) -> DataFrame:
    """``address, reached_at``: when money held by ``source`` could first have reached each other address.

    A transaction passes traced money on if one of its inputs holds any at
    or before its time; all its outputs hold some from then on.  Amounts don't
    matter, transactions without a time pass nothing on.

    Each round follows the addresses that were reached, or reached
    earlier, in the round before, through the transactions they can still set
    off.  A transaction is set off once, so a round only joins what is new; it ends when no
    address improves.  Rounds are as many as the longest chain of first arrivals.
    Their results are written to the shared folder, so a lost executor repeats one round at most.
    """
    spark = transactions.sparkSession
    work = fresh_folder(spark, "trace")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    addresses = lambda side: F.array_distinct(F.filter(F.col(side)["address"], lambda a: a.isNotNull()))
    timed = transactions.where("timestamp IS NOT NULL").select("timestamp", addresses("inputs").alias("inputs"), addresses("outputs").alias("outputs"))
    # Equal transactions pass the same money on at the same time.
    timed = written(timed.where("size(inputs) > 0 AND size(outputs) > 0").distinct().withColumn("id", F.monotonically_increasing_id()), "transactions")
    spends = written(timed.select(F.explode("inputs").alias("address"), "timestamp", "id"), "spends")
    pays = timed.select("id", "timestamp", F.explode("outputs").alias("address"))

    # The source holds money from the beginning, before any time.
    fresh = spark.createDataFrame([(source, None)], "address string, reached_at timestamp")
    reached, used, number = fresh, None, 0
    while True:
        able = spends.join(fresh, "address").where("reached_at IS NULL OR timestamp >= reached_at").select("id").distinct()
        if used is not None:
            able = able.join(used, "id", "left_anti")
        able = written(able, f"used/round={number}")
        used = spark.read.schema("id long").parquet(f"{work}/used")
        arrived = pays.join(able, "id").groupBy("address").agg(F.min("timestamp").alias("arrived_at"))
        known = reached.withColumn("known", F.lit(True))
        earlier = arrived.join(known, "address", "left").where("known IS NULL OR arrived_at < reached_at")
        fresh = written(earlier.select("address", F.col("arrived_at").alias("reached_at")), f"fresh/round={number}")
        if fresh.isEmpty():
            break
        number += 1
        # A null time is the source's own and stays the earliest.
        least = F.when(F.count_if(F.col("reached_at").isNull()) == 0, F.min("reached_at"))
        reached = written(reached.unionByName(fresh).groupBy("address").agg(least.alias("reached_at")), f"reached/round={number}")
    return reached.where("reached_at IS NOT NULL")
