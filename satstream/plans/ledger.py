"""The ledger: every transaction once, from the archive and the topic together.

The feed delivers some messages again, under another offset or in another
archive object, and archive and topic may overlap.  The ledger keeps the
first copy of each transaction and says how many there are.  What can't be
matched is set aside, so that the copies and the transactions set
aside add up to all messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import judge_text, normalize_transactions
from ..schema import UNCONFIRMED_OP
from ..workspace import fresh_folder, remove_own_folder

LEDGER, WITHOUT_HASH, INVALID = "ledger", "without_hash", "invalid"
_PLACE = ("source", "object_key", "line_no", "arrived", "partition", "offset")
_COLUMNS = ("timestamp", "size", "inputs", "outputs")


def messages(archive: DataFrame, topics: Sequence[DataFrame]) -> DataFrame:
    """``place, text`` of all messages; ``place`` is a struct in whose order copies are ranked.

    Archive lines (object_key, line_no, line) come first, by object and line, then
    the records of each topic in ``topics``, by time, partition and offset.
    """
    lines = archive.select(F.lit(0).alias("source"), "object_key", F.col("line_no").cast("long").alias("line_no"), F.col("line").alias("text"))
    records = [
        topic.select(F.lit(i).alias("source"), F.col("timestamp").alias("arrived"), "partition", "offset", F.col("value").cast("string").alias("text"))
        for i, topic in enumerate(topics, 1)
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [lines, *records])
    missing = [F.lit(None).alias(c) for c in _PLACE if c not in rows.columns]
    rows = rows.select("*", *missing)
    return rows.select(F.struct(*_PLACE).alias("place"), "text")


def build_ledger(spark: SparkSession, archive: DataFrame, topics: Sequence[DataFrame], table: str) -> None:
    """Write three new tables under ``table``.

    * ``ledger``: ``hash, timestamp, size, inputs, outputs, copies``, one row per
      hash.  All columns but ``copies`` come from the first copy, nulls included.
    * ``without_hash``: the transactions that nothing can be matched with.
    * ``invalid``: the texts that are no valid message, and their places.

    Each text is parsed once.  A task keeps only its first copy of a
    hash before the shuffle, so a message repeated very often is no burden.
    """
    table = table.rstrip("/")
    work = fresh_folder(spark, "ledger-staging")
    try:
        judged = judge_text(messages(archive, topics).where("text IS NOT NULL"), "text", keep=("place", "text"))
        wanted = judged.where(~F.col("valid") | (F.col("op") == UNCONFIRMED_OP)).withColumn("text", F.when(~F.col("valid"), F.col("text")))
        kind = F.when(~F.col("valid"), "invalid").when(F.col("hash").isNull(), "unnamed").otherwise("named")
        normalize_transactions(wanted, keep=("place", "text", "valid")).withColumn("kind", kind).drop("valid").write.partitionBy("kind").parquet(work)
        rows = spark.read.parquet(work)
        first = F.min_by(F.struct(*_COLUMNS), "place").alias("first")
        ledger = rows.where("kind = 'named'").groupBy("hash").agg(first, F.count("*").alias("copies"))
        ledger.select("hash", *[F.col(f"first.{c}").alias(c) for c in _COLUMNS], "copies").write.parquet(f"{table}/{LEDGER}")
        rows.where("kind = 'unnamed'").select("place", *_COLUMNS).write.parquet(f"{table}/{WITHOUT_HASH}")
        rows.where("kind = 'invalid'").select("place", "text").write.parquet(f"{table}/{INVALID}")
    finally:
        remove_own_folder(spark, work)
