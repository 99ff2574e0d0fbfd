"""Audit of a topic: what the jobs skip or count again, per hour of arrival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import DAY_MICROS, HOUR_MICROS, bucket_start, event_time, is_valid_envelope, parse_envelope
from ..schema import UNCONFIRMED_OP

#: Offsets of a partition that one task looks through for gaps.
OFFSETS = 1 << 20
COUNTS = ("records", "empty", "invalid", "foreign", "transactions", "repeated", "late", "lost")


def topic_audit(records: DataFrame) -> DataFrame:
    """``date, hour`` (UTC, of arrival) with these counts of topic records.

    Each record is ``empty`` (no value), ``invalid``, ``foreign`` (another kind
    of message) or one of the ``transactions``.  ``repeated`` counts values
    that arrived before, byte for byte, ``late`` transactions made before the
    hour, and ``lost`` the offsets missing since the partition's last record.

    No step gathers a hot value or partition: repeats are an hour's values less
    those that first arrived in it, and gaps are searched in runs of offsets.
    """
    hour = bucket_start(F.col("timestamp"), HOUR_MICROS).alias("_hour")
    parts = [_kinds(records, hour), _first_arrivals(records), _gaps(records, hour)]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("_hour").agg(*sums)
    day = F.floor(F.col("_hour") / DAY_MICROS).cast("int")
    of_day = (F.pmod("_hour", F.lit(DAY_MICROS)) / HOUR_MICROS).cast("int")
    return totals.select(F.date_from_unix_date(day).alias("date"), of_day.alias("hour"), *COUNTS).orderBy("date", "hour")


def _kinds(records: DataFrame, hour) -> DataFrame:
    """The kinds of records per hour; every value counts as repeated until its first arrival is taken off."""
    parsed = F.struct(parse_envelope(F.col("value").cast("string")).alias("_parsed"))
    rows = records.select(hour, F.col("value").isNull().alias("_empty"), F.inline(F.array(parsed)))
    message = F.get(F.col("_parsed")["messages"], F.lit(0))
    valid = F.coalesce(is_valid_envelope(F.col("_parsed")), F.lit(False)) & ~F.col("_empty")
    wanted = valid & F.coalesce(message["op"] == UNCONFIRMED_OP, F.lit(False))
    late = wanted & (F.unix_micros(event_time(message["x"]["time"])) < F.col("_hour"))
    return rows.groupBy("_hour").agg(
        F.count("*").alias("records"),
        F.count_if("_empty").alias("empty"),
        F.count_if(~valid & ~F.col("_empty")).alias("invalid"),
        F.count_if(valid & ~wanted).alias("foreign"),
        F.count_if(wanted).alias("transactions"),
        F.count_if(~F.col("_empty")).alias("repeated"),
        F.count_if(late).alias("late"),
    )


def _first_arrivals(records: DataFrame) -> DataFrame:
    first = records.where("value IS NOT NULL").groupBy(F.sha2("value", 256)).agg(F.min("timestamp").alias("first"))
    return first.groupBy(bucket_start(F.col("first"), HOUR_MICROS).alias("_hour")).agg((-F.count("*")).alias("repeated"))


def _gaps(records: DataFrame, hour) -> DataFrame:
    """Missing offsets within runs of a partition, and between the last of one run and the first of the next."""
    rows = records.select("partition", "offset", hour, F.floor(F.col("offset") / OFFSETS).alias("_run"))
    before = F.lag("offset").over(Window.partitionBy("partition", "_run").orderBy("offset"))
    inside = rows.select("_hour", (F.col("offset") - before - 1).alias("lost"))
    runs = rows.groupBy("partition", "_run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.min_by("_hour", "offset").alias("_hour")
    )
    before = F.lag("last").over(Window.partitionBy("partition").orderBy("_run"))
    between = runs.select("_hour", (F.col("first") - before - 1).alias("lost"))
    return inside.union(between).where("lost > 0").groupBy("_hour").agg(F.sum("lost").alias("lost"))
