"""The order of a whole table, made by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import fresh_folder

#: Spark numbers rows within a task by the lower bits of an id, tasks by the upper ones.
TASK_BITS = 33


def placed(df: DataFrame, order: list[str]) -> DataFrame:
    """`df` with `place`, which increases in the order of `order`; nulls come first.

    Ranges of the order are sorted by a task each, so that rows sharing the first
    columns may lie in several ranges. The result is written to the shared folder:
    places stay the same when an executor is lost.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "placed")
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`df` with `rank`, from 0 within each `group` (never null), and `total`, the rows of the group."""
    rows = placed(df, [group, *order]).withColumn("task", F.shiftright("place", TASK_BITS))
    parts = rows.groupBy(group, "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    in_group = Window.partitionBy(group)
    before = in_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("start"), F.sum("rows").over(in_group).alias("total"))
    return rows.join(starts, [group, "task"]).withColumn("rank", F.col("place") + F.col("start")).drop("task", "place", "start")
