"""Archiving the raw topic into hourly folders of JSON lines.

Every record with a value is written, unfiltered (invalid, non-``utx`` and
repeated messages included), as one line under ``date=YYYY-MM-DD/hour=HH``
of its UTC record time.  Line breaks inside a message become spaces so that
each message stays one line.  The file sink's log makes each batch appear
exactly once, so a restart from the checkpoint neither loses nor repeats a
record.

No shuffle is added: each task writes the records of its own topic
partition, so the files of an hour are split by topic partition (as an
archiving connector would write them), and ``maxRecordsPerFile`` caps every
file.  A hot partition therefore never funnels an hour through one task
beyond what the source already assigns it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import RAW_TOPIC
from ..sources import Topics, read_topic_stream, topic_folder

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

ROTATE_EVERY = "10 minutes"
MAX_LINES_PER_FILE = 100_000


def archive_rows(records: DataFrame) -> DataFrame:
    """``line, date, hour`` for every record with a value.

    ``date`` (``yyyy-MM-dd``) and ``hour`` (``HH``) are computed from the
    record time's epoch seconds, so they are UTC whatever the session zone.
    """
    seconds = F.unix_seconds(F.col("timestamp"))
    day = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    hour = F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR))
    return records.where(F.col("value").isNotNull()).select(
        F.regexp_replace(F.col("value").cast("string"), "[\\r\\n]", " ").alias("line"),
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd").alias("date"),
        F.lpad(hour.cast("string"), 2, "0").alias("hour"),
    )


def start_archiver(
    spark: SparkSession,
    source: Topics,
    archive_root: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    max_lines_per_file: int = MAX_LINES_PER_FILE,
    topic: str = RAW_TOPIC,
) -> StreamingQuery:
    """Start archiving ``topic`` under ``<archive_root>/topics/<topic>/``.

    By default a new set of files is cut every ten minutes.
    """
    rows = archive_rows(read_topic_stream(spark, source, topic))
    return (
        rows.writeStream.format("text")
        .partitionBy("date", "hour")
        .option("path", topic_folder(archive_root, topic))
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_lines_per_file)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": ROTATE_EVERY}))
        .start()
    )
