"""The hourly JSON archive of the raw topic.

The archive holds one JSON message per line, in folders
``<root>/topics/<topic>/date=YYYY-MM-DD/hour=HH/`` named after the UTC
*record* (arrival) time.  Reports use the event time inside each message,
so a folder range selects messages by arrival, never by event time.

Two readers give the same ``date, hour, line`` rows:

* :func:`archive_folder_lines` reads the files; ``date`` and ``hour`` are
  partition columns, so an hour range prunes whole folders before listing.
* :func:`archive_listing_lines` reads a table of ``object_key, line`` rows
  (an object-store listing read line by line); a range becomes a pushed-down
  filter on ``object_key`` plus an exact check of the parsed folder names.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import decode_text
from ..schema import RAW_TOPIC

_FOLDER_PATTERN = r"/date=(\d{4}-\d{2}-\d{2})/hour=(\d{2})/"


def _hour(value: dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    return dt.datetime(value.year, value.month, value.day)


def hour_range_filter(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Predicate on ``date, hour``: arrival hour in ``[start, end)`` (UTC)."""
    cond = F.lit(True)
    if start is not None:
        s = _hour(start)
        cond = cond & (
            (F.col("date") > F.lit(s.date()))
            | ((F.col("date") == F.lit(s.date())) & (F.col("hour") >= F.lit(s.hour)))
        )
    if end is not None:
        e = _hour(end)
        cond = cond & (
            (F.col("date") < F.lit(e.date()))
            | ((F.col("date") == F.lit(e.date())) & (F.col("hour") < F.lit(e.hour)))
        )
    return cond


def topic_folder(root: str, topic: str = RAW_TOPIC) -> str:
    """Folder of one topic's archive under an archive root."""
    return f"{root.rstrip('/')}/topics/{topic}"


def archive_folder_lines(
    spark: SparkSession,
    folder: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """``date, hour, line`` of the archive files under a topic folder.

    With ``start``/``end`` only the folders of those arrival hours are read
    (partition pruning).  A compressed object is one task; repartition the
    lines if there are few of them and they are large.
    """
    files = spark.read.format("text").load(folder)
    if "date" not in files.columns:
        # An archive without files has no partition folders to name the columns.
        files = files.select("value", F.lit(None).alias("date"), F.lit(None).alias("hour"))
    lines = files.select(
        F.col("date").try_cast("date").alias("date"),
        F.col("hour").try_cast("int").alias("hour"),
        F.col("value").alias("line"),
    )
    if start is not None or end is not None:
        lines = lines.where(hour_range_filter(start, end))
    return lines


def archive_listing_lines(
    listing: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """``date, hour, line`` from ``object_key, line`` rows of the archive.

    ``date`` and ``hour`` come from the ``date=``/``hour=`` parts of the
    key (null for a key outside that layout, which never fails the scan);
    what precedes them doesn't matter.  A closed range first looks for the
    folder names of its days, a filter that reaches the Parquet reader, then
    checks the parsed folder exactly.
    """
    rows = listing
    if start is not None and end is not None:
        first, last = _hour(start).date(), (_hour(end) - dt.timedelta(hours=1)).date()
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        rows = rows.where(reduce(or_, [F.col("object_key").contains(f"/date={day}/") for day in days], F.lit(False)))
    parsed = rows.select(
        F.regexp_extract("object_key", _FOLDER_PATTERN, 1).try_cast("date").alias("date"),
        F.regexp_extract("object_key", _FOLDER_PATTERN, 2).try_cast("int").alias("hour"),
        F.col("line"),
    )
    if start is not None or end is not None:
        parsed = parsed.where(hour_range_filter(start, end))
    return parsed


def scan_archive(lines: DataFrame) -> DataFrame:
    """Valid envelopes of archive lines: ``date, hour, op, x``.

    Invalid or damaged lines give no row; repeated lines give repeated rows.
    Non-``utx`` messages stay.
    """
    return decode_text(lines, "line", keep=("date", "hour"))
