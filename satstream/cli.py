"""Command line for the four jobs, for ``spark-submit`` or ``python -m satstream``.

    python -m satstream fanout  --kafka broker:9092 --checkpoints s3a://b/ck/fanout
    python -m satstream archive --kafka broker:9092 --archive s3a://b/archive --checkpoints s3a://b/ck/archive
    python -m satstream report  --archive s3a://b/archive --kafka broker:9092
    python -m satstream live    --kafka broker:9092 --table s3a://b/live/hourly --checkpoints s3a://b/ck/live

``--folder ROOT`` replaces ``--kafka`` with topics kept as Parquet folders.
Staged tables and default checkpoints go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from .plans import run_report, update_report
from .sources import FolderTopics, KafkaTopics, Topics, archive_folder_lines, topic_folder
from .streaming import await_all, run_fanout, start_archiver, start_live_series


def _topics(args: argparse.Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(
            args.kafka,
            min_partitions=args.min_partitions,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
        )
    return FolderTopics(args.folder)


def _trigger(args: argparse.Namespace) -> dict[str, object] | None:
    return {"availableNow": True} if args.available_now else None


def _hour(text: str | None) -> dt.datetime | None:
    return dt.datetime.strptime(text, "%Y-%m-%dT%H") if text else None


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="satstream", description=__doc__.split("\n\n")[0])
    jobs = top.add_subparsers(dest="job", required=True)

    def job(name: str, text: str) -> argparse.ArgumentParser:
        p = jobs.add_parser(name, help=text, description=text)
        where = p.add_mutually_exclusive_group(required=True)
        where.add_argument("--kafka", help="Kafka bootstrap servers")
        where.add_argument("--folder", help="root of topics kept as Parquet folders")
        p.add_argument("--min-partitions", type=int, help="Spark tasks to split Kafka partitions into")
        p.add_argument("--max-offsets-per-trigger", type=int, help="records per micro-batch at most")
        p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        return p

    fan = job("fanout", "Publish headers, input legs and output legs of the raw topic")
    fan.add_argument("--checkpoints", required=True, help="checkpoint root, one folder per output")
    fan.add_argument("--keyed", action="store_true", help="name each message's transaction or leg in its key, for compacted topics")
    arc = job("archive", "Archive the raw topic into hourly folders of JSON lines")
    arc.add_argument("--archive", required=True, help="archive root")
    arc.add_argument("--checkpoints", required=True)
    arc.add_argument("--max-lines-per-file", type=int, default=100_000)
    rep = job("report", "Publish the eight report topics from the archive")
    rep.add_argument("--archive", required=True, help="archive root")
    rep.add_argument("--start", help="first arrival hour, YYYY-MM-DDTHH (UTC)")
    rep.add_argument("--end", help="arrival hour to stop before, YYYY-MM-DDTHH (UTC)")
    rep.add_argument("--store", help="folder of totals kept between runs: count only new folders and publish what they change")
    live = job("live", "Keep the hourly activity and volume series live over the raw topic")
    live.add_argument("--table", required=True, help="folder of the series' updates")
    live.add_argument("--checkpoints", required=True)
    return top


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"satstream-{args.job}").getOrCreate()
    topics = _topics(args)
    if args.job == "fanout":
        run_fanout(spark, topics, topics, args.checkpoints, _trigger(args), args.keyed)
    elif args.job == "archive":
        query = start_archiver(
            spark, topics, args.archive, args.checkpoints, _trigger(args), args.max_lines_per_file
        )
        await_all([query])
    elif args.job == "report":
        lines = archive_folder_lines(spark, topic_folder(args.archive), _hour(args.start), _hour(args.end))
        if args.store:
            update_report(spark, lines, args.store, topics)
        else:
            run_report(spark, lines, topics)
    elif args.job == "live":
        query = start_live_series(spark, topics, args.table, args.checkpoints, trigger=_trigger(args))
        await_all([query])
