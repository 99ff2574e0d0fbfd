"""The command line drives the jobs end to end on folder topics."""

import json
import tempfile

from satstream.cli import main, parser
from satstream.plans import REPORT_TOPICS
from satstream.sources import FolderTopics, published

from .records import EDGE_MESSAGES, record_rows, records


def test_arguments_are_required():
    args = parser().parse_args(["report", "--archive", "/a", "--folder", "/t", "--start", "2021-01-01T00"])
    assert args.job == "report" and args.start == "2021-01-01T00"


def test_archive_then_report(spark):
    work = tempfile.mkdtemp(prefix="cli-")
    topics = FolderTopics(f"{work}/topics")
    spark.createDataFrame(record_rows(EDGE_MESSAGES), records(spark, []).schema).write.parquet(
        topics.path("transactions-raw")
    )
    common = ["--folder", topics.root]
    main(["archive", *common, "--archive", f"{work}/archive", "--checkpoints", f"{work}/ck", "--available-now"], spark)
    main(["report", *common, "--archive", f"{work}/archive"], spark)
    main(["fanout", *common, "--checkpoints", f"{work}/ck-fan", "--available-now"], spark)
    got = published(spark, topics, REPORT_TOPICS + ("Txs",)).collect()
    topics_seen = {r.topic for r in got}
    assert topics_seen == set(REPORT_TOPICS) | {"Txs"}
    hourly = [json.loads(r.value) for r in got if r.topic == "groupTxByHour"]
    assert sorted(m["total"] for m in hourly) == [100, 300, 700]


def test_live_job_and_report_over_a_range(spark):
    import datetime as dt

    from satstream.streaming import live_snapshot

    from .records import utc

    work = tempfile.mkdtemp(prefix="cli-range-")
    topics = FolderTopics(f"{work}/topics")
    # Made-up messages, one per hour from 22:00 to 01:00.
    msgs = [f'{{"op":"utx","x":{{"hash":"h{i}","time":{1609538400 + 3600 * i},"size":{10 + i}}}}}' for i in range(4)]
    rows = record_rows(msgs, start=utc(2021, 1, 1, 22), step=dt.timedelta(hours=1))
    spark.createDataFrame(rows, records(spark, []).schema).write.parquet(topics.path("transactions-raw"))
    common = ["--folder", topics.root]
    main(["live", *common, "--table", f"{work}/live", "--checkpoints", f"{work}/ck-live", "--available-now"], spark)
    assert [r.total for r in live_snapshot(spark, f"{work}/live", "activity").collect()] == [10, 11, 12, 13]
    main(["archive", *common, "--archive", f"{work}/archive", "--checkpoints", f"{work}/ck", "--available-now"], spark)
    main(["report", *common, "--archive", f"{work}/archive", "--start", "2021-01-01T23", "--end", "2021-01-02T01"], spark)
    hourly = [json.loads(r.value)["total"] for r in published(spark, topics, ["groupTxByHour"]).collect()]
    assert sorted(hourly) == [11, 12]
