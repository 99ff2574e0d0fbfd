"""Streaming jobs against their batch definitions, and restarts."""

import datetime as dt
import json
import tempfile
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from satstream import operators as ops
from satstream.functions import to_messages
from satstream.plans.datasets import HEADER_COLUMNS, INPUT_LEG_COLUMNS, decoded_json
from satstream.sources import FolderTopics, published
from satstream.streaming import (
    FANOUT_TOPICS,
    await_all,
    await_any,
    compact_live_table,
    live_snapshot,
    run_fanout,
    start_live_series,
)
from satstream.workspace import fresh_folder

from .arrowcmp import assert_same_rows
from .records import EDGE_MESSAGES, record_rows, records, utc

CATCH_UP = {"availableNow": True}


def _append(spark, topics, messages, **kwargs):
    rows = record_rows(messages, **kwargs)
    spark.createDataFrame(rows, records(spark, []).schema).write.mode("append").parquet(
        topics.path("transactions-raw")
    )


def _batch_tx(spark, messages):
    return ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(records(spark, messages))))


def test_fanout_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="fanout-")
    source, sink = FolderTopics(f"{work}/in"), FolderTopics(f"{work}/out")
    _append(spark, source, EDGE_MESSAGES)
    run_fanout(spark, source, sink, f"{work}/checkpoints", CATCH_UP)

    tx = _batch_tx(spark, EDGE_MESSAGES)
    headers = decoded_json(published(spark, sink, ["Txs"]), HEADER_COLUMNS)
    assert_same_rows(headers.toArrow(), ops.tx_headers(tx).toArrow())
    inputs = decoded_json(published(spark, sink, ["TxsInputs"]), INPUT_LEG_COLUMNS)
    assert_same_rows(inputs.toArrow(), ops.legs_in(tx).toArrow())
    assert published(spark, sink, ["TxsOutputs"]).count() == 9


def test_restart_publishes_only_new_records(spark):
    work = tempfile.mkdtemp(prefix="fanout-restart-")
    source, sink = FolderTopics(f"{work}/in"), FolderTopics(f"{work}/out")
    _append(spark, source, EDGE_MESSAGES[:4])
    run_fanout(spark, source, sink, f"{work}/checkpoints", CATCH_UP)
    first = published(spark, sink, FANOUT_TOPICS).count()
    _append(spark, source, EDGE_MESSAGES[4:], first_offset=4)
    run_fanout(spark, source, sink, f"{work}/checkpoints", CATCH_UP)
    total = published(spark, sink, FANOUT_TOPICS).groupBy("topic").count()
    counts = {r.topic: r["count"] for r in total.collect()}
    assert counts == {"Txs": 7, "TxsInputs": 7, "TxsOutputs": 9}
    assert first == 4 + 4 + 6


def test_published_messages_omit_nulls_and_use_utc_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 0, 0), None, 5)], "timestamp timestamp, hash string, size int"
    )
    value = to_messages(df).first().value
    assert json.loads(value) == {"timestamp": "2021-01-01T00:00:00.000Z", "size": 5}


def test_window_pairs_are_published_as_an_object(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1, 1), 1.5)],
        "window_start timestamp, window_end timestamp, total double",
    )
    value = json.loads(to_messages(df).first().value)
    assert value == {
        "window": {"start": "2021-01-01T00:00:00.000Z", "end": "2021-01-01T01:00:00.000Z"},
        "total": 1.5,
    }


def test_live_series_updates_late_windows(spark):
    work = tempfile.mkdtemp(prefix="live-")
    source = FolderTopics(f"{work}/in")
    # Made-up messages.
    early = ['{"op":"utx","x":{"hash":"a","time":1609459200,"size":10}}']
    # Arrives hours later but belongs to the first hour.
    late = [
        '{"op":"utx","x":{"hash":"b","time":1609459300,"size":5}}',
        '{"op":"utx","x":{"hash":"c","time":1609470000,"size":1}}',
    ]

    def run():
        start_live_series(spark, source, f"{work}/series", f"{work}/checkpoint", trigger=CATCH_UP).awaitTermination()

    _append(spark, source, early)
    run()
    _append(spark, source, late, start=utc(2021, 1, 1, 5), first_offset=1)
    run()
    got = [(r.window_start, r.total, r["count"]) for r in live_snapshot(spark, f"{work}/series", "activity").collect()]
    batch = ops.activity(_batch_tx(spark, early + late), "1 hour").collect()
    assert got == [(r.window_start, r.total, r["count"]) for r in batch]
    assert got[0] == (dt.datetime(2021, 1, 1, 0), 15, 2)


def test_live_volume_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="live-volume-")
    source = FolderTopics(f"{work}/in")
    _append(spark, source, EDGE_MESSAGES)
    start_live_series(spark, source, f"{work}/series", f"{work}/checkpoint", trigger=CATCH_UP).awaitTermination()
    got = live_snapshot(spark, f"{work}/series", "outputs")
    want = ops.volume(ops.legs(_batch_tx(spark, EDGE_MESSAGES), "outputs"), "1 hour")
    assert got.collect() == want.collect()
    assert got.where(F.col("total").isNull()).count() == 0


def test_the_job_ends_when_any_output_stops(spark):
    import threading

    from satstream.streaming import await_any, start_fanout

    work = tempfile.mkdtemp(prefix="fanout-any-")
    source, sink = FolderTopics(f"{work}/in"), FolderTopics(f"{work}/out")
    _append(spark, source, EDGE_MESSAGES)
    spark.streams.resetTerminated()
    queries = start_fanout(spark, source, sink, f"{work}/ck", {"processingTime": "1 second"})
    stopper = threading.Timer(3.0, queries[1].stop)
    stopper.start()
    await_any(queries)
    stopper.join()
    assert not any(q.isActive for q in queries)


def test_a_failed_output_stops_the_others(spark):
    endless = spark.readStream.format("rate").load()
    start = lambda df: df.writeStream.format("noop").option("checkpointLocation", fresh_folder(spark, "failing")).start()
    queries = [start(endless), start(endless.select(F.raise_error(F.lit("made to fail")).cast("int")))]
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(q.isActive for q in queries)


def test_other_queries_of_the_session_do_not_end_the_job(spark):
    endless = spark.readStream.format("rate").load()
    start = lambda: endless.writeStream.format("noop").option("checkpointLocation", fresh_folder(spark, "other")).start()
    other, own = start(), start()
    waiting = threading.Thread(target=await_any, args=([own],))
    waiting.start()
    other.stop()
    waiting.join(1)
    assert waiting.is_alive() and own.isActive
    own.stop()
    waiting.join(30)
    assert not waiting.is_alive()


def test_live_table_survives_a_new_checkpoint_and_compaction(spark):
    work = tempfile.mkdtemp(prefix="live-again-")
    source = FolderTopics(f"{work}/in")
    run = lambda table, checkpoint: start_live_series(spark, source, f"{work}/{table}", f"{work}/{checkpoint}", trigger=CATCH_UP).awaitTermination()
    shown = lambda table: [live_snapshot(spark, f"{work}/{table}", s).collect() for s in ("activity", "inputs", "outputs")]
    wanted = lambda n: ops.activity(_batch_tx(spark, EDGE_MESSAGES * n), "1 hour").collect()
    for _ in range(2):  # two batches of the first checkpoint
        _append(spark, source, EDGE_MESSAGES)
        run("series", "first")
    _append(spark, source, EDGE_MESSAGES)
    run("series", "second")  # its only batch has a lower number than the last one before
    assert shown("series")[0] == wanted(3)

    compact_live_table(spark, f"{work}/series", f"{work}/compact")
    compact_live_table(spark, f"{work}/compact", f"{work}/twice")
    assert shown("series") == shown("compact") == shown("twice")
    _append(spark, source, EDGE_MESSAGES)
    run("twice", "second")
    assert shown("twice")[0] == wanted(4)


def test_keys_name_the_transaction_or_the_leg(spark):
    work = fresh_folder(spark, "keyed")
    source, sink = FolderTopics(f"{work}/in"), FolderTopics(f"{work}/out")
    messages = [*EDGE_MESSAGES, '{"op":"utx","x":{"hash":"","out":[null,{"addr":"A","value":1},{}]}}', '{"op":"utx","x":{"inputs":[null,{}]}}']
    _append(spark, source, messages, partition=3, first_offset=70)
    run_fanout(spark, source, sink, f"{work}/checkpoints", CATCH_UP, keyed=True)

    expected = {topic: [] for topic in FANOUT_TOPICS}
    for offset, message in enumerate(messages, 70):
        try:
            message = json.loads(message)
        except ValueError:
            continue
        if message["op"] == "utx":
            key = message["x"].get("hash")
            key = f"3-{offset}" if key is None else key
            expected["Txs"].append(key)
            for topic, side in (("TxsInputs", "inputs"), ("TxsOutputs", "out")):
                expected[topic] += [f"{key}:{i}" for i in range(len(message["x"].get(side, [])))]
    rows = published(spark, sink, FANOUT_TOPICS, ("key", "value")).collect()
    assert {topic: sorted(r.key for r in rows if r.topic == topic) for topic in FANOUT_TOPICS} == {t: sorted(k) for t, k in expected.items()}

    plain = FolderTopics(f"{work}/plain")
    run_fanout(spark, source, plain, f"{work}/plain-checkpoints", CATCH_UP)
    content = lambda rows: sorted((r.topic, json.dumps({k: v for k, v in json.loads(r.value).items() if k != "processed_at"})) for r in rows)
    assert content(rows) == content(published(spark, plain, FANOUT_TOPICS).collect())
