"""The stream fan-out: raw topic in, headers and both leg sides out.

Each output is its own streaming query with its own checkpoint, so the three
advance and resume independently; the job ends when any of them stops, and
the others are stopped with it.  The stream is stateless: no watermark,
no deduplication, late messages pass straight through, and rows without an
event time are published as they are.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import to_messages
from ..operators import (
    decode_records,
    filter_unconfirmed,
    legs_in,
    legs_out,
    normalize_transactions,
    tx_headers,
)
from ..schema import HEADERS_TOPIC, INPUTS_TOPIC, OUTPUTS_TOPIC, RAW_TOPIC
from ..sources import Topics, read_topic_stream, write_topic_stream

FANOUT_TOPICS = (HEADERS_TOPIC, INPUTS_TOPIC, OUTPUTS_TOPIC)


def transactions_of(records: DataFrame) -> DataFrame:
    """Normalised unconfirmed transactions of a frame of topic records."""
    return normalize_transactions(filter_unconfirmed(decode_records(records)))


def fanout_output(records: DataFrame, topic: str) -> DataFrame:
    """The rows one fan-out topic carries, from a frame of topic records."""
    tx = transactions_of(records)
    if topic == HEADERS_TOPIC:
        return tx_headers(tx)
    if topic == INPUTS_TOPIC:
        return legs_in(tx)
    if topic == OUTPUTS_TOPIC:
        return legs_out(tx)
    raise ValueError(f"unknown fan-out topic {topic!r}")


def keyed_output(records: DataFrame, topic: str) -> DataFrame:
    """The rows of :func:`fanout_output` with a ``key`` that names the transaction or the leg.

    A header's key is its hash, a leg's is the hash, a colon and the leg's position in
    its list, counted from 0.  Without a hash, ``P-O`` takes its place: partition
    and offset of the source record.  So a compacted topic keeps one header per
    transaction and one row per leg, however often a message is delivered.
    """
    place = F.concat_ws("-", "partition", "offset").alias("_place")
    decoded = filter_unconfirmed(decode_records(records.select("value", place), keep=("_place",)))
    tx = normalize_transactions(decoded, keep=("_place",)).withColumn("key", F.coalesce("hash", "_place"))
    if topic == HEADERS_TOPIC:
        return tx.select("key", *tx_headers(tx).columns)
    if topic not in (INPUTS_TOPIC, OUTPUTS_TOPIC):
        raise ValueError(f"unknown fan-out topic {topic!r}")
    rows = (legs_in if topic == INPUTS_TOPIC else legs_out)(tx, keep=("key", "position"))
    return rows.withColumn("key", F.concat_ws(":", "key", "position")).drop("position")


def start_fanout(
    spark: SparkSession,
    source: Topics,
    sink: Topics,
    checkpoint_root: str,
    trigger: Mapping[str, object] | None = None,
    outputs: Sequence[str] = FANOUT_TOPICS,
    source_topic: str = RAW_TOPIC,
    keyed: bool = False,
) -> list[StreamingQuery]:
    """Start one streaming query per output topic.

    Checkpoints live in ``<checkpoint_root>/<topic>``; restarting with the
    same root resumes each output after the last batch it committed.  With
    ``keyed``, messages carry the keys of :func:`keyed_output`.
    """
    queries = []
    for topic in outputs:
        records = read_topic_stream(spark, source, source_topic)
        messages = to_messages(keyed_output(records, topic), keep=("key",)) if keyed else to_messages(fanout_output(records, topic))
        queries.append(
            write_topic_stream(messages, sink, topic, f"{checkpoint_root.rstrip('/')}/{topic}", trigger)
        )
    return queries


def await_any(queries: Sequence[StreamingQuery]) -> None:
    """Block until one of the queries stops, stop the rest, and re-raise any failure.

    Other queries of the session don't matter.
    """
    _await(queries, any)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query stops (as ``availableNow`` runs do).

    If one fails, the rest are stopped and its failure is raised.
    """
    _await(queries, all)


def _await(queries: Sequence[StreamingQuery], enough: Callable[[Iterable[bool]], bool]) -> None:
    try:
        while not enough(not q.isActive for q in queries) and not any(q.exception() for q in queries):
            time.sleep(0.1)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    _raise_failures(queries)


def _raise_failures(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        failure = query.exception()
        if failure is not None:
            raise failure


def run_fanout(
    spark: SparkSession,
    source: Topics,
    sink: Topics,
    checkpoint_root: str,
    trigger: Mapping[str, object] | None = None,
    keyed: bool = False,
) -> None:
    """Run the fan-out job until it ends.

    With ``trigger={'availableNow': True}`` every output catches up with the
    topic and the call returns; otherwise it runs until one output stops.
    """
    queries = start_fanout(spark, source, sink, checkpoint_root, trigger, keyed=keyed)
    if trigger and trigger.get("availableNow"):
        await_all(queries)
    else:
        await_any(queries)
