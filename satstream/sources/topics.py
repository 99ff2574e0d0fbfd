"""Topic transports: Kafka, or a folder of Parquet topic logs.

Both give the same row shape (the one Spark's Kafka source returns), so every
job runs unchanged on either.  The folder transport serves tests, replays
and clusters without a broker: each topic is a folder of Parquet files
holding Kafka-shaped rows, read as a file stream that remembers in its
checkpoint which files it has consumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import RECORD_SCHEMA


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka cluster.

    ``options`` adds ``kafka.*`` settings such as security.  Reads split
    topic partitions into at least ``min_partitions`` Spark tasks (by default
    as many as the session runs at once), so one
    hot partition (all records keyed by one busy address) is spread over
    several tasks; ``max_offsets_per_trigger`` bounds one micro-batch.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None

    def _common(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def sink_options(self, topic: str | None = None) -> dict[str, str]:
        """Options of a write to ``topic``, or to the topic that each row names."""
        return {**self._common(), **({"topic": topic} if topic else {})}

    def source_options(self, topic: str, streaming: bool, parallelism: int | None = None) -> dict[str, str]:
        """Options of a read of ``topic`` from its earliest offset, in ``parallelism`` tasks unless set otherwise."""
        out = {
            **self._common(),
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.min_partitions or parallelism:
            out["minPartitions"] = str(self.min_partitions or parallelism)
        if streaming and self.max_offsets_per_trigger:
            out["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if not streaming:
            out["endingOffsets"] = "latest"
        return out


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as ``<root>/topic=<name>/`` folders of Parquet files.

    ``paths`` overrides where single topics live; a path may be a folder or
    a glob of files, such as an exported table of topic records.
    """

    root: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, topic: str) -> str:
        return self.paths.get(topic, f"{self.root.rstrip('/')}/topic={topic}")


Topics = KafkaTopics | FolderTopics


def read_topic_stream(spark: SparkSession, topics: Topics, topic: str) -> DataFrame:
    """Stream of one topic's records from its earliest offset.

    On Kafka, offsets lost to retention are skipped instead of failing the
    query; the folder transport likewise skips files removed before they
    were read.
    """
    if isinstance(topics, KafkaTopics):
        return spark.readStream.format("kafka").options(**topics.source_options(topic, True, spark.sparkContext.defaultParallelism)).load()
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("ignoreMissingFiles", "true")
        .parquet(topics.path(topic))
    )


def read_topic(spark: SparkSession, topics: Topics, topic: str) -> DataFrame:
    """Every record of one topic, as a batch (empty if none was published)."""
    if isinstance(topics, KafkaTopics):
        return spark.read.format("kafka").options(**topics.source_options(topic, False, spark.sparkContext.defaultParallelism)).load()
    try:
        return spark.read.schema(RECORD_SCHEMA).parquet(topics.path(topic))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has been published on this topic yet.
        return spark.createDataFrame([], RECORD_SCHEMA)


def published(spark: SparkSession, topics: Topics, names: Iterable[str], columns: Sequence[str] = ("value",)) -> DataFrame:
    """``topic`` and ``columns`` (``value``, ``key``) as text of every message on the named topics."""
    frames = [
        read_topic(spark, topics, name).select(
            F.lit(name).alias("topic"), *[F.col(c).cast("string").alias(c) for c in columns]
        )
        for name in names
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _folder_rows(messages: DataFrame, topic_col: Column) -> DataFrame:
    key = messages["key"].cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    return messages.select(
        key.alias("key"), F.col("value").cast("binary").alias("value"), topic_col.alias("topic")
    )


def write_topics(messages: DataFrame, topics: Topics) -> None:
    """Publish a batch of messages; each row names its ``topic``.

    One write serves any number of topics.  Messages carry no key unless a
    ``key`` column is present.
    """
    if isinstance(topics, KafkaTopics):
        cols = [c for c in ("key", "value", "topic") if c in messages.columns]
        messages.select(*cols).write.format("kafka").options(**topics.sink_options()).save()
        return
    rows = _folder_rows(messages, F.col("topic"))
    rows.write.mode("append").partitionBy("topic").parquet(topics.root)


def write_topic_stream(
    messages: DataFrame,
    topics: Topics,
    topic: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending a stream of messages to one topic.

    The checkpoint is the topic's own, so the query resumes after a stop
    from where it left off.  Kafka delivery is at-least-once (messages of a
    batch in progress may be published again); the folder transport commits
    each batch exactly once through the file sink's log.
    """
    if isinstance(topics, KafkaTopics):
        cols = [c for c in ("key", "value") if c in messages.columns]
        writer = (
            messages.select(*cols)
            .writeStream.format("kafka")
            .options(**topics.sink_options(topic))
        )
    else:
        writer = (
            _folder_rows(messages, F.lit(topic))
            .drop("topic")
            .writeStream.format("parquet")
            .option("path", topics.path(topic))
        )
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
