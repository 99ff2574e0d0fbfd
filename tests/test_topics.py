"""Topic transports: options of the Kafka source and the folder layout."""

import tempfile

from satstream.sources import FolderTopics, KafkaTopics, published, write_topics


def test_kafka_reads_from_earliest_and_tolerates_lost_offsets():
    # A made-up broker address and security option.
    kafka = KafkaTopics("broker:9092", {"kafka.security.protocol": "SSL"}, min_partitions=64, max_offsets_per_trigger=10**6)
    stream = kafka.source_options("transactions-raw", streaming=True)
    assert stream == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "transactions-raw",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "1000000",
    }
    batch = kafka.source_options("Txs", streaming=False)
    assert batch["endingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in batch


def test_kafka_splits_hot_partitions_by_default():
    kafka = KafkaTopics("broker:9092")
    assert kafka.source_options("transactions-raw", streaming=True, parallelism=48)["minPartitions"] == "48"


def test_kafka_writes_to_one_topic_or_to_those_of_the_rows():
    kafka = KafkaTopics("broker:9092", {"kafka.security.protocol": "SSL"})
    common = {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL"}
    assert kafka.sink_options() == common
    assert kafka.sink_options("Txs") == {**common, "topic": "Txs"}


def test_folder_topics_round_trip(spark):
    root = tempfile.mkdtemp(prefix="topics-")
    topics = FolderTopics(root)
    messages = spark.createDataFrame([("a", '{"n":1}'), ("b", '{"n":2}'), ("a", '{"n":3}')], "topic string, value string")
    write_topics(messages, topics)
    assert topics.path("a") == f"{root}/topic=a"
    got = sorted(tuple(r) for r in published(spark, topics, ["a", "b"]).collect())
    assert got == [("a", '{"n":1}'), ("a", '{"n":3}'), ("b", '{"n":2}')]
