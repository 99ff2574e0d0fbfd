"""Sources and sinks: topics (Kafka or Parquet folders) and the hourly archive."""

from .archive import (
    archive_folder_lines,
    archive_listing_lines,
    hour_range_filter,
    scan_archive,
    topic_folder,
)
from .topics import (
    FolderTopics,
    KafkaTopics,
    Topics,
    published,
    read_topic,
    read_topic_stream,
    write_topic_stream,
    write_topics,
)

__all__ = [
    "FolderTopics",
    "KafkaTopics",
    "Topics",
    "archive_folder_lines",
    "archive_listing_lines",
    "hour_range_filter",
    "published",
    "read_topic",
    "read_topic_stream",
    "scan_archive",
    "topic_folder",
    "write_topic_stream",
    "write_topics",
]
