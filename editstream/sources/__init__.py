"""Reading topics and tables, and publishing text back out."""

from editstream.sources.archive import archive_edits, read_edit_archive
from editstream.sources.topic import (
    TOPIC_SCHEMA,
    distinct_messages,
    kafka_read_options,
    message_text,
    read_captured_topic,
    read_topic_stream,
)

__all__ = [
    "TOPIC_SCHEMA",
    "archive_edits",
    "distinct_messages",
    "kafka_read_options",
    "message_text",
    "read_captured_topic",
    "read_edit_archive",
    "read_topic_stream",
]
