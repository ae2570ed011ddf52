"""Quote feed that publishes raw poll responses to the quote topic for the detector to consume."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwarden.operators.markets import filter_market_hours_polls, build_poll_messages
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings
from tickwarden.sinks.folders import KeyedFolderTable
from tickwarden.sinks.layouts import PROCESSED_POLLS, KeyedTable
from tickwarden.sources.streams import StreamSource, Topic
from tickwarden.storage import SharedPath
from tickwarden.streaming.detector import start_detector
from tickwarden.streaming.runtime import StreamRun


def start_feed(
    run: StreamRun, polls: StreamSource, markets: DataFrame, topic: Topic
) -> StreamingQuery:
    """Publish the response of each poll made during market hours.

    Polls outside market hours are dropped before any shuffle or parsing. The rest are tracked in a
    state table in the checkpoint directory, so duplicates are skipped however late they arrive.
    After a failure, delivery is exactly-once for a file-backed topic and at-least-once for Kafka.
    """
    processed_polls = KeyedFolderTable(
        run.spark, f"{run.checkpoint}/handled_polls", PROCESSED_POLLS
    )
    publisher_name = _get_publisher_name(run)

    def publish_new_polls(batch_df: DataFrame, batch_id: int) -> None:
        messages = build_poll_messages(processed_polls.unknown(batch_df), markets)
        topic.publish_batch(messages, f"{publisher_name}/{batch_id}")
        processed_polls.upsert(batch_df)

    raw_polls = run.read(polls).select("poll_id", "symbol", "polled_at", "body")
    return run.start(
        filter_market_hours_polls(raw_polls, markets).writeStream.foreachBatch(
            publish_new_polls
        )
    )


def start_feed_and_detector(
    run: StreamRun,
    polls: StreamSource,
    markets: DataFrame,
    topic: Topic,
    table: KeyedTable,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the feed and detector queries, which share only ``topic``.

    In live mode they run concurrently. In bounded modes the detector starts after the feed ends.
    """
    feed_query = start_feed(run.stage("feed"), polls, markets, topic)
    try:
        return feed_query, start_detector(run.stage("detector"), topic, table, settings)
    except Exception:
        feed_query.stop()
        raise


def _get_publisher_name(run: StreamRun) -> str:
    """Get or create a name unique to this checkpoint, since batch IDs restart in each new one."""
    name_file = SharedPath(run.spark, run.checkpoint) / "publisher"
    if not name_file.exists():
        name_file.write_text(uuid.uuid4().hex)
    return name_file.read_text()
