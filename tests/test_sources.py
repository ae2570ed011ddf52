"""Tests for Kafka source configuration. No broker is needed; all addresses are placeholders."""

from tests.rows import NOON, make_df, values
from tickwarden.cli import build_parser, options
from tickwarden.sources import schemas
from tickwarden.sources.streams import FolderTopic, KafkaTopic, messages_from_kafka


def test_kafka_defaults_to_latest_offsets_and_tolerates_data_loss():
    assert KafkaTopic("broker:9092").subscription(throttled=True) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "stock_data",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_rate_limit_applies_only_when_throttled():
    topic = KafkaTopic("broker:9092", from_latest=False, max_offsets_per_batch=500)
    assert topic.subscription(throttled=True)["maxOffsetsPerTrigger"] == "500"
    assert "maxOffsetsPerTrigger" not in topic.subscription(throttled=False)


def test_kafka_records_map_to_quote_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    messages_df = messages_from_kafka(
        make_df(kafka_schema, [(None, b"{}", 3, 41, NOON)])
    )
    assert messages_df.dtypes == make_df(schemas.QUOTE_MESSAGES, []).dtypes
    assert values(messages_df) == [(3, 41, NOON, b"{}")]


def test_topic_uses_cli_rate_limits_and_env_connector_options(monkeypatch):
    def parse_topic(args: str):
        command_line = f"detect --table verdicts --checkpoint progress {args}"
        return options.topic(build_parser().parse_args(command_line.split()))

    monkeypatch.setenv(
        options.KAFKA_OPTIONS_ENV_VAR, '{"kafka.security.protocol": "SSL"}'
    )
    expected_folder_topic = FolderTopic("inbox", max_files_per_batch=3)
    assert parse_topic("--topic inbox --max-files-per-batch 3") == expected_folder_topic
    assert parse_topic(
        "--topic kafka://broker:9092 --max-offsets-per-batch 500"
    ) == KafkaTopic(
        "broker:9092",
        max_offsets_per_batch=500,
        options={"kafka.security.protocol": "SSL"},
    )
