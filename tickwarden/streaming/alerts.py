"""Streaming jobs that produce alerts, notifications and an audit log from the detector's scores."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.clock import SECONDS_PER_DAY
from tickwarden.functions.text import format_audit_prefix, format_audit_line
from tickwarden.operators.alerts import compute_alert_changes, with_cooldown
from tickwarden.operators.scoring import VERDICT_ORDER
from tickwarden.operators.ticks import as_quote_ticks, clean_ticks
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings
from tickwarden.sinks.folders import BatchLog
from tickwarden.sinks.layouts import TICK_SCORES, KeyedTable
from tickwarden.sources.streams import StreamSource
from tickwarden.storage import cached
from tickwarden.streaming.detector import archive_stream, parsed_once, tick_stream
from tickwarden.streaming.runtime import StreamRun
from tickwarden.streaming.windows import Closing, deliver_closings

COOLDOWN_SECONDS = 300


def get_audit_log(spark: SparkSession, log_dir: str) -> BatchLog:
    """Return the audit log table that ``start_audit`` writes to."""
    return BatchLog(spark, log_dir, "batch_rows bigint, line string")


def start_alerts(
    run: StreamRun,
    messages: StreamSource,
    table: KeyedTable,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> StreamingQuery:
    """Maintain an ``ALERTS`` table of the keys currently scored as anomalous.

    Provisional scores do not raise alerts. With zone-shifted event time, a key also quoted in a
    time zone further west is rescored hours later, and its alert is then replaced or retracted.
    """

    def upsert_alerts(batch: Closing) -> None:
        scores = TICK_SCORES.one_row_per_key(batch.final_verdicts(), VERDICT_ORDER)
        table.upsert_unique(
            compute_alert_changes(
                scores, table.read(batch.days(margin_seconds=SECONDS_PER_DAY))
            )
        )

    ticks = parsed_once(tick_stream(run, messages, settings))
    return deliver_closings(run, ticks, settings.clock, settings, upsert_alerts)


def start_audit(
    run: StreamRun,
    archive: StreamSource,
    audit_log: BatchLog,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> StreamingQuery:
    """Log every score for a stream of flattened ticks as a text line, with its batch's row count.

    Provisional scores and duplicate keys are included, so any stored row can be traced in the log.
    """

    def append_audit_lines(batch: Closing) -> None:
        prefixed_batch = replace(
            batch, ticks=batch.ticks.withColumn("opening", format_audit_prefix())
        )
        lines = prefixed_batch.all_verdicts().select(
            F.lit(batch.quotes).cast("long").alias("batch_rows"),
            format_audit_line(F.col("opening"), F.col("is_anomaly")).alias("line"),
        )
        audit_log.append(lines, batch.batch_id)

    ticks = as_quote_ticks(archive_stream(run, archive, settings))
    return deliver_closings(run, ticks, settings.clock, settings, append_audit_lines)


def start_notifications(
    run: StreamRun,
    archive: StreamSource,
    table: KeyedTable,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> StreamingQuery:
    """Maintain a ``NOTIFICATIONS`` table with at most one anomaly per symbol per cooldown period.

    Active cooldowns are read from the table itself, so they persist across batches and restarts.
    """
    cleaned_ticks = clean_ticks(archive_stream(run, archive, settings))
    ticks = cleaned_ticks.select("tick_id", "symbol", "quote_time", "price")

    def upsert_notifications(batch: Closing) -> None:
        with cached(
            batch.final_verdicts().where("is_anomaly").select(*ticks.columns)
        ) as anomalies:
            if anomalies.count():
                cutoff_seconds = (
                    batch.oldest * settings.slide_seconds - cooldown_seconds
                )
                in_cooldown = F.col("quote_time") > F.timestamp_seconds(
                    F.lit(cutoff_seconds)
                )
                recent_notifications = table.read(batch.days(cooldown_seconds)).where(
                    in_cooldown
                )
                table.upsert_unique(
                    with_cooldown(anomalies, recent_notifications, cooldown_seconds)
                )

    return deliver_closings(run, ticks, "quote_time", settings, upsert_notifications)
