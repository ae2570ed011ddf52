"""Batch plans for the z-score detector: scoring, reporting and tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.jobs import verdicts as jobs
from tickwarden.operators import anomalies, tuning
from tickwarden.operators.quotes import TICK_COLUMNS, parse_ticks
from tickwarden.operators.scoring import score_in_every_window, score_keys
from tickwarden.operators.ticks import as_quote_ticks, clean_ticks
from tickwarden.plans.scratch import new_append_table, new_keyed_table
from tickwarden.sinks.layouts import TICK_FLAGS, TICK_SCORES
from tickwarden.sources.tables import read_documents, read_table, read_tables
from tickwarden.storage import materialize


def tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per key in the quote messages, matching the final streaming output."""
    parsed_ticks = parse_ticks(
        read_documents(spark, data_dir, "quote_messages")
    ).select(*TICK_COLUMNS)
    return score_keys(materialize(parsed_ticks, "ticks"))


def anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the verdict table from the full archive using the streaming detector's rules."""
    table = new_keyed_table(spark, TICK_SCORES)
    jobs.backfill(read_table(spark, data_dir, "tick_archive"), table)
    return table.read()


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts the streaming detector would have written for the archive."""
    verdicts = score_keys(as_quote_ticks(read_table(spark, data_dir, "tick_archive")))
    table = new_append_table(spark)
    jobs.store_alerts(verdicts, table)
    return table.read()


def anomaly_late_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore windows affected by late ticks and return the previous and updated flags."""
    archive = read_table(spark, data_dir, "tick_archive")
    table = new_keyed_table(spark, TICK_FLAGS)
    summaries = jobs.flag_on_time_ticks(archive, table)
    jobs.rescore_late_windows(archive, table, summaries=summaries)
    rescored = table.read(where=F.col("rescored"))
    return rescored.select("tick_id", "symbol", "is_late", "was_flagged", "is_flagged")


def tick_window_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics, z-score and verdict for each of a tick's five windows."""
    ticks = clean_ticks(read_table(spark, data_dir, "tick_archive"))
    return score_in_every_window(ticks, "quote_time").select(
        "tick_id",
        "window_start",
        "window_end",
        "symbol",
        "window.avg_price",
        "window.stddev_price",
        "z_score",
        "is_anomaly",
    )


def dashboard_anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's flagged ticks, ranked newest first."""
    archive, markets = read_tables(spark, data_dir, "tick_archive", "markets")
    return anomalies.build_anomaly_feed(anomalies.find_anomalies(archive), markets)


def anomaly_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks and anomalies by market, local date and symbol, with subtotals."""
    archive, markets = read_tables(spark, data_dir, "tick_archive", "markets")
    return anomalies.market_rollup(archive, anomalies.find_anomalies(archive), markets)


def market_wide_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which at least 25% of a market's quoted symbols are flagged together."""
    return anomalies.detect_market_shocks(
        *read_tables(spark, data_dir, "tick_archive", "markets")
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's anomalies into episodes using a five-minute gap."""
    return anomalies.sessionize_anomalies(
        anomalies.find_anomalies(read_table(spark, data_dir, "tick_archive"))
    )


def anomaly_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices before and after each anomaly to distinguish spikes from level shifts."""
    archive = read_table(spark, data_dir, "tick_archive")
    return anomalies.check_price_reversion(archive, anomalies.find_anomalies(archive))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged ticks per symbol for several window lengths and thresholds."""
    return tuning.threshold_sweep(read_table(spark, data_dir, "tick_archive"))


def anomaly_verdict_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a tick's overlapping windows disagree, per symbol and day."""
    return tuning.verdict_stability(read_table(spark, data_dir, "tick_archive"))


def detector_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's precision and recall on labeled ticks, per symbol."""
    return tuning.evaluate_detector(
        *read_tables(spark, data_dir, "tick_archive", "tick_labels")
    )
