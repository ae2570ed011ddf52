"""Detect gaps in each symbol's feed during market hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    period_number,
    add_seconds,
)
from tickwarden.operators.markets import with_market_time
from tickwarden.operators.ordered import SlicedOrder
from tickwarden.settings import DetectorSettings
from tickwarden.sinks.folders import KeyedFolderTable
from tickwarden.sinks.layouts import LAST_SEEN, KeyedTable
from tickwarden.sources.streams import StreamSource
from tickwarden.streaming.runtime import StreamRun

GAP_THRESHOLD_SECONDS = 180


def start_gap_monitor(
    run: StreamRun,
    archive: StreamSource,
    markets: DataFrame,
    gaps_table: KeyedTable,
    threshold_seconds: int = GAP_THRESHOLD_SECONDS,
    lateness_seconds: int = 60,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Maintain a ``FEED_GAPS`` table of symbols with no ticks for ``threshold_seconds``.

    Only the first and last arrival in each window (at most a minute) are kept, since a gap cannot
    fit between them. They are processed once the watermark closes the window. An alert is written
    when an arrival for any symbol passes its ``due_at``, and updated only once, with
    ``resumed_at``, when the affected symbol resumes. A state table in the checkpoint directory
    tracks each symbol's last arrival across batches.

    With ``wall_clock``, heartbeats advance the watermark even when the whole feed is idle. Use it
    only for jobs that keep up with live data, and do not change it between runs of a checkpoint.
    """
    state_dir = f"{run.checkpoint}/sightings"
    last_seen_table = KeyedFolderTable(
        run.spark, state_dir, LAST_SEEN, compact_every=16
    )
    window_seconds = min(SECONDS_PER_MINUTE, threshold_seconds)
    window_settings = DetectorSettings(
        window_seconds, window_seconds, lateness_seconds=lateness_seconds
    )
    arrivals = (
        run.read(archive)
        .where(F.col("symbol").isNotNull())
        .select("symbol", "received_at")
    )
    if wall_clock:
        arrivals = arrivals.unionByName(_create_heartbeat_stream(run))
    activity = (
        run.windowed(arrivals, "received_at", window_settings)
        .groupBy("symbol", "window")
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .drop("window")
    )

    def upsert_gaps(batch_df: DataFrame) -> None:
        state_df = last_seen_table.read().withColumn("first_seen", F.col("last_seen"))
        gaps = _find_session_gaps(state_df.unionByName(batch_df), threshold_seconds)
        was_overdue = (F.col("due_at") < _get_latest_arrival_time(state_df)).eqNullSafe(
            True
        )
        needs_upsert = F.isnotnull("resumed_at") | ~was_overdue
        overdue_gaps = gaps.where(
            (F.col("due_at") < _get_latest_arrival_time(batch_df)) & needs_upsert
        )
        # Write alerts before state, so a retry recomputes them if the job fails between the writes.
        gaps_table.upsert(
            with_market_time(overdue_gaps, markets, "due_at").where("is_open")
        )
        last_seen_table.upsert(batch_df, ["last_seen"])

    return run.deliver(activity, upsert_gaps)


def _get_latest_arrival_time(activity: DataFrame) -> Column:
    micros = activity.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _create_heartbeat_stream(run: StreamRun) -> DataFrame:
    """Emit one heartbeat per second, using a sentinel symbol that belongs to no market."""
    rate_stream = run.spark.readStream.format("rate").load()
    return rate_stream.select(
        F.lit("(clock)").alias("symbol"), F.col("timestamp").alias("received_at")
    )


def _find_session_gaps(activity: DataFrame, threshold_seconds: int) -> DataFrame:
    """Sessionize arrivals by symbol and return each session's end and the next session's start."""
    order = SlicedOrder(
        ["symbol"], ["first_seen"], period_number("first_seen", SECONDS_PER_DAY)
    )
    sessions = order.runs(
        activity,
        lambda lag: F.col("first_seen")
        <= add_seconds(lag("last_seen"), threshold_seconds),
        {"first_seen": F.min, "last_seen": F.max},
    )
    return sessions.select(
        "symbol",
        "last_seen",
        add_seconds("last_seen", threshold_seconds).alias("due_at"),
        F.col("followed_at").alias("resumed_at"),
    )
