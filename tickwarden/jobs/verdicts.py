"""Batch jobs that backfill, query and rescore stored anomaly verdicts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import epoch_day_range
from tickwarden.operators.alerts import build_alerts
from tickwarden.operators.markets import join_markets_or_unlisted
from tickwarden.operators.scoring import (
    SLIDE_KEY,
    score_keys,
    score_slides,
    score_ticks,
    score_ticks_in_slides,
    slide_summaries,
    with_slide,
)
from tickwarden.operators.sizing import join_stored
from tickwarden.operators.tick_health import delay_seconds
from tickwarden.operators.ticks import as_quote_ticks, clean_ticks
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings
from tickwarden.sinks.layouts import AppendTable, KeyedTable
from tickwarden.storage import materialize


def backfill(
    archive: DataFrame, table: KeyedTable, settings: DetectorSettings = DEFAULT_DETECTOR
) -> None:
    """Score archived ticks as the stream would and upsert them into a ``TICK_SCORES`` table."""
    table.upsert_unique(score_keys(as_quote_ticks(archive), settings))


def scan_verdicts(
    table: KeyedTable,
    between: tuple[datetime, datetime] | None = None,
    flagged_only: bool = False,
) -> DataFrame:
    """Read a ``TICK_SCORES`` table over an inclusive time range, pruning other day partitions."""
    if between is None:
        df = table.read()
    else:
        days = epoch_day_range(*(bound.timestamp() for bound in between))
        df = table.read(days).where(F.col("timestamp").between(*between))
    return df.where("is_anomaly") if flagged_only else df


def read_verdicts(
    table: KeyedTable,
    markets: DataFrame,
    market_names: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    between: tuple[datetime, datetime] | None = None,
    flagged_only: bool = False,
) -> DataFrame:
    """Return stored ticks and their flags, with one row per market that lists the symbol.

    Ticks are not rescored. An omitted filter matches all rows, including unlisted symbols.
    """
    df = join_markets_or_unlisted(scan_verdicts(table, between, flagged_only), markets)
    for column, allowed_values in (("market", market_names), ("symbol", symbols)):
        if allowed_values is not None:
            df = df.where(F.col(column).isin(list(allowed_values)))
    return df.select(
        "market",
        "symbol",
        "timestamp",
        "timestamp_utc",
        "price",
        "percent_change",
        "is_anomaly",
    )


def store_alerts(verdicts: DataFrame, table: AppendTable) -> None:
    """Append an alert to ``table`` for each flagged row of ``verdicts``."""
    table.append(build_alerts(verdicts))


def import_unscored(ticks: DataFrame, table: KeyedTable) -> None:
    """Upsert stored ticks into a ``TICK_SCORES`` table without scoring them."""
    null_cols = {"timestamp_utc": F.lit(None), "is_anomaly": F.lit(None)}
    table.upsert_unique(
        ticks.withColumnRenamed("quote_time", "timestamp").withColumns(null_cols)
    )


def flag_on_time_ticks(
    archive: DataFrame, table: KeyedTable, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Score on-time ticks, ignoring late data, and upsert them into a ``TICK_FLAGS`` table.

    Returns:
        The materialized ``slide_summaries`` of the on-time prices. ``row_count`` includes all
        ticks, and ``late_count`` is the number of late ones.
    """
    ticks = clean_ticks(archive)
    is_late = _is_late(settings)
    masked_ticks = ticks.withColumn("price", F.when(~is_late, F.col("price")))
    late_count = F.count_if(is_late).alias("late_count")
    summaries = slide_summaries(
        masked_ticks, "quote_time", settings.slide_seconds, late_count
    )
    summaries = materialize(summaries, "slide-summaries")

    on_time_summaries = summaries.where("row_count > late_count")
    scored = score_ticks(
        ticks.where(~is_late), "quote_time", settings, summaries=on_time_summaries
    )
    flags = {
        "is_late": F.lit(False),
        "was_flagged": F.col("is_anomaly"),
        "is_flagged": F.col("is_anomaly"),
        "rescored": F.lit(False),
    }
    table.upsert_unique(scored.withColumns(flags))
    return summaries


def rescore_late_windows(
    archive: DataFrame,
    table: KeyedTable,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    summaries: DataFrame | None = None,
) -> None:
    """Incrementally update a ``TICK_FLAGS`` table with the late ticks in ``archive``.

    Only ticks whose last window contains a late tick are rescored and upserted, and only those
    windows are computed. The on-time verdict is preserved in ``was_flagged``. Other rows are
    unchanged, and other day partitions are not read.

    If given, ``summaries`` must be the result of ``flag_on_time_ticks`` for the same archive. It is
    used to identify late and skewed slides, so the archive is scanned only once.
    """
    window_ticks = materialize(
        find_ticks_in_late_windows(archive, settings, summaries), "ticks-near-late-ones"
    )
    slides = score_slides(window_ticks, "quote_time", settings)
    scored = score_ticks_in_slides(
        window_ticks.where("is_affected"), slides, "quote_time", settings
    )

    existing = table.read(table.layout.days_of(window_ticks))
    previously_flagged = existing.where("was_flagged").select("tick_id", "was_flagged")
    flags = {
        "was_flagged": F.when(~F.col("is_late"), F.col("was_flagged").isNotNull()),
        "is_flagged": F.col("is_anomaly"),
        "rescored": F.lit(True),
    }
    table.upsert_unique(
        scored.join(previously_flagged, "tick_id", "left").withColumns(flags)
    )


def find_ticks_in_late_windows(
    archive: DataFrame, settings: DetectorSettings, summaries: DataFrame | None = None
) -> DataFrame:
    """Return the ticks that share a window with a late tick.

    ``is_affected`` marks ticks whose last window contains a late tick.
    """
    ticks = clean_ticks(archive).withColumn("is_late", _is_late(settings))
    ticks = with_slide(ticks, "quote_time", settings.slide_seconds)
    late_slide = F.col("slide")
    radius = settings.windows_per_tick - 1
    late_df = (
        ticks.where("is_late")
        if summaries is None
        else summaries.where("late_count > 0")
    )
    nearby_slides = (
        late_df.select(
            *SLIDE_KEY,
            F.explode(F.sequence(late_slide - radius, late_slide + radius)).alias(
                "near"
            )
        )
        .groupBy("near", "symbol")
        .agg(F.bool_or(F.col("near") <= late_slide).alias("is_affected"))
        .withColumnRenamed("near", "slide")
    )
    nearby_slides = materialize(nearby_slides, "slides-near-late-ticks")
    window_ticks = join_stored(ticks, nearby_slides, SLIDE_KEY, sizes=summaries)
    return window_ticks.select(
        "tick_id", "symbol", "quote_time", "price", "is_late", "is_affected"
    )


def _is_late(settings: DetectorSettings) -> Column:
    return delay_seconds() > settings.lateness_seconds
