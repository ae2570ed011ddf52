"""Batch implementation of the z-score anomaly detector.

Input ticks have a ``tick_id``, a ``symbol``, a finite or null ``price`` and a time column. Time is
bucketed into numbered slide intervals (slides), and a sliding window covers a range of slides. A
tick belongs to several windows, contributes to the statistics of each, and is scored against each.
Its final verdict comes from its last window, which starts at the tick's own slide.

Window statistics are merged from partial aggregates per symbol and slide, then joined to the ticks
in a single equi-join on those two keys, so a high-volume symbol is spread over as many tasks as it
has slides. Hot slides are detected from their summaries and salted. The ticks are scanned twice.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import period_number, period_start
from tickwarden.functions.moments import (
    merge_moments,
    aggregate_moments,
    sample_statistics,
)
from tickwarden.functions.numbers import meets_abs_threshold, z_score
from tickwarden.operators.ordered import greatest_per_key, assign_overlapping_blocks
from tickwarden.operators.sizing import salted_join
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings
from tickwarden.storage import materialize

# Deduplication order: the greatest tick per key is stored. Windows close in order, so the streaming
# job converges on the same tick.
VERDICT_ORDER = ("timestamp_utc", "price", "percent_change")

SLIDE_KEY = ["slide", "symbol"]

_SLIDES_PER_BLOCK = 4096


class Span(NamedTuple):
    """Inclusive window bounds, as slide offsets relative to a tick's own slide."""

    first: int
    last: int

    @classmethod
    def of(cls, settings: DetectorSettings, slides_back: int = 0) -> "Span":
        """Return the span of a tick's last window, shifted ``slides_back`` slides earlier."""
        return cls(-slides_back, settings.windows_per_tick - 1 - slides_back)


def with_slide(ticks: DataFrame, time: str, slide_seconds: int) -> DataFrame:
    """Add a ``slide`` column with the index of the slide interval containing ``time``."""
    return ticks.withColumn("slide", period_number(time, slide_seconds))


def slide_summaries(
    ticks: DataFrame, time: str, slide_seconds: int, *others: Column
) -> DataFrame:
    """Aggregate ``row_count`` and price moments per symbol and non-empty ``slide``.

    ``others`` are additional aggregate expressions to compute in the same pass.
    """
    grouped = with_slide(ticks, time, slide_seconds).groupBy(*SLIDE_KEY)
    return grouped.agg(
        F.count("*").alias("row_count"), *aggregate_moments(F.col("price")), *others
    )


def slide_windows(summaries: DataFrame, spans: Mapping[str, Span]) -> DataFrame:
    """Compute a ``sample_statistics`` struct per slide summary for each of the named ``spans``.

    The slide's own ``row_count``, ``low_price`` and ``high_price`` are preserved.
    """
    lookback = max(0, *(-span.first for span in spans.values()))
    lookahead = max(0, *(span.last for span in spans.values()))
    block_window = Window.partitionBy("symbol", "block").orderBy("slide")
    frames = {name: block_window.rangeBetween(*span) for name, span in spans.items()}
    merged_moments = {
        name: F.struct(*merge_moments(frame)) for name, frame in frames.items()
    }
    window_stats = [
        F.struct(*sample_statistics(F.col(name).getField)).alias(name) for name in spans
    ]
    return (
        assign_overlapping_blocks(
            summaries, "slide", _SLIDES_PER_BLOCK, lookback, lookahead
        )
        .withColumns(merged_moments)
        .where("in_own_block")
        .select(*SLIDE_KEY, "row_count", "low_price", "high_price", *window_stats)
    )


def with_windows(
    ticks: DataFrame,
    time: str,
    slide_seconds: int,
    spans: Mapping[str, Span],
    sample: DataFrame | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Add ``slide`` and a ``sample_statistics`` struct for each of the named ``spans``.

    To score a subset of ticks, pass the full dataset used for the statistics as ``sample``.
    If its ``slide_summaries`` are already materialized, pass those as ``summaries`` instead.
    """
    if summaries is None:
        summaries = slide_summaries(
            ticks if sample is None else sample, time, slide_seconds
        )
        summaries = materialize(summaries, "slide-summaries")
    window_stats = slide_windows(summaries, spans).select(*SLIDE_KEY, *spans)
    bucketed_ticks = with_slide(ticks, time, slide_seconds)
    return salted_join(bucketed_ticks, window_stats, SLIDE_KEY, "left", sizes=summaries)


def window_z_score(window: str, price: str = "price") -> Column:
    """Return the z-score of ``price`` using the statistics in the struct column ``window``."""
    return z_score(
        F.col(price), F.col(window)["avg_price"], F.col(window)["stddev_price"]
    )


def with_verdict(ticks_with_stats: DataFrame, threshold: float) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` to ticks that have a ``window`` statistics column."""
    scored = ticks_with_stats.withColumn("z_score", window_z_score("window"))
    return scored.withColumn(
        "is_anomaly", meets_abs_threshold(F.col("z_score"), threshold)
    )


def score_ticks(
    ticks: DataFrame,
    time: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    sample: DataFrame | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Score each tick against its last ``window`` to get its final verdict."""
    spans = {"window": Span.of(settings)}
    ticks_with_stats = with_windows(
        ticks, time, settings.slide_seconds, spans, sample, summaries
    )
    return with_verdict(ticks_with_stats, settings.threshold)


def score_keys(
    ticks: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Deduplicate quote ticks by symbol and ``timestamp``, and add the verdict for each key.

    All ticks contribute to the statistics, but at most one per symbol and second is joined.
    """
    deduplicated = greatest_per_key(ticks, ["timestamp", "symbol"], VERDICT_ORDER)
    window_stats = score_slides(ticks, settings.clock, settings)
    bucketed_ticks = with_slide(deduplicated, settings.clock, settings.slide_seconds)
    scored = with_verdict(
        bucketed_ticks.join(window_stats, SLIDE_KEY, "left"), settings.threshold
    )
    return scored.select(*ticks.columns, "is_anomaly")


def score_slides(
    ticks: DataFrame, time: str, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compute ``window``, ``flagged_up`` and ``flagged_down`` per symbol and non-empty slide.

    A slide contains an anomaly exactly when its min or max price is flagged, so no join is needed.
    """
    summaries = slide_summaries(ticks, time, settings.slide_seconds)
    flagged_up = window_z_score("window", "high_price") >= settings.threshold
    flagged_down = window_z_score("window", "low_price") <= -settings.threshold
    return slide_windows(summaries, {"window": Span.of(settings)}).withColumns(
        {
            "flagged_up": flagged_up.eqNullSafe(True),
            "flagged_down": flagged_down.eqNullSafe(True),
        }
    )


def score_ticks_in_slides(
    ticks: DataFrame,
    slides: DataFrame,
    time: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Like ``score_ticks``, but restricted to ``slides``, a subset of ``score_slides`` output."""
    bucketed_ticks = with_slide(ticks, time, settings.slide_seconds)
    slides = materialize(
        slides.select(*SLIDE_KEY, "row_count", "window"), "scored-slides"
    )
    ticks_with_stats = salted_join(
        bucketed_ticks, slides.drop("row_count"), SLIDE_KEY, sizes=slides
    )
    return with_verdict(ticks_with_stats, settings.threshold)


def flagged_ticks(
    ticks: DataFrame, time: str, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the anomalies ``score_ticks`` would flag, joining only the slides that contain one."""
    flagged_slides = score_slides(ticks, time, settings).where(
        F.col("flagged_up") | F.col("flagged_down")
    )
    return score_ticks_in_slides(ticks, flagged_slides, time, settings).where(
        "is_anomaly"
    )


def with_all_windows(
    ticks: DataFrame, time: str, settings: DetectorSettings
) -> DataFrame:
    """Add a ``windows`` array of statistics for every window containing the tick, latest first."""
    spans = {
        f"back_{n}": Span.of(settings, n) for n in range(settings.windows_per_tick)
    }
    ticks_with_stats = with_windows(ticks, time, settings.slide_seconds, spans)
    return ticks_with_stats.withColumn("windows", F.array(*spans)).drop(*spans)


def score_in_every_window(
    ticks: DataFrame, time: str, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Return one row per tick and containing ``window``, with that window's bounds and verdict."""
    exploded_windows = F.posexplode_outer("windows").alias("slides_back", "window")
    ticks_with_stats = with_all_windows(ticks, time, settings).select(
        *ticks.columns, "slide", exploded_windows
    )
    bounds = window_bounds(F.col("slide") - F.col("slides_back"), settings)
    return with_verdict(ticks_with_stats.select("*", *bounds), settings.threshold)


def window_bounds(first_slide: Column, settings: DetectorSettings) -> list[Column]:
    """Return ``window_start`` and ``window_end`` for the window starting at ``first_slide``."""
    next_slide = first_slide + settings.windows_per_tick
    return [
        period_start(first_slide, settings.slide_seconds).alias("window_start"),
        period_start(next_slide, settings.slide_seconds).alias("window_end"),
    ]
