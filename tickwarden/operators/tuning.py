"""Z-score detector tuning: parameter sweeps, verdict stability and evaluation on manual labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import SECONDS_PER_MINUTE, utc_date
from tickwarden.functions.numbers import meets_abs_threshold, z_score
from tickwarden.operators.scoring import (
    Span,
    window_z_score,
    score_ticks,
    with_all_windows,
    with_windows,
)
from tickwarden.operators.ticks import clean_ticks, filter_finite_ticks
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings


def threshold_sweep(
    archive: DataFrame,
    window_minutes: Sequence[int] = (5, 15, 60),
    thresholds: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count ticks that are flagged, and that could be, per symbol, window length and threshold.

    A tick is part of its own sample of n prices, so its z-score is at most ``(n - 1) / sqrt(n)``.
    All parameter combinations share the same per-minute summaries and a single join to the ticks.
    """
    spans = {f"over_{length}": Span(0, length - 1) for length in window_minutes}

    def aggregate_counts(length: int, threshold: int) -> Column:
        window = f"over_{length}"
        sample_size = F.col(window)["prices"]
        return F.struct(
            F.lit(length).alias("window_minutes"),
            F.lit(threshold).alias("threshold"),
            F.count("*").alias("ticks"),
            F.count_if((sample_size - 1) / F.sqrt(sample_size) >= threshold).alias(
                "reachable"
            ),
            F.count_if(meets_abs_threshold(window_z_score(window), threshold)).alias(
                "flagged"
            ),
        )

    count_structs = [
        aggregate_counts(length, threshold)
        for length in window_minutes
        for threshold in thresholds
    ]
    return (
        with_windows(
            filter_finite_ticks(archive, "price"),
            "quote_time",
            SECONDS_PER_MINUTE,
            spans,
        )
        .groupBy("symbol")
        .agg(F.array(*count_structs).alias("tallies"))
        .select("symbol", F.inline("tallies"))
    )


def verdict_stability(
    archive: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Count ticks flagged by any, by all and by the last of their windows, per symbol and day."""

    def is_flagged_by(window: Column) -> Column:
        score = z_score(F.col("price"), window["avg_price"], window["stddev_price"])
        return meets_abs_threshold(score, settings.threshold)

    flags = [
        is_flagged_by(F.col("windows")[n]) for n in range(settings.windows_per_tick)
    ]
    return (
        with_all_windows(clean_ticks(archive), "quote_time", settings)
        .withColumn("votes", sum(flag.cast("int") for flag in flags))
        .groupBy("symbol", utc_date("quote_time").alias("day"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(F.col("votes") > 0).alias("flagged_any"),
            F.count_if(F.col("votes") == len(flags)).alias("flagged_all"),
            F.count_if(flags[0]).alias("flagged_last"),
        )
        .withColumn("withdrawn", F.col("flagged_any") - F.col("flagged_last"))
    )


def evaluate_detector(
    archive: DataFrame, labels: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per symbol, ignoring null labels."""
    ticks = clean_ticks(archive)
    flagged = F.col("is_anomaly")
    confirmed = F.col("confirmed")
    labeled_ticks = ticks.join(labels.where(confirmed.isNotNull()), "tick_id")
    true_positives = F.count_if(flagged & confirmed)
    return (
        score_ticks(labeled_ticks, "quote_time", settings, sample=ticks)
        .groupBy("symbol")
        .agg(
            true_positives.alias("true_positives"),
            F.count_if(flagged & ~confirmed).alias("false_positives"),
            F.count_if(~flagged & confirmed).alias("false_negatives"),
            F.count_if(~flagged & ~confirmed).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(flagged)).alias("precision"),
            F.try_divide(true_positives, F.count_if(confirmed)).alias("recall"),
        )
    )
