"""Tick-level feature engineering for the ML detectors.

All features are derived from the statistics of the window centred on the tick. Batch and streaming
jobs compute these identically, which avoids training-serving skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.scoring import Span, window_z_score, with_windows
from tickwarden.operators.ticks import filter_priced_ticks
from tickwarden.settings import DetectorSettings

FEATURES = ("log_distance", "log_spread", "log_count", "abs_z_score")
FEATURE_WINDOWS = DetectorSettings(window_seconds=300, slide_seconds=60)
CENTRED_WINDOW_INDEX = FEATURE_WINDOWS.windows_per_tick // 2

# Relative differences are measured in basis points after being capped at the ceiling.
_RESOLUTION, _CEILING = 1e-4, 100.0


def extract_archive_features(
    archive: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Add ``FEATURES`` to the priced ticks in ``archive``, or only to ``subset`` if given."""
    ticks = filter_priced_ticks(archive)
    targets = ticks if subset is None else subset
    spans = {"window": Span.of(FEATURE_WINDOWS, CENTRED_WINDOW_INDEX)}
    windowed = with_windows(
        targets, "quote_time", FEATURE_WINDOWS.slide_seconds, spans, ticks
    )
    return with_features(windowed)


def with_features(ticks: DataFrame) -> DataFrame:
    """Add finite ``FEATURES`` to ticks that have ``window`` statistics over positive prices.

    The mean and standard deviation are trimmed by excluding the window's min and max price, so a
    spike neither masks itself nor makes neighbouring ticks look anomalous.
    """
    price = F.col("price")
    centre = F.col("centre")
    window = F.col("window")
    count = window["prices"]
    mean = window["avg_price"]
    stddev = window["stddev_price"]
    low = window["low_price"]
    high = window["high_price"]
    trimmed_mean = F.when(
        count > 2, (count * mean - low - high) / (count - 2)
    ).otherwise(mean)
    trimmed_ss = (
        (count - 1) * stddev**2
        + count * (mean - centre) ** 2
        - (low - centre) ** 2
        - (high - centre) ** 2
    )
    trimmed_stddev = F.sqrt(
        F.greatest(F.when(count > 3, trimmed_ss / (count - 3)), F.lit(0.0))
    )
    abs_z_score = F.coalesce(F.abs(window_z_score("window")), F.lit(0.0))
    return ticks.withColumn(
        "centre", F.least(F.greatest(trimmed_mean, low), high)
    ).withColumns(
        {
            "log_distance": _to_log_scale(F.abs(F.log(price) - F.log(centre))),
            "log_spread": _to_log_scale(trimmed_stddev / centre),
            "log_count": F.log(count),
            "abs_z_score": F.least(abs_z_score, F.lit(_CEILING)),
        }
    )


def _to_log_scale(relative_diff: Column) -> Column:
    return F.log1p(F.least(relative_diff, F.lit(_CEILING)) / _RESOLUTION)
