"""Plans that run additional statistical detectors and ML models on the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.learning.classifier import ModelStore, train_and_score_latest_days
from tickwarden.learning.outliers import outlier_scores
from tickwarden.learning.trading_days import (
    cluster_days,
    compute_day_profiles,
    forecast_volatility,
)
from tickwarden.operators import detectors
from tickwarden.operators.change_points import segment_price_levels
from tickwarden.operators.clipping import clipped_baselines
from tickwarden.sources.tables import read_table
from tickwarden.storage import new_scratch_path


def trailing_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against only the preceding five minutes."""
    return detectors.trailing_scores(read_table(spark, data_dir, "tick_archive"))


def median_deviation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick by its deviation from the median, which is robust to a single outlier."""
    return detectors.median_deviation_scores(
        read_table(spark, data_dir, "tick_archive")
    )


def ewma_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean and deviation of minute closes and flag breakouts."""
    return detectors.ewma_chart(read_table(spark, data_dir, "tick_archive"))


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means and standard deviations after three-sigma clipping to convergence."""
    return clipped_baselines(read_table(spark, data_dir, "tick_archive"))


def price_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's days at change points into segments with a stable price level."""
    return segment_price_levels(read_table(spark, data_dir, "tick_archive"))


def learned_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last two days of ticks with a classifier trained on labels from earlier days."""
    return train_and_score_latest_days(
        read_table(spark, data_dir, "tick_archive"),
        read_table(spark, data_dir, "tick_labels"),
        ModelStore(spark, new_scratch_path(spark, "models")),
    )


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every tick with an unsupervised outlier model and flag the most anomalous 1%."""
    return outlier_scores(read_table(spark, data_dir, "tick_archive"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual next-day volatility for the most recent third of the days."""
    return forecast_volatility(
        compute_day_profiles(read_table(spark, data_dir, "tick_archive"))
    )


def trading_day_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each symbol's trading days into four regimes by volatility and drift."""
    return cluster_days(
        compute_day_profiles(read_table(spark, data_dir, "tick_archive"))
    )
