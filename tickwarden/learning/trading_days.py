"""Daily models: next-day volatility forecasting and regime clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.learning.linear import as_vector, fit_ridge_with_prior
from tickwarden.operators.risk import daily_returns
from tickwarden.storage import materialize

_MIN_RETURNS = 3
_HORIZONS = {"short_gap": 3, "medium_gap": 10, "long_gap": 60}
# The prior assumes volatility reverts 60% of the way to the symbol's moving averages in one day.
_PRIOR_WEIGHTS = dict.fromkeys(_HORIZONS, 0.2)
_PRIOR_STRENGTH = 10.0
_PROFILE_FEATURES = ("log_volatility", "drift")


def compute_day_profiles(archive: DataFrame) -> DataFrame:
    """Compute the log RMS and drift of returns for each symbol and day with price movement."""
    root_mean_square = F.sqrt(F.col("square_sum") / F.col("returns"))
    return (
        daily_returns(archive)
        .where((F.col("returns") >= _MIN_RETURNS) & (F.col("square_sum") > 0))
        .select(
            "symbol",
            "day",
            F.log(root_mean_square).alias("log_volatility"),
            (F.col("return_sum") / F.col("returns") / root_mean_square).alias("drift"),
        )
    )


def forecast_volatility(profiles: DataFrame) -> DataFrame:
    """Forecast each symbol's log volatility one day ahead for the latest third of all dates.

    Volatility is persistent but mean-reverting. As in Corsi's heterogeneous autoregression (2009),
    the daily change is regressed on the gaps between the previous day's value and the symbol's
    moving averages over several horizons. A single model for all symbols is trained on the earlier
    dates only. A ridge penalty shrinks it toward a mean-reversion prior, whose influence decreases
    as the training set grows.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    actual = F.col("actual")
    previous = F.col("previous")
    gaps = {
        name: F.avg(actual).over(symbol_window.rowsBetween(-days, -1)) - previous
        for name, days in _HORIZONS.items()
    }
    history = profiles.select("symbol", "day", F.col("log_volatility").alias("actual"))
    history = history.withColumn(
        "previous", F.lag(actual).over(symbol_window)
    ).withColumns(gaps)
    history = materialize(history, "volatility-history")

    dates = F.sort_array(F.collect_set("day"))
    first_test_day = history.agg(
        F.get(dates, (F.size(dates) * 2 / 3).cast("int"))
    ).first()[0]
    is_test = F.col("day") >= F.lit(first_test_day).cast("date")
    examples = history.where(previous.isNotNull())
    change = fit_ridge_with_prior(
        examples.where(~is_test), actual - previous, _PRIOR_WEIGHTS, _PRIOR_STRENGTH
    )
    forecast = (previous + change).alias("forecast")
    return examples.where(is_test).select("symbol", "day", actual, previous, forecast)


def cluster_days(profiles: DataFrame, num_regimes: int = 4, seed: int = 1) -> DataFrame:
    """Assign each day a ``regime`` using k-means on standardised volatility and drift.

    Regimes are numbered in ascending order of mean log volatility.
    """
    profiles = materialize(profiles, "day-profiles")
    row_count, *stddevs = profiles.agg(
        F.count("*"), *map(F.stddev_pop, _PROFILE_FEATURES)
    ).first()
    if not row_count:
        return profiles.withColumn("regime", F.lit(0))
    scaled = {
        f"scaled_{name}": F.col(name) / (stddev or 1.0)
        for name, stddev in zip(_PROFILE_FEATURES, stddevs, strict=True)
    }
    features = profiles.withColumns(scaled).select(
        *profiles.columns, as_vector(tuple(scaled))
    )
    clustered = (
        KMeans(k=num_regimes, seed=seed, maxIter=100, tol=5e-3)
        .fit(features)
        .transform(features)
    )

    # Order by actual cluster means: up and down days are too close in volatility to rely on the
    # model's centroids.
    means = clustered.groupBy("prediction").agg(F.avg("log_volatility").alias("mean"))
    sorted_clusters = F.sort_array(F.collect_list(F.struct("mean", "prediction")))
    ids_by_volatility = means.agg(sorted_clusters["prediction"]).first()[0]
    regime = (F.array_position(F.lit(ids_by_volatility), F.col("prediction")) - 1).cast(
        "int"
    )
    return clustered.select(*profiles.columns, regime.alias("regime"))
