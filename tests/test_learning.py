"""Tests for the ML models, covering holdout accuracy and data leakage."""

import math
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_arrow_table, assert_same_rows, select
from tests.rows import (
    make_archive_df,
    make_constant_price_ticks,
    make_df,
    make_tick,
    values,
)
from tickwarden.learning.classifier import (
    ModelStore,
    train_and_score_latest_days,
    train,
)
from tickwarden.learning.outliers import outlier_scores
from tickwarden.learning.trading_days import (
    cluster_days,
    compute_day_profiles,
    forecast_volatility,
)
from tickwarden.plans import detectors as plans
from tickwarden.sources import schemas
from tickwarden.sources.tables import read_table, read_tables

DAY_PROFILES_SQL = """
    SELECT symbol, minute_start::DATE AS day, ln(sqrt(avg(log_return ** 2))) AS log_volatility,
           avg(log_return) / sqrt(avg(log_return ** 2)) AS drift
    FROM minute_returns GROUP BY ALL HAVING count(*) >= 3 AND bool_or(log_return <> 0)
"""
EXTREME_TICKS = [
    make_tick(0, 1e308),
    make_tick(1, 1e308),
    make_tick(2, 5e-324),
    make_tick(3, 1.0),
    make_tick(9000, 7.0),
]


def area_under_curve(
    scored: pd.DataFrame, data_dir: str, labels_table: str = "tick_labels"
) -> float:
    labeled = scored.merge(
        select(data_dir, f"FROM {labels_table} WHERE confirmed IS NOT NULL")
    )
    positives = labeled["confirmed"].sum()
    negatives = (~labeled["confirmed"]).sum()
    assert min(positives, negatives) >= 20
    mean_rank = labeled["score"].rank()[labeled["confirmed"]].mean()
    return (mean_rank - (positives + 1) / 2) / negatives


def test_classifier_meets_auc_threshold_on_holdout_days(spark, large_dir):
    scored = to_arrow_table(
        plans.learned_anomaly_classifier(spark, large_dir)
    ).to_pandas()
    holdout_ticks = select(
        large_dir,
        """SELECT tick_id FROM ticks WHERE price > 0
           QUALIFY dense_rank() OVER (ORDER BY quote_time::DATE DESC) <= 2""",
    )
    assert sorted(scored["tick_id"]) == sorted(holdout_ticks["tick_id"])
    assert scored["score"].between(0, 1).all()
    assert (scored["is_anomaly"] == (scored["score"] >= 0.5)).all()
    assert area_under_curve(scored, large_dir) >= 0.85


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    archive, labels = read_tables(spark, odd_dir, "tick_archive", "tick_labels")
    store = ModelStore(spark, str(tmp_path))
    scored = train_and_score_latest_days(archive, labels, store)
    training_labels = labels.join(scored, "tick_id", "left_anti")
    assert training_labels.count() < labels.count()
    assert_same_rows(
        train_and_score_latest_days(archive, training_labels, store), scored
    )


def test_classifier_detects_spike_without_labels(spark, tmp_path):
    spike = make_tick(3620, 120.0)
    archive = make_archive_df([*make_constant_price_ticks(3600), spike, *EXTREME_TICKS])
    store = ModelStore(spark, str(tmp_path))
    scored = train_and_score_latest_days(
        archive, make_df(schemas.TICK_LABELS, []), store
    )
    assert all(0 <= score <= 1 for score in values(scored, "score"))
    non_extreme_df = scored.where(F.col("tick_id") >= spike.tick_id)
    assert values(non_extreme_df.where("is_anomaly"), "tick_id") == [spike.tick_id]


def test_model_store_ignores_partially_saved_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    archive = make_archive_df(make_constant_price_ticks(0))
    with pytest.raises(FileNotFoundError):
        store.newest_version()
    model = train(archive, archive.withColumn("confirmed", F.lit(False)))
    assert store.save(model) == 1
    (tmp_path / "version=2").mkdir()
    assert store.newest_version() == 1
    assert store.load(1).model.coefficients == model.coefficients


def test_outlier_scores_detect_confirmed_anomalies_without_labels(spark, large_dir):
    scored = to_arrow_table(
        plans.unsupervised_anomaly_scores(spark, large_dir)
    ).to_pandas()
    assert len(scored) == len(
        select(large_dir, "SELECT tick_id FROM ticks WHERE price > 0")
    )
    assert area_under_curve(scored, large_dir) >= 0.85
    ranked = scored.sort_values(["score", "tick_id"], ascending=[False, True])
    assert np.flatnonzero(ranked["is_anomaly"]).tolist() == [
        *range(math.ceil(len(scored) / 100))
    ]


def test_outlier_score_ties_are_broken_by_lowest_tick_id(spark):
    ticks = make_constant_price_ticks(0, 25)
    scored = outlier_scores(make_archive_df(ticks), flagged_share=Fraction(1, 10))
    assert values(scored.where("is_anomaly"), "tick_id") == [
        tick.tick_id for tick in ticks[:3]
    ]


def test_outlier_scores_stay_finite_for_extreme_prices(spark):
    scores = values(outlier_scores(make_archive_df(EXTREME_TICKS)), "score")
    assert len(scores) == len(EXTREME_TICKS) and all(map(math.isfinite, scores))


def test_volatility_forecast_beats_previous_day_baseline(spark, large_dir):
    forecasts = to_arrow_table(plans.volatility_forecast(spark, large_dir))
    days = select(large_dir, DAY_PROFILES_SQL).sort_values(["symbol", "day"])
    days["previous"] = days.groupby("symbol")["log_volatility"].shift()
    dates = sorted(set(days["day"]))
    expected = days[days["day"].isin(dates[-math.ceil(len(dates) / 3) :])].dropna()

    result = forecasts.to_pandas().sort_values(["symbol", "day"])
    assert (
        result[["symbol", "day"]].values.tolist()
        == expected[["symbol", "day"]].values.tolist()
    )
    assert np.allclose(
        result[["actual", "previous"]], expected[["log_volatility", "previous"]]
    )
    mse = result[["forecast", "previous"]].sub(result["actual"], axis=0).pow(2).mean()
    assert mse["forecast"] < mse["previous"]


def test_volatility_forecast_beats_baseline_with_fifteen_training_rows(spark):
    rng = np.random.default_rng(0)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(24)]
    rows = [("^OLD", day, rng.normal(-7, 0.4)) for day in days]
    for i, level in enumerate(rng.normal(-7, 1, 60)):
        rows += [(f"^{i}", day, rng.normal(level, 0.4)) for day in days[16:]]
    profiles = make_df("symbol string, day date, log_volatility double", rows)
    result = forecast_volatility(profiles).toPandas()
    mse = result[["forecast", "previous"]].sub(result["actual"], axis=0).pow(2).mean()
    assert len(result) >= 400 and mse["forecast"] < 0.9 * mse["previous"]


def test_target_day_does_not_leak_into_forecast(spark, sample_dir):
    profiles = compute_day_profiles(read_table(spark, sample_dir, "tick_archive"))
    is_last_day = (F.col("day") == max(values(profiles, "day"))).cast("int")
    perturbed = profiles.withColumn(
        "log_volatility", F.col("log_volatility") + 5 * is_last_day
    )
    assert_same_rows(
        *(forecast_volatility(df).drop("actual") for df in (perturbed, profiles))
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_regimes_are_compact_clusters_ordered_by_volatility(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    feature_cols = ["log_volatility", "drift"]
    days = to_arrow_table(plans.trading_day_regimes(spark, data_dir)).to_pandas()
    days = days.sort_values(["symbol", "day"])
    expected = select(data_dir, DAY_PROFILES_SQL).sort_values(["symbol", "day"])
    assert np.allclose(days[feature_cols], expected[feature_cols], rtol=1e-9, atol=1e-9)

    points = (days[feature_cols] - days[feature_cols].mean()) / days[feature_cols].std()
    centroids = points.groupby(days["regime"]).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids["log_volatility"].is_monotonic_increasing
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == days["regime"]).mean() >= 0.95
    assert (
        distances[range(len(days)), days["regime"]].sum()
        <= 0.6 * (points.values**2).sum()
    )


def test_clustering_handles_fewer_days_than_regimes(spark):
    days = make_df(
        "log_volatility double, drift double", [(-5.0, 0.0), (-9.0, 0.0), (-9.0, 0.0)]
    )
    assert values(cluster_days(days), "log_volatility", "regime") == [
        (-9, 0),
        (-9, 0),
        (-5, 1),
    ]
