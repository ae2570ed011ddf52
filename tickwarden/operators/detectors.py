"""Detectors for cases the sliding z-score misses: slow feeds, masked outliers and gradual drift."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    period_number,
    period_start,
)
from tickwarden.functions.moments import (
    MOMENT_COLUMNS,
    merge_moment_pair,
    merge_moments,
    aggregate_moments,
    sample_statistics,
)
from tickwarden.functions.numbers import meets_abs_threshold, sorted_median, z_score
from tickwarden.operators.medians import value_counts, weighted_medians
from tickwarden.operators.ordered import (
    propagate_block_states,
    assign_overlapping_blocks,
)
from tickwarden.operators.prices import minute_closes
from tickwarden.operators.scoring import with_verdict
from tickwarden.operators.sizing import (
    MAX_GROUP_ROWS,
    crowded_groups,
    salted_join,
    split_groups,
)
from tickwarden.operators.ticks import filter_finite_ticks
from tickwarden.storage import materialize

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745

_WINDOW_KEY = ["minute", "symbol"]


def trailing_scores(
    archive: DataFrame, baseline_seconds: int = 300, threshold: float = 3.0
) -> DataFrame:
    """Score each tick with a finite price against a trailing window of its symbol's prices.

    The window covers 1 to ``baseline_seconds`` seconds before the tick. Excluding the tick from its
    own baseline lets even infrequently polled symbols reach the threshold.
    """
    ticks = filter_finite_ticks(archive, "price").withColumn(
        "second", F.unix_seconds("quote_time")
    )
    window_stats = _trailing_windows(ticks, baseline_seconds)
    joined = salted_join(ticks, window_stats, ["second", "symbol"], "left")
    return with_verdict(joined, threshold).select(
        "tick_id",
        "symbol",
        F.col("window.prices").alias("baseline_ticks"),
        "z_score",
        "is_anomaly",
    )


def median_deviation_scores(
    archive: DataFrame,
    window_minutes: int = 5,
    threshold: float = 3.0,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute a robust z-score for each tick with a finite price.

    The score uses the median and MAD of the window that starts in the tick's minute.
    """
    ticks = filter_finite_ticks(archive, "price")
    ticks = ticks.withColumn("minute", period_number("quote_time", SECONDS_PER_MINUTE))
    window_starts = F.explode(
        F.sequence(F.col("minute") - (window_minutes - 1), F.col("minute"))
    )

    skewed_minutes = crowded_groups(ticks, _WINDOW_KEY, max_group_rows)
    if skewed_minutes is None:
        joined = ticks.join(_median_mad_in_arrays(ticks, window_starts), _WINDOW_KEY)
    else:
        skewed_windows = skewed_minutes.withColumn("minute", window_starts)
        unskewed_ticks, _ = split_groups(ticks, skewed_minutes)
        unskewed_stats, _ = split_groups(
            _median_mad_in_arrays(unskewed_ticks, window_starts), skewed_windows
        )
        counts = value_counts(ticks, _WINDOW_KEY, "price").withColumn(
            "minute", window_starts
        )
        window_stats = unskewed_stats.unionByName(
            _median_mad_by_rank(split_groups(counts, skewed_windows)[1])
        )
        joined = salted_join(ticks, window_stats, _WINDOW_KEY)

    score = NORMAL_MAD * z_score(F.col("price"), F.col("median_price"), F.col("mad"))
    scored = joined.select(
        "tick_id", "symbol", "median_price", "mad", score.alias("robust_score")
    )
    return scored.withColumn(
        "is_anomaly", meets_abs_threshold(F.col("robust_score"), threshold)
    )


def ewma_chart(
    archive: DataFrame, smoothing: float = 0.1, threshold: float = 3.0
) -> DataFrame:
    """Compute an EWMA control chart of each symbol's minute closes and flag anomalies.

    A close is flagged when it is at least ``threshold`` standard deviations from the pre-update
    mean. The recurrence spans a symbol's full history, but no single task scans all of it: blocks
    of up to a day are computed independently, then corrected for their incoming state.
    """
    if not 0 < smoothing < 1:
        raise ValueError("the smoothing factor must lie between 0 and 1")
    block_ewma = _ewma_per_block(minute_closes(archive), smoothing)
    block_ends = block_ewma.groupBy("symbol", "block").agg(
        F.max_by("chart", "minute").alias("chart")
    )
    initial_state = F.lit(None).cast("struct<mean: double, variance: double>")
    incoming_states = propagate_block_states(
        block_ends,
        "symbol",
        "block",
        initial_state,
        lambda state, end: _apply_incoming_state(state, end["chart"]),
    )
    states = block_ewma.join(incoming_states, ["symbol", "block"]).withColumns(
        {
            "before": _apply_incoming_state(F.col("incoming"), F.col("chart_before")),
            "after": _apply_incoming_state(F.col("incoming"), F.col("chart")),
        }
    )
    score = z_score(
        F.col("close_price"), F.col("before.mean"), F.sqrt("before.variance")
    )
    return states.select(
        "symbol",
        period_start(F.col("minute"), SECONDS_PER_MINUTE).alias("minute_start"),
        F.col("after.mean").alias("ewma_price"),
        F.sqrt("after.variance").alias("ewma_stddev"),
        meets_abs_threshold(score, threshold).alias("is_anomaly"),
    )


def _trailing_windows(ticks: DataFrame, seconds: int) -> DataFrame:
    """Compute statistics over the preceding ``seconds`` for each symbol and second with ticks.

    Spark would re-aggregate a sliding frame for every row. Instead, time is partitioned into blocks
    of the window's length, so each window is a prefix of one block plus a suffix of the previous
    one. Both are running aggregates, so the cost per row is independent of the window length.
    """
    summaries = ticks.groupBy("second", "symbol").agg(
        *aggregate_moments(F.col("price"))
    )
    prefix_window = Window.partitionBy("block", "symbol", "in_own_block").orderBy(
        "second"
    )
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = Window.partitionBy("block", "symbol").orderBy(F.desc("second"))
    suffix_window = suffix_window.rangeBetween(Window.unboundedPreceding, seconds)
    prev_block_moments = {
        name: F.when(~F.col("in_own_block"), F.col(name)) for name in MOMENT_COLUMNS
    }
    window_stats = F.struct(*sample_statistics(F.col("both").getField)).alias("window")
    return (
        assign_overlapping_blocks(summaries, "second", seconds, before=seconds)
        .repartition("block", "symbol")
        .withColumn("head", F.struct(*merge_moments(prefix_window)))
        .withColumns(prev_block_moments)
        .withColumn("tail", F.struct(*merge_moments(suffix_window)))
        .where("in_own_block")
        .withColumn("both", merge_moment_pair(F.col("head"), F.col("tail")))
        .select("second", "symbol", window_stats)
    )


def _median_mad_in_arrays(ticks: DataFrame, window_starts: Column) -> DataFrame:
    """Compute the median and MAD per window using sorted arrays. Assumes no skewed minutes."""
    abs_deviations = F.transform(
        "prices", lambda price: F.abs(price - F.col("median_price"))
    )
    return (
        ticks.groupBy(*_WINDOW_KEY)
        .agg(F.collect_list("price").alias("prices"))
        .withColumn("minute", window_starts)
        .groupBy(*_WINDOW_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("prices"))).alias("prices"))
        .withColumn("median_price", sorted_median(F.col("prices")))
        .withColumn("distances", F.sort_array(abs_deviations))
        .select(
            *_WINDOW_KEY, "median_price", sorted_median(F.col("distances")).alias("mad")
        )
    )


def _median_mad_by_rank(counts: DataFrame) -> DataFrame:
    """Compute the median and MAD per window from distinct prices and their counts."""
    counts = materialize(counts, "crowded-windows")
    medians = weighted_medians(counts, _WINDOW_KEY, "price").withColumnRenamed(
        "median", "median_price"
    )
    medians = materialize(medians, "crowded-medians")
    abs_deviation = F.abs(F.col("price") - F.col("median_price"))
    deviations = counts.join(medians, _WINDOW_KEY).withColumn("distance", abs_deviation)
    mads = weighted_medians(deviations, _WINDOW_KEY, "distance").withColumnRenamed(
        "median", "mad"
    )
    return medians.join(mads, _WINDOW_KEY)


def _ewma_per_block(closes: DataFrame, smoothing: float) -> DataFrame:
    """Compute the block-local EWMA state before and after each close, ignoring earlier blocks.

    Dividing by the cumulative decay turns the mean and variance recurrences into running sums.
    Blocks span one day, or less if that division would otherwise overflow.
    """
    decay = 1 - smoothing
    block_minutes = min(
        SECONDS_PER_DAY // SECONDS_PER_MINUTE, math.ceil(-200 / math.log(decay))
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("minute")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_ewma(value: Column) -> Column:
        return F.col("weight") * F.sum(smoothing * value / F.col("weight")).over(
            running_window
        )

    offset = F.col("close_price") - F.col("anchor")
    residual = offset - F.lag("drift", default=0.0).over(block_window)
    return (
        closes.withColumn("block", F.floor(F.col("minute") / block_minutes))
        .withColumns(
            {
                "anchor": F.first("close_price").over(running_window),
                "weight": F.pow(decay, F.row_number().over(block_window)),
            }
        )
        .withColumn("drift", compute_ewma(offset))
        .withColumn("surprise", residual)
        .withColumn("variance", compute_ewma(decay * F.col("surprise") ** 2))
        .withColumn("chart", F.struct("anchor", "weight", "drift", "variance"))
        .withColumn("chart_before", F.lag("chart").over(block_window))
    )


def _apply_incoming_state(state: Column, chart: Column) -> Column:
    """Correct a block-local mean and variance for the block's incoming ``state``.

    The block-local ``chart`` assigns the ``weight`` of all earlier history to the block's first
    close (``anchor``). This reassigns that weight to the incoming state. If ``chart`` is null,
    ``state`` is returned unchanged.
    """
    weight, drift = chart["weight"], chart["drift"]
    shift = F.coalesce(state["mean"] - chart["anchor"], F.lit(0.0))
    prior_var = F.coalesce(state["variance"], F.lit(0.0))
    mean = chart["anchor"] + (drift + weight * shift)
    variance = chart["variance"] + weight * (
        prior_var + shift * ((1 - weight) * shift - 2 * drift)
    )
    updated_state = F.struct(mean.alias("mean"), variance.alias("variance"))
    return F.when(chart.isNull(), state).otherwise(updated_state)
