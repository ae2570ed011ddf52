"""Skewed keys are distributed across tasks without changing the results."""

import itertools
import random
import shutil
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import to_arrow_table, assert_same_rows, physical_plan, run_sql
from tests.rows import NAN, make_df, write_landing_file, make_tick, values
from tickwarden.operators.anomalies import (
    check_price_reversion,
    build_anomaly_feed,
    find_anomalies,
)
from tickwarden.operators.clipping import clipped_baselines
from tickwarden.operators.detectors import median_deviation_scores, trailing_scores
from tickwarden.operators.medians import group_medians
from tickwarden.operators.ordered import (
    SLICE,
    SlicedOrder,
    sample_split_points,
    first_in_run,
    greatest_per_key,
    previous,
    row_number,
    running_max,
)
from tickwarden.operators.scoring import score_in_every_window
from tickwarden.operators.sizing import MAX_GROUP_ROWS, broadcast_if_small
from tickwarden.operators.ticks import clean_ticks
from tickwarden.operators.tuning import threshold_sweep, verdict_stability
from tickwarden.plans.catalog import PLANS
from tickwarden.plans.crosscheck import crosscheck_sql
from tickwarden.sources import schemas
from tickwarden.sources.tables import read_table, read_tables

SCHEMA = "key string, time int, id int, value double"
NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def events():
    """Return sorted rows, more than half of which share the same key and time."""
    rng = random.Random(2)
    key_times = [("hot", 50)] * 600 + [
        (rng.choice(["hot", "warm", ""]), rng.randrange(-100, 100)) for _ in range(400)
    ]
    row_values = [
        rng.choices([1.0, 2.0, rng.random()], [80, 15, 5])[0] for _ in key_times
    ]
    return sorted(
        (*key_time, id_, row_values[id_]) for id_, key_time in enumerate(key_times)
    )


@pytest.fixture(params=["whole keys", "fixed slices", "balanced slices"])
def order(request, spark, events):
    unsliced = SlicedOrder(["key"], ["time", "id"])
    fixed = SlicedOrder(["key"], ["time", "id"], F.floor(F.col("time") / 7))
    if request.param == "balanced slices":
        return fixed.balanced(sample_split_points(make_df(SCHEMA, events)))
    return unsliced if request.param == "whole keys" else fixed


@pytest.fixture(scope="module")
def piled_dir(empty_dir, tmp_path_factory) -> str:
    """Create a dataset with half of its ticks in one second and 1 in 20 prices decimal-shifted."""
    data_dir = tmp_path_factory.mktemp("piled")
    rng = random.Random(6)
    shutil.copytree(empty_dir, data_dir, dirs_exist_ok=True)
    seconds = [
        rng.choice([4000, rng.randrange(80_000)]) for _ in range(3 * MAX_GROUP_ROWS)
    ]
    ticks = [
        make_tick(second, round(rng.gauss(100, 1), 2) * (1 if i % 20 else 10))
        for i, second in enumerate(seconds)
    ]
    write_landing_file(data_dir / "tick_archive.parquet", schemas.TICK_ARCHIVE, ticks)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "tick_window_zscores",
        "trailing_zscore_anomalies",
        "median_deviation_anomalies",
        "decimal_slip_repairs",
    ],
)
def test_skewed_timestamp_is_split_across_tasks_without_aqe(
    spark, configure, piled_dir, name
):
    configure(NO_SKEW_OPTIMIZATION_CONF)
    result = to_arrow_table(
        PLANS[name](spark, piled_dir).withColumn("task", F.spark_partition_id())
    )
    assert max(Counter(result["task"].to_pylist()).values()) < result.num_rows / 4
    assert_same_rows(
        result.drop_columns("task"), run_sql(piled_dir, crosscheck_sql(name))
    )


def test_price_reversion_splits_skewed_timestamp_across_tasks(
    spark, configure, piled_dir
):
    configure(NO_SKEW_OPTIMIZATION_CONF)
    archive = read_table(spark, piled_dir, "tick_archive")
    reversion_df = check_price_reversion(archive, flagged=archive)
    result = to_arrow_table(reversion_df.withColumn("task", F.spark_partition_id()))
    assert max(Counter(result["task"].to_pylist()).values()) < result.num_rows / 4
    expected = run_sql(piled_dir, crosscheck_sql("anomaly_aftermath"))
    anomalies = result.join(
        expected.select(["tick_id"]), "tick_id", join_type="left semi"
    )
    assert_same_rows(anomalies.drop_columns("task"), expected)


@pytest.mark.parametrize(
    "report",
    [
        lambda archive, _: score_in_every_window(clean_ticks(archive), "quote_time"),
        lambda archive, markets: build_anomaly_feed(find_anomalies(archive), markets),
    ],
    ids=["scores", "feed"],
)
def test_skew_detection_needs_no_extra_scan(spark, odd_dir, report):
    archive, markets = read_tables(spark, odd_dir, "tick_archive", "markets")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    report(archive.mapInArrow(count_rows, archive.schema), markets).toArrow()
    assert rows_read.value == 2 * archive.count()


def test_rescoring_detects_late_data_and_skew_without_extra_scans(
    spark, monkeypatch, odd_dir
):
    archive = read_table(spark, odd_dir, "tick_archive")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = archive.mapInArrow(count_rows, archive.schema)
    monkeypatch.setattr(
        "tickwarden.plans.anomalies.read_table", lambda *_: instrumented_df
    )
    monkeypatch.setattr("tickwarden.operators.sizing.MAX_BROADCAST_ROWS", 0)
    rescored = PLANS["anomaly_late_rescore"](spark, odd_dir)
    assert_same_rows(rescored, run_sql(odd_dir, crosscheck_sql("anomaly_late_rescore")))
    assert rows_read.value == 3 * archive.count()


def test_balanced_slices_split_a_single_timestamp(spark, events):
    df = make_df(SCHEMA, events)
    balanced = SlicedOrder(["key"], ["time", "id"], F.col("time")).balanced(
        sample_split_points(df)
    )
    slice_sizes = balanced.sliced(df).groupBy("key", SLICE).count()
    assert max(values(slice_sizes, "count")) < len(events) / 10


def test_scan_matches_window_functions_partitioned_by_key(order, events):
    df = make_df(SCHEMA, events)
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    assert_same_rows(
        order.scan(
            df, before=previous(value), peak=running_max(value), place=row_number()
        ),
        df.select(
            "*",
            F.lag(value).over(window).alias("before"),
            F.max(value).over(window).alias("peak"),
            F.row_number().over(window).cast("long").alias("place"),
        ),
    )


def test_runs_are_merged_across_slices(order, events):
    runs = [
        list(run) for _, run in itertools.groupby(events, lambda row: (row[0], row[3]))
    ]
    expected = []
    for run, (next_row, *_) in zip(runs, [*runs[1:], [(None, None)]], strict=True):
        key, time, _, value = run[0]
        if len(run) >= 3:
            followed_at = next_row[1] if next_row[0] == key else None
            expected.append((key, time, value, len(run), followed_at))

    actual = order.runs(
        make_df(SCHEMA, events).withColumn("length", F.lit(1)),
        lambda lag: F.col("value") == lag("value"),
        {"time": F.min, "value": F.min, "length": F.sum},
        keep=F.col("length") >= 3,
    )
    assert_same_rows(actual, make_df(actual.schema.toDDL(), expected))


def test_frozen_price_runs_use_one_sort_per_shuffle_and_no_aggregate(spark, odd_dir):
    plan = physical_plan(PLANS["frozen_price_runs"](spark, odd_dir))
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == plan.count("Exchange ") == 2


@pytest.mark.parametrize("only_gains", [False, True])
def test_run_aggregates_match_group_by(order, events, only_gains):
    rng, rows = random.Random(3), []
    for run_id, (_, run) in enumerate(
        itertools.groupby(events, lambda row: (row[0], row[3]))
    ):
        for row in run:
            level = rng.choice([None, None, NAN, -1.5, rng.random()])
            gain = rng.choice([None, None, -3, 0, 4])
            weight = 1e30 if run_id % 5 == 0 else rng.random()
            rows += [(*row, run_id, level, level, level, gain, weight)] * rng.choice(
                [1, 1, 2]
            )
    extra_fields = (
        "run int, opening double, low double, high double, gain int, weight double"
    )
    df = make_df(f"{SCHEMA}, {extra_fields}", rows)
    aggregations = {
        "time": F.min,
        "low": F.min,
        "high": F.max,
        "gain": F.sum,
        "weight": F.sum,
    }
    predicate = F.col("gain") > 0 if only_gains else F.lit(True)

    actual = order.runs(
        df,
        lambda lag: F.col("run") == lag("run"),
        {"run": F.bit_or, "opening": first_in_run, **aggregations},
        predicate,
    )
    expected = df.groupBy("key", "run").agg(
        F.min_by("opening", F.struct("time", "id")).alias("opening"),
        *[agg_func(column).alias(column) for column, agg_func in aggregations.items()],
    )
    assert_same_rows(actual.drop("followed_at"), expected.where(predicate))


@pytest.mark.parametrize("max_group_rows", [1, 300, 10_000])
def test_medians_are_exact_in_groups_of_any_size(spark, events, max_group_rows):
    df = make_df(SCHEMA, events).withColumn("number", F.col("value") * F.col("id"))
    expected = {
        key: statistics.median(value * id_ for _, _, id_, value in group)
        for key, group in itertools.groupby(events, lambda row: row[0])
    }
    assert (
        dict(values(group_medians(df, ["key"], "number", max_group_rows))) == expected
    )


@pytest.mark.parametrize(
    "operator, plan",
    [
        (median_deviation_scores, "median_deviation_anomalies"),
        (clipped_baselines, "sigma_clipped_baselines"),
    ],
)
def test_distributed_path_for_large_groups_matches_reference_sql(
    spark, odd_dir, operator, plan
):
    result = operator(read_table(spark, odd_dir, "tick_archive"), max_group_rows=4)
    assert_same_rows(result, run_sql(odd_dir, crosscheck_sql(plan)))


@pytest.mark.parametrize(
    "operator", [find_anomalies, threshold_sweep, verdict_stability, trailing_scores]
)
def test_aqe_splits_skewed_group_below_salting_threshold(
    spark, configure, odd_dir, operator
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        }
    )
    result = operator(read_table(spark, odd_dir, "tick_archive"))
    result.toArrow()
    assert "skew=true" in physical_plan(result)


@pytest.mark.parametrize("size, broadcast", [(10, True), (11, False)])
def test_table_is_broadcast_only_within_row_limit(spark, configure, size, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined = spark.range(100).join(
        broadcast_if_small(spark.range(size), max_rows=10), "id"
    )
    assert values(joined, "id") == list(range(size))
    assert ("Broadcast" in physical_plan(joined)) == broadcast


def test_duplicate_keys_are_dropped_before_shuffle(spark, events):
    plan = physical_plan(greatest_per_key(make_df(SCHEMA, events), ["key"], ["id"]))
    assert "Partial" in plan.partition("Exchange")[2]
