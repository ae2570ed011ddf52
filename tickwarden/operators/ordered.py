"""Order-dependent operations on skewed keys that may be too large for one task.

A window partitioned by key sends all of a key's rows to one task. This module splits the sort order
into contiguous ranges called slices. Each slice is processed independently, and only one summary
row per slice is shared across slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampType

from tickwarden.functions.binding import let
from tickwarden.session import shuffle_partitions

SLICE = "_slice"
_POSITION = "_position"

# A slice counts as skewed when it holds roughly a third or more of a task's share of the rows.
_POINTS_PER_TASK = 24
_HOT_KEY_POINTS = 8

Measure = Callable[[str], Column]
Continuation = Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class Scan:
    """A prefix scan, which computes a value from the preceding rows of a key.

    Attributes:
        within: Computes the local value over a single slice's window.
        summary: Aggregates a slice into a summary for later slices, given the sort key.
        fold: Aggregates the summaries of all preceding slices.
        combine: Merges the local value with the folded summaries (null if there are none).
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    fold: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> Scan:
    """Build a scan that lags the non-null ``value`` by one row; null for a key's first row."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        fold=F.last,
        combine=F.coalesce,
    )


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum of ``value``, including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda _: F.max(value),
        fold=F.max,
        combine=F.greatest,
    )


def running_total(value: Column) -> Scan:
    """Build a scan for the cumulative sum of ``value``, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        fold=F.sum,
        combine=lambda local_sum, prefix_sum: local_sum
        + F.coalesce(prefix_sum, F.lit(0)),
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each key, as a bigint."""
    return running_total(F.lit(1))


def first_in_run(column: str) -> Column:
    """Return ``column`` from a run's first row, for use as a ``SlicedOrder.runs`` measure."""
    return F.min_by(column, _POSITION)


@dataclass(frozen=True)
class SlicedOrder:
    """An ascending sort on ``by``, partitioned by the non-null ``keys`` and split into slices.

    ``slice_number`` can be any integer expression that is non-decreasing in the sort order, such as
    the day for rows at a fixed time grain. If omitted, each key is a single slice. Call
    ``balanced`` when slice size is otherwise unbounded.
    """

    keys: Sequence[str]
    by: Sequence[str]
    slice_number: Column | None = None

    def balanced(self, split_points: DataFrame) -> "SlicedOrder":
        """Subdivide skewed slices, even when rows are concentrated on one key or timestamp.

        ``split_points`` comes from ``sample_split_points`` and is evaluated eagerly. It only
        affects load balancing, so it can be sampled from any cheap DataFrame with the same
        distribution as the real input.
        """
        base_slice = self._slice_number().cast("long")
        slice_hash = F.xxhash64(*self.keys, base_slice)
        sort_key = _sort_key(split_points, [*self.keys, *self.by])
        skewed_slices = (
            split_points.groupBy(slice_hash.alias("group"))
            .agg(F.collect_list(sort_key).alias("cuts"))
            .where(F.size("cuts") >= _HOT_KEY_POINTS)
        )
        sorted_bounds = F.sort_array(F.flatten(F.collect_list("cuts")))
        skewed_hashes, num_bounds, bounds_json = skewed_slices.agg(
            F.collect_list("group"), F.size(sorted_bounds), F.to_json(sorted_bounds)
        ).first()
        if not skewed_hashes:
            return self
        bounds = F.from_json(F.lit(bounds_json), skewed_slices.schema["cuts"].dataType)
        subslice = F.when(
            slice_hash.isin(skewed_hashes), _bisect_right(sort_key, bounds, num_bounds)
        ).otherwise(0)
        return replace(self, slice_number=base_slice * (num_bounds + 1) + subslice)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number as the ``SLICE`` column."""
        return df.withColumn(SLICE, self._slice_number())

    def inside_slice(self) -> WindowSpec:
        """Return the ordered window partitioned by slice and key."""
        return Window.partitionBy(SLICE, *self.keys).orderBy(*self.by)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan, equivalent to a window partitioned by key alone."""
        sliced = self.sliced(df)
        partition_cols = [SLICE, *self.keys]
        local_results = sliced.withColumns(
            {name: scan.within(self.inside_slice()) for name, scan in scans.items()}
        )
        if self.slice_number is None:
            return local_results.drop(SLICE)

        carry_cols = {name: f"_carry_{name}" for name in scans}
        prefix_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        summaries = sliced.groupBy(*partition_cols).agg(
            *[
                scan.summary(F.struct(*self.by)).alias(carry_cols[name])
                for name, scan in scans.items()
            ]
        )
        prefixes = summaries.withColumns(
            {
                carry_cols[name]: scan.fold(carry_cols[name]).over(prefix_window)
                for name, scan in scans.items()
            }
        )
        combined = local_results.join(prefixes, partition_cols, "left").withColumns(
            {
                name: scan.combine(F.col(name), F.col(carry_cols[name]))
                for name, scan in scans.items()
            }
        )
        return combined.drop(SLICE, *carry_cols.values())

    def runs(
        self,
        df: DataFrame,
        continues_run: Continuation,
        measures: Mapping[str, Measure],
        keep: Column | None = None,
    ) -> DataFrame:
        """Aggregate each maximal run of consecutive rows into one row (gaps and islands).

        Args:
            df: Input rows, each representing a single-row run.
            continues_run: Predicate for whether a row extends the previous run, given an accessor
                for that run's columns. It must give the same result for single and aggregated rows.
            measures: The aggregate function for each column, also used to merge partial runs.
                Anything other than ``first_in_run``, ``F.min``, ``F.max`` or an integer ``F.sum``
                requires an extra sort.
            keep: Filter condition on the runs. Defaults to all runs.

        Returns:
            The keys, the measures and ``followed_at``, which is the first sort column of the row
            after the run, or null if there is none. That sort column must be included in
            ``measures``, aggregated to its minimum.
        """
        keep = F.lit(True) if keep is None else keep
        measures = {**measures, "followed_at": _last_in_run}

        slice_window = self.inside_slice()
        is_boundary = (F.row_number().over(slice_window) == 1) | F.lead(SLICE).over(
            slice_window
        ).isNull()
        flagged = self.sliced(df).withColumns(
            {
                "followed_at": F.lead(self.by[0]).over(slice_window),
                "_on_edge": is_boundary,
            }
        )
        partial_runs = _aggregate_runs(
            flagged,
            [SLICE, *self.keys],
            self.by,
            continues_run,
            {**measures, "_on_edge": F.max},
            F.col("_on_edge") | keep,
        )
        if self.slice_number is None:
            return partial_runs.where(keep).select(*self.keys, *measures)

        # Only a slice's first and last runs can cross slices, so only they share a key-wide window.
        partial_runs = partial_runs.withColumnRenamed("_run", "_piece")
        partial_runs = partial_runs.withColumn(
            "_lane", F.when(~F.col("_on_edge"), F.col(SLICE))
        )
        partition_cols = [*self.keys, "_lane"]
        sort_cols = [SLICE, "_piece"]
        next_start = F.lead(self.by[0]).over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        merged_runs = _aggregate_runs(
            partial_runs.withColumn(
                "followed_at", F.coalesce("followed_at", next_start)
            ),
            partition_cols,
            sort_cols,
            lambda prev: (prev(SLICE) != F.col(SLICE)) & continues_run(prev),
            measures,
            keep,
        )
        return merged_runs.select(*self.keys, *measures)

    def _slice_number(self) -> Column:
        return F.lit(0) if self.slice_number is None else self.slice_number


def sample_split_points(df: DataFrame) -> DataFrame:
    """Sample a small number of rows per shuffle partition, regardless of input size."""
    sample_size = _POINTS_PER_TASK * shuffle_partitions(df.sparkSession)
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)


def assign_overlapping_blocks(
    df: DataFrame, position_col: str, block_size: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to blocks of ``block_size`` positions, replicating rows where blocks overlap.

    A window partitioned by ``block`` can then look back ``before`` positions and ahead ``after``
    positions. Filter on ``in_own_block`` afterwards to drop the replicated rows.
    """
    position = F.col(position_col)
    block_ids = F.sequence(
        F.floor((position - after) / block_size),
        F.floor((position + before) / block_size),
    )
    exploded = df.withColumn("block", F.explode(block_ids))
    return exploded.withColumn(
        "in_own_block", F.col("block") == F.floor(position / block_size)
    )


def propagate_block_states(
    blocks: DataFrame,
    key_col: str,
    block_col: str,
    initial_state: Column,
    transition: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute the ``incoming`` state of a sequential computation for each key and block.

    ``blocks`` has one small summary row per key and block (for example, a day). ``transition`` maps
    a block's incoming state and summary row to its outgoing state. Given the incoming states, each
    block's rows can be processed independently.
    """
    summary = F.struct(
        block_col,
        *[name for name in blocks.columns if name not in (key_col, block_col)],
    )
    summaries_by_key = blocks.groupBy(key_col).agg(
        F.sort_array(F.collect_list(summary)).alias("summaries")
    )

    def append_next_state(acc: Column, block_summary: Column) -> Column:
        return F.concat(acc, F.array(transition(F.element_at(acc, -1), block_summary)))

    states = F.aggregate("summaries", F.array(initial_state), append_next_state)
    block_states = F.zip_with(
        "summaries",
        states,
        lambda row, state: F.struct(row[block_col], state.alias("incoming")),
    )
    incoming_states = F.inline(F.slice(block_states, 1, F.size("summaries"))).alias(
        block_col, "incoming"
    )
    return summaries_by_key.select(key_col, incoming_states)


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order``, with nulls ranked lowest.

    Spark also applies the rank limit before the shuffle, so heavily duplicated keys cause no skew.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc_nulls_last, order))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _aggregate_runs(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    continues_run: Continuation,
    measures: Mapping[str, Measure],
    keep: Column,
) -> DataFrame:
    """Return the measures and run number ``_run`` of each run that satisfies ``keep``.

    Grouping by run would hold one entry per run in task memory, and there can be as many runs as
    rows. Instead, measures are accumulated over the sorted rows and read from each run's last row.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    start_flag = F.when(
        continues_run(lambda column: F.lag(column).over(window)), 0
    ).otherwise(1)
    flagged = df.withColumns(
        {"_begins": start_flag, _POSITION: F.row_number().over(window)}
    )
    is_run_end = F.lead("_begins", default=1).over(window) == 1
    numbered = flagged.withColumns(
        {"_run": F.sum("_begins").over(_cumulative_frame(window)), "_ends": is_run_end}
    )
    # Single-row runs can be filtered before any measures are computed.
    candidates = numbered.where((F.col("_begins") == 0) | ~F.col("_ends") | keep)

    running_aggs, fallback_aggs = {}, {}
    for column, measure in measures.items():
        running_agg = _running_measure(measure, df.schema[column], window)
        if running_agg is None:
            fallback_aggs[column] = measure(column).over(
                Window.partitionBy(*partition_cols, "_run")
            )
        else:
            running_aggs[column] = running_agg
    with_measures = candidates.withColumns(running_aggs).withColumns(fallback_aggs)
    return with_measures.where(F.col("_ends") & keep).select(
        *partition_cols, "_run", *measures
    )


def _running_measure(
    measure: Measure, column: StructField, window: WindowSpec
) -> Column | None:
    """Express ``measure`` as a per-run cumulative aggregate over ``window``; None if unsupported.

    A sum is computed as the difference of two running totals, which is exact only for integers.
    """
    value = F.col(column.name)
    run_id = F.col("_run")
    frame = _cumulative_frame(window)

    def get_run_start_value(expr: Column) -> Column:
        return F.max_by(expr, F.when(F.col("_begins") == 1, run_id)).over(frame)

    if measure is first_in_run:
        return get_run_start_value(value)
    if measure is _last_in_run:
        return value
    if measure is F.min:
        return F.min(F.struct(-run_id, value.isNull(), value.alias("value"))).over(
            frame
        )["value"]
    if measure is F.max:
        return F.max(F.struct(run_id, value.alias("value"))).over(frame)["value"]
    if measure is F.sum and isinstance(column.dataType, IntegralType):
        preceding_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        run_total = F.sum(value).over(frame) - F.coalesce(
            get_run_start_value(preceding_sum), F.lit(0)
        )
        has_value = F.max(F.when(value.isNotNull(), run_id)).over(frame) == run_id
        return F.when(has_value, run_total)
    return None


def _last_in_run(column: str) -> Column:
    return F.max_by(column, _POSITION)


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a sortable struct that round-trips through JSON losslessly."""
    is_timestamp = {
        name: isinstance(df.schema[name].dataType, TimestampType) for name in columns
    }
    return F.struct(
        *[
            (F.unix_micros(name) if is_timestamp[name] else F.col(name)).alias(name)
            for name in columns
        ]
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count elements <= ``value`` in ``sorted_array`` of length ``size``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(sorted_array, index + step - 1) <= target
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, search)
