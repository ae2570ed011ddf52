"""Size-based execution strategies: broadcasting small tables and handling skewed keys.

Sampling only selects the strategy for a group. All strategies use every row and give equal results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.session import shuffle_partitions
from tickwarden.storage import materialize

MAX_BROADCAST_ROWS = 250_000
MAX_GROUP_ROWS = 50_000

_EXPECTED_SAMPLES_AT_LIMIT = 64
_SALTS_PER_TASK = 4


def broadcast_if_small(
    narrow_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly count ``narrow_df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark has no size estimate for tables built in memory, and stateful streams never update it.
    Above the limit the join shuffles, and adaptive query execution (AQE) splits its hot keys.
    """
    return F.broadcast(narrow_df) if narrow_df.count() <= max_rows else narrow_df


def crowded_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups estimated to exceed ``max_rows``, or None if there are none."""
    oversized_groups = _find_oversized_groups(rows, keys, max_rows)
    return (
        None
        if oversized_groups.isEmpty()
        else materialize(oversized_groups, "crowded-groups")
    )


def split_groups(rows: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(unmatched, matched)`` by the keys in ``groups``."""
    keys = groups.columns
    lookup = broadcast_if_small(groups)
    return rows.join(lookup, keys, "left_anti"), rows.join(lookup, keys, "left_semi")


def salted_join(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "tick_id",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to their per-group ``summaries``, salting hot keys.

    AQE detects skew by compressed size, which barely reflects duplicate rows, so hot keys are
    detected eagerly by row count instead. Their rows are salted by a hash of ``row_id``, and only
    their summaries are replicated. If a materialized DataFrame has each group's ``row_count``, pass
    it as ``sizes`` to skip scanning ``rows`` for hot keys. It only affects partition balance.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys]
    )
    num_partitions = shuffle_partitions(rows.sparkSession)
    hot_keys = (
        _find_hot_keys(rows, key_hash, num_partitions)
        if sizes is None
        else _hot_keys_from_sizes(sizes, key_hash, 2 * num_partitions)
    )
    if not hot_keys:
        return rows.join(summaries, list(keys), how)
    num_salts = F.when(
        key_hash.isin(hot_keys), _SALTS_PER_TASK * num_partitions
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(row_id), num_salts))
    replicated_summaries = summaries.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_summaries, [*keys, "_salt"], how).drop("_salt")


def join_stored(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "tick_id",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join narrow, materialized ``summaries`` by broadcast if small, else by ``salted_join``."""
    if summaries.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(summaries), list(keys), how)
    return salted_join(rows, summaries, keys, how, row_id, sizes)


def _hot_keys_from_sizes(sizes: DataFrame, value: Column, max_keys: int) -> list[int]:
    oversized_groups = sizes.where(F.col("row_count") > MAX_GROUP_ROWS)
    return [
        row[0]
        for row in oversized_groups.orderBy(F.desc("row_count"))
        .select(value)
        .take(max_keys)
    ]


def _find_hot_keys(rows: DataFrame, value: Column, num_partitions: int) -> list[int]:
    """Return keys larger than half an average partition (at most about ``2 * num_partitions``)."""
    total_rows = rows.count()
    if total_rows <= MAX_GROUP_ROWS:
        return []
    hot_keys = _find_oversized_groups(
        rows, [value], max(MAX_GROUP_ROWS, total_rows // (2 * num_partitions))
    )
    return hot_keys.toDF("value").agg(F.collect_list("value")).first()[0]


def _find_oversized_groups(
    rows: DataFrame, keys: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Return groups estimated by sampling to exceed ``max_rows`` (relative error about 1/8)."""
    sample_fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_rows)
    sample_counts = rows.sample(fraction=sample_fraction, seed=0).groupBy(*keys).count()
    return sample_counts.where(F.col("count") > sample_fraction * max_rows).drop(
        "count"
    )
