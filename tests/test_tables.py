"""Tests for keyed and append-only tables with folder and database backends.

Database tests use the embedded, in-memory Derby bundled with Spark, so no server or port is needed.
"""

import json
import shutil
import uuid
from dataclasses import replace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import physical_plan
from tests.rows import (
    NAN,
    make_archive_df,
    timestamp_at,
    make_constant_price_ticks,
    make_df,
    make_tick,
    values,
)
from tickwarden.functions.clock import SECONDS_PER_DAY
from tickwarden.jobs.ticks import upsert_tick_batches
from tickwarden.jobs.verdicts import (
    backfill,
    flag_on_time_ticks,
    read_verdicts,
    rescore_late_windows,
)
from tickwarden.operators import scoring
from tickwarden.settings import DetectorSettings
from tickwarden.sinks.databases import AppendDatabaseTable, Database, KeyedDatabaseTable
from tickwarden.sinks.folders import BatchLog, KeyedFolderTable
from tickwarden.sinks.layouts import TICK_FLAGS, TICKS, TICK_SCORES, TableLayout
from tickwarden.sources import schemas
from tickwarden.storage import SharedPath

VERSIONED_LAYOUT = TableLayout(
    "id int, major int, minor int, note double", key=("id",), version=("major", "minor")
)


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(spark, url, {"numPartitions": "2"})


@pytest.fixture(params=["folder", "database"])
def keyed_table(request, spark, tmp_path, database):
    """Return a factory that builds an empty keyed table from a layout, parametrized by backend."""
    if request.param == "database":
        return lambda layout: KeyedDatabaseTable(database, "stock_data", layout)
    return lambda layout: KeyedFolderTable(spark, str(tmp_path / "table"), layout)


def make_failing_df(failing_price: float, ticks):
    """Build a DataFrame of ``ticks`` that raises when a row with ``failing_price`` is evaluated."""
    price_or_error = F.when(
        F.col("price") == failing_price, F.raise_error("lost")
    ).otherwise(F.col("price"))
    return make_archive_df(ticks).repartition(4).withColumn("price", price_or_error)


def test_upsert_inserts_and_updates_including_nulls(keyed_table):
    table = keyed_table(TICKS)
    assert table.read().isEmpty()
    table.upsert(
        make_archive_df(
            [make_tick(0, 1.0), make_tick(1, 1.0), make_tick(SECONDS_PER_DAY, 1.0)]
        )
    )
    table.upsert(
        make_archive_df(
            [make_tick(1, None, percent_change=None), make_tick(1, 2.0, symbol="^a")]
        )
    )
    assert values(table.read()) == [
        ("^A", timestamp_at(0), 1.0, "UTC", 0.5),
        ("^A", timestamp_at(1), None, "UTC", None),
        ("^A", timestamp_at(SECONDS_PER_DAY), 1.0, "UTC", 0.5),
        ("^a", timestamp_at(1), 2.0, "UTC", 0.5),
    ]


def test_batch_upsert_keeps_latest_arrival_and_ignores_repeated_or_empty_batches(
    keyed_table,
):
    table = keyed_table(TICKS)
    same_key_ticks = [
        make_tick(0, 3.0, received_at=timestamp_at(9)),
        make_tick(0, 2.0, received_at=timestamp_at(9)),
        make_tick(0, 4.0),
    ]
    batch_df = make_archive_df(
        [
            *same_key_ticks,
            make_tick(1, 1.0, symbol=None),
            make_tick(2, 1.0, quote_time=None),
        ]
    )
    upsert_tick_batches([batch_df, batch_df, make_archive_df([])], table)
    assert values(table.read(), "price") == [2.0]


def test_upsert_ignores_stale_versions(keyed_table):
    table = keyed_table(VERSIONED_LAYOUT)
    table.upsert(make_df(VERSIONED_LAYOUT.ddl, [(key, 5, 5, 0.0) for key in range(4)]))
    older_rows = [(0, 4, 9, 1.0), (1, 5, 4, 1.0)]
    newer_rows = [(2, 5, 6, 1.0), (3, 6, 0, 1.0)]
    table.upsert(make_df(VERSIONED_LAYOUT.ddl, older_rows + newer_rows))
    assert values(table.read(), "id", "note") == [
        (0, 0.0),
        (1, 0.0),
        (2, 1.0),
        (3, 1.0),
    ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(keyed_table):
    table = keyed_table(TICKS)
    table.upsert(make_archive_df(make_constant_price_ticks(0)))
    corrections = [make_tick(second, float(second)) for second in range(10)]
    with pytest.raises(Exception, match="lost"):
        table.upsert_unique(make_failing_df(7.0, corrections))
    assert values(table.read(), "price") == [100.0] * 10
    table.upsert(make_archive_df(corrections))
    assert values(table.read(), "price") == list(range(10))


def test_backfill_is_idempotent_and_applies_new_settings(keyed_table):
    table = keyed_table(TICK_SCORES)
    archive_df = make_archive_df([*make_constant_price_ticks(0), make_tick(30, 200.0)])
    for threshold, expected_flag in ((3.0, True), (3.0, True), (4.0, False)):
        backfill(archive_df, table, DetectorSettings(threshold=threshold))
        scored_rows = values(table.read(), "price", "is_anomaly")
        assert scored_rows == [*[(100.0, False)] * 10, (200.0, expected_flag)]


def test_late_ticks_rescore_only_affected_windows(spark, tmp_path):
    spike = make_tick(20, 200.0)
    unaffected_spike = make_tick(3620, 200.0)
    late_tick = make_tick(250, 200.0, received_at=timestamp_at(400))
    archive_df = make_archive_df(
        [
            *make_constant_price_ticks(0),
            spike,
            late_tick,
            *make_constant_price_ticks(3600),
            unaffected_spike,
        ]
    )
    table = KeyedFolderTable(spark, str(tmp_path), TICK_FLAGS)
    flag_on_time_ticks(archive_df, table)
    for _ in range(2):
        rescore_late_windows(archive_df, table)
        spikes_df = table.read().where(F.col("is_late") | F.col("was_flagged"))
        assert values(
            spikes_df, "tick_id", "was_flagged", "is_flagged", "rescored"
        ) == [
            (spike.tick_id, True, False, True),
            (unaffected_spike.tick_id, True, True, False),
            (late_tick.tick_id, None, False, True),
        ]


@pytest.mark.parametrize("reuse_summaries", [False, True])
def test_rescoring_handles_nulls_duplicates_and_minutes_with_only_late_ticks(
    spark, tmp_path, reuse_summaries
):
    spike = make_tick(20, 200.0)
    null_price_tick = make_tick(21, None)
    null_arrival_tick = make_tick(22, 200.0, received_at=None)
    late_tick = make_tick(250, 200.0, received_at=timestamp_at(400))
    isolated_tick = make_tick(
        SECONDS_PER_DAY, None, received_at=timestamp_at(2 * SECONDS_PER_DAY)
    )
    null_key_ticks = [
        late_tick._replace(symbol=None),
        late_tick._replace(quote_time=None),
    ]
    edge_cases = [
        spike,
        null_price_tick,
        null_price_tick,
        null_arrival_tick,
        late_tick,
        late_tick,
        isolated_tick,
        *null_key_ticks,
    ]
    archive_df = make_archive_df([*edge_cases, *make_constant_price_ticks(0)])
    table = KeyedFolderTable(spark, str(tmp_path), TICK_FLAGS)
    summaries = flag_on_time_ticks(archive_df, table)
    rescore_late_windows(
        archive_df, table, **({"summaries": summaries} if reuse_summaries else {})
    )

    rescored_df = table.read().where(
        F.col("rescored") & (F.col("tick_id") <= isolated_tick.tick_id)
    )
    assert values(rescored_df, "tick_id", "is_late", "was_flagged", "is_flagged") == [
        (spike.tick_id, False, True, False),
        (null_price_tick.tick_id, False, False, False),
        (null_arrival_tick.tick_id, None, None, False),
        (late_tick.tick_id, True, None, False),
        (isolated_tick.tick_id, True, None, False),
    ]


def test_rescoring_aggregates_only_nine_minutes_around_late_tick(
    spark, tmp_path, monkeypatch
):
    per_minute_ticks = [
        make_tick(60 * minute, 1.0, symbol=symbol)
        for minute in range(60)
        for symbol in "AB"
    ]
    archive_df = make_archive_df(
        [
            *per_minute_ticks,
            make_tick(1800, 2.0, symbol="A", received_at=timestamp_at(SECONDS_PER_DAY)),
        ]
    )
    captured_rows = []
    original_slide_summaries = scoring.slide_summaries

    def slide_summaries_spy(ticks_df, *args):
        captured_rows.extend(values(ticks_df, "symbol", "quote_time"))
        return original_slide_summaries(ticks_df, *args)

    monkeypatch.setattr(scoring, "slide_summaries", slide_summaries_spy)
    rescore_late_windows(archive_df, KeyedFolderTable(spark, str(tmp_path), TICK_FLAGS))
    assert captured_rows == [
        ("A", timestamp_at(60 * minute)) for minute in sorted([30, *range(26, 35)])
    ]


def test_read_returns_only_requested_days(keyed_table):
    table = keyed_table(TICKS)
    first_day = int(timestamp_at(0).timestamp()) // SECONDS_PER_DAY
    table.upsert(
        make_archive_df(
            [
                make_tick(half_day * SECONDS_PER_DAY // 2, float(half_day))
                for half_day in range(6)
            ]
        )
    )
    assert values(table.read({first_day, first_day + 2}), "price") == [0.0, 3.0, 4.0]
    assert table.read(set()).isEmpty()


def test_filtered_read_pushes_down_predicate_and_excludes_overwritten_rows(
    spark, tmp_path
):
    table = KeyedFolderTable(spark, str(tmp_path), TICKS)
    price_filter = F.col("price") < 5
    assert table.read(where=price_filter).isEmpty()
    for prices_by_second in (
        {
            0: 1.0,
            1: 1.0,
            2: 1.0,
            3: 9.0,
            4: None,
            5: 9.0,
            SECONDS_PER_DAY: 4.0,
            SECONDS_PER_DAY + 1: 9.0,
        },
        {1: 9.0, 2: None, 3: 2.0, 5: 1.0},
        {4: 3.0, 5: 9.0},
    ):
        ticks = [
            make_tick(*tick_args, symbol=symbol)
            for tick_args in prices_by_second.items()
            for symbol in ("^A", None)
        ]
        table.upsert(make_archive_df(ticks * 2))

    filtered_df = table.read(where=price_filter)
    assert values(filtered_df) == values(table.read().where(price_filter))
    assert values(filtered_df, "price") == [1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 4.0]
    pre_shuffle_plan = physical_plan(table.read(where=price_filter)).partition(
        "Exchange"
    )[2]
    assert "LessThan(price,5.0)" in pre_shuffle_plan


def test_filtered_read_excludes_stale_versions(spark, tmp_path):
    table = KeyedFolderTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    table.upsert(make_df(VERSIONED_LAYOUT.ddl, [(0, 5, 0, 0.0), (1, 5, 0, 0.0)]))
    table.upsert(make_df(VERSIONED_LAYOUT.ddl, [(0, 4, 0, 1.0), (1, 6, 0, 1.0)]))
    assert values(table.read(where=F.col("note") > 0), "id") == [1]


def test_read_verdicts_filters_by_market_symbol_time_and_flag(spark, tmp_path):
    table = KeyedFolderTable(spark, str(tmp_path), TICK_SCORES)
    other_ticks = [
        make_tick(0, 1.0, symbol="^B"),
        make_tick(1, 2.0, symbol="^C"),
        make_tick(SECONDS_PER_DAY, 3.0),
    ]
    backfill(
        make_archive_df(
            [*make_constant_price_ticks(0), make_tick(30, 200.0), *other_ticks]
        ),
        table,
    )
    markets_df = make_df(
        schemas.MARKETS, [("Testland", "UTC", 9, 17, ["^A", "^A", "^B"])]
    )

    def read_filtered(**filters):
        return values(
            read_verdicts(table, markets_df, **filters), "market", "price", "is_anomaly"
        )

    assert read_filtered(flagged_only=True) == [("Testland", 200.0, True)]
    assert read_filtered(market_names=["(unlisted)"]) == [("(unlisted)", 2.0, False)]
    assert read_filtered(symbols=["^B"]) == [("Testland", 1.0, False)]
    assert read_filtered(between=(timestamp_at(31), timestamp_at(SECONDS_PER_DAY))) == [
        ("Testland", 3.0, False)
    ]


def test_file_listing_cost_is_independent_of_commit_count(spark, tmp_path, monkeypatch):
    def count_accessed_paths(num_commits: int) -> int:
        table_dir = tmp_path / str(num_commits)
        table = KeyedFolderTable(spark, str(table_dir), TICKS)
        # Simulate old commits whose day partitions have since been compacted.
        for commit_id in range(1, num_commits):
            (table_dir / f"commit={commit_id}/kind=upsert").mkdir(parents=True)
            (table_dir / f"commit={commit_id}/kind=upsert/_SUCCESS").touch()
            (table_dir / f"commit={commit_id}/_live.json").write_text("[]")
        table.upsert(
            make_archive_df([make_tick(day * SECONDS_PER_DAY, 1.0) for day in range(3)])
        )

        accessed_paths = []
        original_glob = SharedPath.glob
        original_exists = SharedPath.exists
        with monkeypatch.context() as patch:
            patch.setattr(
                SharedPath,
                "glob",
                lambda *args: accessed_paths.extend(original_glob(*args))
                or original_glob(*args),
            )
            patch.setattr(
                SharedPath,
                "exists",
                lambda path: accessed_paths.append(path) or original_exists(path),
            )
            table.upsert(make_archive_df([make_tick(SECONDS_PER_DAY, 2.0)]))
            assert (
                len(
                    table.read(
                        {int(timestamp_at(0).timestamp()) // SECONDS_PER_DAY}
                    ).inputFiles()
                )
                == 1
            )
        return len(accessed_paths)

    assert count_accessed_paths(10) == count_accessed_paths(5000)


@pytest.mark.parametrize("hint", [None, "", "1"])
def test_commit_is_recovered_after_crash_before_manifest_write(spark, tmp_path, hint):
    table = KeyedFolderTable(spark, str(tmp_path), TICKS)
    for price in (1.0, 2.0):
        table.upsert(
            make_archive_df(
                [make_tick(0, price), make_tick(int(price) * SECONDS_PER_DAY, price)]
            )
        )
    for metadata_file in ("commit=2/_live.json", "_newest"):
        (tmp_path / metadata_file).unlink()
    if hint is not None:
        (tmp_path / "_newest").write_text(hint)
    table.upsert(make_archive_df([make_tick(1, 3.0)]))
    assert values(table.read(), "price") == [1.0, 2.0, 2.0, 3.0]


def test_inactive_day_partition_is_compacted(spark, tmp_path):
    table = KeyedFolderTable(spark, str(tmp_path), TICKS, compact_every=3)
    for day in (0, 0, 1, 2, 3):
        table.upsert(make_archive_df([make_tick(day * SECONDS_PER_DAY, 1.0)]))
    assert "Exchange" not in physical_plan(table.read())


def test_commit_without_success_marker_is_ignored(spark, tmp_path):
    table = KeyedFolderTable(spark, str(tmp_path), TICKS)
    for price in (1.0, 2.0):
        table.upsert(make_archive_df([make_tick(0, price)]))
    (tmp_path / "commit=2/kind=upsert/_SUCCESS").unlink()
    assert values(table.read(), "price") == [1.0]
    table.upsert(make_archive_df([make_tick(1, 3.0)]))
    assert values(table.read(), "price") == [1.0, 3.0]


def test_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = KeyedFolderTable(spark, str(tmp_path), TICKS)
    table.upsert(make_archive_df([make_tick(0, NAN)]))
    snapshot_df = table.read()
    table.upsert(make_archive_df([make_tick(0, 2.0)]))
    assert str(values(snapshot_df, "price")) == "[nan]"


def test_compaction_avoids_merge_on_read_and_supersedes_old_commits(spark, tmp_path):
    table = KeyedFolderTable(spark, str(tmp_path), TICKS, compact_every=3)
    table.upsert(make_archive_df([make_tick(0, 1.0), make_tick(SECONDS_PER_DAY, 1.0)]))
    table.upsert(make_archive_df([make_tick(SECONDS_PER_DAY, 2.0)]))
    assert "Exchange" in physical_plan(table.read())
    assert table.superseded_commits() == []

    table.upsert(make_archive_df([make_tick(SECONDS_PER_DAY + 1, 3.0)]))
    assert "Exchange" not in physical_plan(table.read())
    for commit_dir in table.superseded_commits():
        shutil.rmtree(urlparse(commit_dir).path)
    assert sorted(entry.name for entry in tmp_path.glob("commit=*")) == [
        "commit=1",
        "commit=4",
    ]
    assert values(table.read(), "price") == [1.0, 2.0, 3.0]


def test_table_path_may_contain_partition_and_glob_syntax(spark, tmp_path):
    table = KeyedFolderTable(
        spark, str(tmp_path / "commit=9" / "my [new] table"), TICKS
    )
    for price in (2.0, 1.0):
        table.upsert(make_archive_df([make_tick(0, price)]))
    assert values(table.read(), "price") == [1.0]


def test_layout_requires_partition_time_column_in_key():
    with pytest.raises(ValueError):
        TableLayout("id int, seen timestamp", key=("id",), time="seen")


def test_batch_log_append_is_idempotent_after_failure(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), "price double")
    ticks = [make_tick(0, 1.0), make_tick(1, 2.0)]
    with pytest.raises(Exception, match="lost"):
        batch_log.append(make_failing_df(2.0, ticks), batch_id=0)
    assert batch_log.read().isEmpty()
    for batch_id in (0, 0, 1):
        batch_log.append(make_archive_df(ticks), batch_id)
    assert values(batch_log.read()) == [(0, 1.0), (0, 2.0), (1, 1.0), (1, 2.0)]


def test_database_append_creates_table_then_appends(database):
    table = AppendDatabaseTable(database, "historical_gdp_cpi_data")
    row = ("2024", 5000.0, "US", None)
    for _ in range(2):
        table.append(
            make_df(
                "date string, value double, country string, indicator string", [row]
            )
        )
    assert values(table.read()) == [row, row]


def test_database_upsert_tolerates_task_retry_and_drops_staging_table(database):
    table = KeyedDatabaseTable(database, "ticks", TICKS)
    duplicate_ticks = [make_tick(0, 1.0)] * 2
    table.upsert_unique(make_archive_df(duplicate_ticks))
    assert table.read().count() == 1
    user_tables_df = database.read("SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert values(user_tables_df, "TABLENAME") == ["TICKS"]


def test_database_upsert_stores_long_symbols_and_quarantines_oversized_ones(database):
    table = KeyedDatabaseTable(database, "ticks", TICKS)
    symbols = ["S" * 300, "T" * 700, "U" * 9000]
    table.upsert(
        make_archive_df([make_tick(0, 1.0, symbol=symbol) for symbol in symbols])
    )
    assert values(table.read(), "symbol") == symbols[:2]
    [rejected_row] = values(table.rejects.read(), "rejected_row")
    assert json.loads(rejected_row)["symbol"] == symbols[2]


def test_postgresql_uses_text_columns_and_accepts_only_indexable_rows(spark):
    table = KeyedDatabaseTable(
        Database(spark, "jdbc:postgresql://unused/"), "ticks", TICKS
    )
    assert '"symbol" TEXT' in table.create_statement("ticks")
    ticks = [
        make_tick(0, 1.0, symbol=symbol) for symbol in ("S" * 2000, "T" * 9000, "U\0")
    ]
    valid_df = make_archive_df([*ticks, make_tick(0, 1.0, zone_name="Z" * 9000)]).where(
        table.fits()
    )
    assert values(valid_df, "symbol") == ["S" * 2000, "^A"]


def test_keyed_database_table_is_read_in_parallel(database):
    table = KeyedDatabaseTable(database, "ticks", TICKS)
    table.upsert(
        make_archive_df([make_tick(day * SECONDS_PER_DAY, 1.0) for day in range(10)])
    )
    partition_sizes_df = table.read().groupBy(F.spark_partition_id()).count()
    assert values(partition_sizes_df, "count") == [5, 5]


@pytest.mark.parametrize("version, first_note", [((), 1.0), (("major", "minor"), 0.0)])
def test_postgresql_on_conflict_statement_upserts_in_duckdb(spark, version, first_note):
    layout = replace(VERSIONED_LAYOUT, version=version)
    table = KeyedDatabaseTable(
        Database(spark, "jdbc:postgresql://unused/"), "notes", layout
    )
    with duckdb.connect() as connection:
        connection.execute(f"""
            CREATE TABLE notes ({layout.ddl}, UNIQUE (id));
            CREATE TABLE staging ({layout.ddl});
            INSERT INTO notes VALUES (0, 5, 5, 0), (1, 5, 5, 0);
            INSERT INTO staging VALUES (0, 5, 4, 1), (1, 5, 6, NULL), (2, 0, 0, 1), (2, 0, 0, 1);
        """)
        connection.execute(table.on_conflict_statement("staging"))
        notes = connection.sql("SELECT id, note FROM notes ORDER BY id").fetchall()
    assert notes == [(0, first_note), (1, None), (2, 1.0)]


def test_repr_omits_credentials(spark):
    # Dummy password, used only in this test.
    database = Database(spark, "jdbc:derby:x;password=made-up", {"password": "made-up"})
    assert "made-up" not in repr(AppendDatabaseTable(database, "history"))
