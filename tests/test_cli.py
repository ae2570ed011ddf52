"""End-to-end tests for the CLI subcommands, from argument parsing to written output."""

import shlex

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    NOON,
    make_constant_price_ticks,
    make_quote_response,
    write_landing_file,
    make_quote,
    make_tick,
    values,
)
from tickwarden.cli import main
from tickwarden.functions.clock import SECONDS_PER_DAY
from tickwarden.plans.crosscheck import crosscheck_sql
from tickwarden.plans.indicators import GDP_ID
from tickwarden.sinks.folders import KeyedFolderTable
from tickwarden.sinks.layouts import CURRENT_INDICATORS, TICK_SCORES
from tickwarden.sources import schemas


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    """Return a CLI runner that expands ``{here}`` to a temp directory and ``{odd}`` to the edge-case tables."""
    dirs = {"here": shlex.quote(str(tmp_path)), "odd": shlex.quote(odd_dir)}
    return lambda command_line: main(shlex.split(command_line.format_map(dirs)), spark)


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads all Parquet files under ``{here}/out``."""
    return lambda: spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "out")
    )


@pytest.fixture
def one_spike(run, tmp_path):
    """Archive ten constant-price ticks, a spike and two more ticks, then replay them to a topic."""
    ticks = [
        *make_constant_price_ticks(0),
        make_tick(30, 200.0),
        make_tick(900, 100.0),
        make_tick(0, 1.0, symbol=None),
    ]
    write_landing_file(tmp_path / "archive", schemas.TICK_ARCHIVE, ticks)
    write_landing_file(
        tmp_path / "labels",
        schemas.TICK_LABELS,
        [(tick.tick_id, False) for tick in ticks[:9]],
    )
    write_landing_file(
        tmp_path / "markets", schemas.MARKETS, [("Testland", "UTC", 9, 17, ["^A"])]
    )
    run("replay --archive {here}/archive --topic {here}/topic")


DRAIN_ARGS = "--checkpoint {here}/checkpoint --mode drain"
TOPIC = "--topic {here}/topic"
ARCHIVE = "--archive {here}/archive"
TABLE = "--table {here}/out"
OUTPUT = "--output {here}/out"


@pytest.mark.usefixtures("one_spike")
@pytest.mark.parametrize(
    "command, options, rows",
    [
        ("detect", [TOPIC, DRAIN_ARGS, TABLE], 12),
        ("alert", [TOPIC, DRAIN_ARGS, TABLE], 1),
        ("alert", [TOPIC, DRAIN_ARGS, TABLE, "--threshold 0.1"], 11),
        ("window-stats", [TOPIC, DRAIN_ARGS, OUTPUT, "--window-seconds 120"], 4),
        ("deduplicate", [TOPIC, DRAIN_ARGS, OUTPUT], 12),
        ("board", [TOPIC, DRAIN_ARGS, TABLE], 1),
        ("audit", [ARCHIVE, DRAIN_ARGS, OUTPUT], 60),
        ("notify", [ARCHIVE, DRAIN_ARGS, TABLE, "--threshold 0.1 --pause 5"], 3),
        (
            "watch",
            [ARCHIVE, DRAIN_ARGS, TABLE, "--markets {here}/markets --patience 20"],
            2,
        ),
        ("extract", [TOPIC, TABLE], 12),
        ("quarantine", [TOPIC, TABLE], 1),
    ],
)
def test_command_writes_expected_row_count(run, written, command, options, rows):
    run(" ".join([command, *options]))
    assert written().count() == rows


@pytest.mark.usefixtures("one_spike")
def test_classify_flags_spike_with_trained_model(run, written):
    run(f"learn {ARCHIVE} --labels {{here}}/labels --models {{here}}/models")
    run(f"classify {TOPIC} {DRAIN_ARGS} {TABLE} --models {{here}}/models")
    assert values(written().where("is_anomaly"), "price") == [200.0]


@pytest.mark.usefixtures("one_spike")
def test_prices_reads_backfilled_table(run, written):
    run(f"backfill {ARCHIVE} --table {{here}}/verdicts")
    filter_args = "--between 2025-01-15T12:00:09 2025-01-15T13:00:30+01:00 --only-markets Testland"
    run(
        f"prices --table {{here}}/verdicts --markets {{here}}/markets {filter_args} {OUTPUT}"
    )
    assert values(written(), "price") == [100.0, 200.0]


@pytest.mark.parametrize("command", ["prices", "flags"])
def test_reading_stored_flags_prunes_day_partitions(run, written, tmp_path, command):
    ticks = [
        *make_constant_price_ticks(0),
        make_tick(30, 200.0),
        make_tick(SECONDS_PER_DAY, 1.0),
    ]
    write_landing_file(tmp_path / "archive", schemas.TICK_ARCHIVE, ticks)
    write_landing_file(
        tmp_path / "markets", schemas.MARKETS, [("Testland", "UTC", 9, 17, ["^A"])]
    )
    run(f"replay {ARCHIVE} {TOPIC}")
    run(f"detect {TOPIC} {DRAIN_ARGS} --table {{here}}/verdicts")
    # Corrupt the next day's files so the read fails unless that partition is pruned.
    for file in max(tmp_path.glob("verdicts/*/*/epoch_day=*")).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    filter_args = "--between 2025-01-15 2025-01-15T23:59 --flagged-only"
    run(
        f"{command} --table {{here}}/verdicts --markets {{here}}/markets {filter_args} {OUTPUT}"
    )
    assert values(written(), "market", "price", "is_anomaly") == [
        ("Testland", 200.0, True)
    ]


@pytest.mark.usefixtures("one_spike")
def test_compact_prints_expirable_commits(run, capsys):
    for _ in range(2):
        run(f"backfill {ARCHIVE} {TABLE}")
    run(f"compact {TABLE} --layout verdicts")
    printed_paths = capsys.readouterr().out.split()
    assert [path.rpartition("/")[2] for path in printed_paths] == [
        "commit=1",
        "commit=2",
    ]


def test_publish_writes_poll_response_to_topic(run, written, tmp_path):
    response = make_quote_response(make_quote(make_tick(0, 1.0)))
    write_landing_file(
        tmp_path / "polls", schemas.QUOTE_POLLS, [(1, "^GDAXI", NOON, 200, response)]
    )
    run(f"publish --polls {{here}}/polls {DRAIN_ARGS} --topic {{here}}/out")
    assert values(written(), "payload") == [response.encode()]


def test_load_indicators_filters_by_series_and_year(run, written):
    extra_args = f"--countries WE --indicators {GDP_ID} --years 2010 2011 --report {{here}}/report"
    run(
        f"load-indicators --responses {{odd}}/indicator_responses.parquet {extra_args} {TABLE}"
    )
    assert set(values(written().drop("value"))) == {
        ("2010", "WE", "GDP"),
        ("2011", "WE", "GDP"),
    }


def test_merge_indicators_matches_sql(spark, run, tmp_path, odd_dir):
    run(f"merge-indicators --responses {{odd}}/indicator_responses.parquet {TABLE}")
    expected = run_sql(odd_dir, crosscheck_sql("indicator_history_merge"))
    current_df = KeyedFolderTable(
        spark, str(tmp_path / "out"), CURRENT_INDICATORS
    ).read()
    assert_same_rows(current_df.select(*expected.column_names), expected)


def test_named_query_output_matches_sql(run, written, odd_dir):
    run(f"query topic_offset_gaps --data {{odd}} {OUTPUT}")
    assert_same_rows(written(), run_sql(odd_dir, crosscheck_sql("topic_offset_gaps")))


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query nonsense --data {odd}")
