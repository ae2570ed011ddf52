"""Tests for loading indicator responses into tables. The malformed responses are synthetic."""

import json

import pytest

from tests.rows import INFINITY, NAN, timestamp_at, make_df, values
from tickwarden.jobs.indicators import HistoryWriteError, load_history, merge_current
from tickwarden.operators.indicators import find_missing_pairs
from tickwarden.settings import YearRange
from tickwarden.sinks.folders import AppendFolderTable, KeyedFolderTable
from tickwarden.sinks.layouts import CURRENT_INDICATORS
from tickwarden.sources import schemas
from tickwarden.sources.defaults import create_countries_df, create_indicators_df

CPI, GDP = "FP.CPI.TOTL.ZG", "NY.GDP.MKTP.CD"


def make_response_body(*points):
    entries = [
        {"country": {"id": "ZZ"}, "date": date, "value": value}
        for date, value in points
    ]
    return json.dumps([{}, entries])


def make_response_row(body, number=1, country="US", indicator=CPI, status=200):
    return number, country, indicator, timestamp_at(number), status, body


@pytest.fixture
def table(spark, tmp_path):
    return AppendFolderTable(spark, str(tmp_path / "history"))


@pytest.fixture
def load(spark, table, tmp_path):
    """Provide a function that loads responses into ``table`` and returns the load report."""
    report = AppendFolderTable(spark, str(tmp_path / "report"))

    def run_load(*responses, countries=("US",), ids=(CPI,), **options):
        request_dfs = create_countries_df(spark, countries), create_indicators_df(
            spark, ids
        )
        responses_df = make_df(schemas.INDICATOR_RESPONSES, responses)
        load_history(responses_df, *request_dfs, table, report, **options)
        return report.read()

    return run_load


def test_values_are_tagged_with_requested_country_and_indicator(load, table):
    load(
        make_response_row(make_response_body(("2024", 5000), ("2023", 4500))),
        make_response_row(make_response_body(("2024", 1)), country="XX"),
    )
    assert table.read().columns == ["date", "value", "country", "indicator"]
    assert values(table.read()) == [
        ("2023", 4500.0, "US", "CPI"),
        ("2024", 5000.0, "US", "CPI"),
    ]


def test_keeps_only_finite_annual_values_in_year_range(load, table):
    value_cases = [("2010", value) for value in (0, -1, None, NAN, INFINITY, "7", {})]
    date_cases = [
        (date, 5)
        for date in ("2009", "2011", "2012", "2010Q1", " 2010", "2010\n", None)
    ]
    load(
        make_response_row(make_response_body(*value_cases, *date_cases)),
        years=YearRange(2010, 2011),
    )
    assert values(table.read(), "date", "value") == [
        ("2010", -1.0),
        ("2010", 0.0),
        ("2011", 5.0),
    ]


def test_deduplicates_responses_but_appends_refetches_and_later_loads(load, table):
    first = make_response_row(make_response_body(("2020", 1)))
    refetch = make_response_row(make_response_body(("2020", 1)), number=2)
    load(first, first, refetch)
    assert table.read().count() == 2
    load(
        first,
        make_response_row(make_response_body(("2020", 9)), 3, indicator="NODOT"),
        ids=[CPI, "NODOT"],
    )
    assert values(table.read(), "indicator") == [None, "CPI", "CPI", "CPI"]


def test_failed_pairs_are_reported_and_do_not_stop_the_load(load, table):
    bodies = {
        "sound": make_response_body(("2020", 1)),
        "no data": "[{}, null]",
        "empty": "[{}, []]",
        "error": '[{"message": 1}]',
        "html": "<html>",
        "cut": make_response_body(("2020", 1))[:-1],
        "object": '{"a": 1, "b": 2}',
    }
    responses = [make_response_row(body, country=name) for name, body in bodies.items()]
    responses.append(make_response_row(bodies["sound"], country="status", status=500))
    failed = load(*responses, countries=[*bodies, "status", "unasked"]).where("failed")

    assert values(failed, "country") == [
        "cut",
        "error",
        "html",
        "object",
        "status",
        "unasked",
    ]
    assert values(table.read(), "country") == ["sound"]


def test_report_includes_every_pair_regardless_of_failure_count(load):
    first = make_response_row(
        make_response_body(("2020", 1), ("2020", 2), ("1999", 3), ("2021", None))
    )
    responses = [
        first,
        first,
        make_response_row("[{}, [null, 7]]", 2),
        make_response_row("[{}, null]", 3, "DE"),
    ]
    missing_countries = [f"X{i:02}" for i in range(40)]
    assert values(load(*responses, countries=["DE", "US", *missing_countries])) == [
        ("DE", CPI, 0, 0, False, None),
        ("US", CPI, 2, 4, False, None),
        *(
            (code, CPI, 0, 0, True, f"Failed to fetch new data for {code}, {CPI}")
            for code in missing_countries
        ),
    ]


def test_failed_write_raises_history_write_error(load, tmp_path):
    (tmp_path / "history").write_text("a file where the table's folder should be")
    with pytest.raises(HistoryWriteError):
        load(make_response_row(make_response_body(("2020", 1))))


@pytest.mark.parametrize("block_size", [2, 1000])
def test_missing_pairs_are_requested_pairs_without_a_response(spark, block_size):
    all_pairs = [
        (country, indicator) for country in "ABCDEFG" for indicator in (CPI, GDP)
    ]
    fetched_df = make_df(
        "country string, indicator_id string", [*all_pairs[::3], ("Z", CPI), ("A", "Z")]
    )
    request_dfs = create_countries_df(spark, "ABCDEFG"), create_indicators_df(spark)
    assert (
        values(find_missing_pairs(fetched_df.limit(0), *request_dfs, block_size))
        == all_pairs
    )
    missing_df = find_missing_pairs(fetched_df, *request_dfs, block_size)
    assert values(missing_df) == sorted(set(all_pairs) - set(all_pairs[::3]))


def test_upsert_keeps_latest_valid_fetch_regardless_of_load_order(spark, tmp_path):
    current = KeyedFolderTable(spark, str(tmp_path), CURRENT_INDICATORS)
    old = make_response_row(make_response_body(("2020", 1), ("2021", 1)), number=1)
    new = make_response_row(
        make_response_body(("2020", 3), ("2020", 2), ("2021", None)), number=2
    )
    failed = make_response_row(make_response_body(("2020", 9)), number=3, status=500)
    for response in (new, old, failed, old):
        merge_current(make_df(schemas.INDICATOR_RESPONSES, [response]), current)
    assert values(current.read(), "year", "value", "fetched_at") == [
        (2020, 2.0, timestamp_at(2)),
        (2021, 1.0, timestamp_at(1)),
    ]
