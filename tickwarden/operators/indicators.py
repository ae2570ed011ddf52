"""Transform raw statistics API responses into yearly observations."""

import math
from dataclasses import replace
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.documents import parse_records_after_header
from tickwarden.functions.numbers import is_finite
from tickwarden.functions.text import format_fetch_failure
from tickwarden.operators.ordered import (
    SlicedOrder,
    sample_split_points,
    first_in_run,
    greatest_per_key,
    previous,
    row_number,
)
from tickwarden.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from tickwarden.settings import DEFAULT_YEARS, YearRange
from tickwarden.sources.schemas import OBSERVATION
from tickwarden.storage import materialize

SERIES = ("country", "indicator_id")
OBSERVATION_KEY = (*SERIES, "year")
FETCH_ORDER = ("fetched_at", "response_id")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses with a JSON array of at least two elements, and parse ``entries``.

    A valid response can have no entries, which is how the API reports a series with no data.
    """
    first_page = F.slice(parse_records_after_header(F.col("body"), OBSERVATION), 1, 1)
    ok_responses = responses.where(F.col("status_code") == HTTPStatus.OK)
    return ok_responses.select(
        *SERIES, *FETCH_ORDER, F.explode(first_page).alias("entries")
    )


def extract_observations(
    valid_responses: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Extract the entries that have a finite value and a year in range.

    Expects the output of ``filter_valid_responses``. Country and indicator come from the request,
    not the response body.
    """
    entry = F.col("entry")
    year = entry["date"].try_cast("int").alias("year")
    return (
        valid_responses.select(
            *SERIES, *FETCH_ORDER, F.posexplode("entries").alias("position", "entry")
        )
        .where(_is_observation(entry, years))
        .select(*SERIES, year, "entry.value", *FETCH_ORDER, "position", "entry.date")
    )


def get_latest_values(
    responses: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the most recently fetched value for each country, indicator and year."""
    observations = extract_observations(filter_valid_responses(responses), years)
    latest = greatest_per_key(observations, OBSERVATION_KEY, [*FETCH_ORDER, "position"])
    return latest.select(*OBSERVATION_KEY, "value")


def short_code(indicator_id: Column) -> Column:
    """Return the second dot-separated segment of an indicator ID (e.g. CPI), or null if absent."""
    return F.get(F.split(indicator_id, r"\."), 1)


def build_history_rows(
    valid_responses: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Build history table rows, deduplicating re-ingested responses but keeping all refetches."""
    indicator = short_code(F.col("indicator_id")).alias("indicator")
    deduplicated = valid_responses.dropDuplicates(["response_id", *SERIES])
    return extract_observations(deduplicated, years).select(
        "date", "value", "country", indicator
    )


def build_load_report(
    valid_responses: DataFrame,
    countries: DataFrame,
    catalog: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Count the entries that ``build_history_rows`` appends and drops for each requested pair.

    Country-indicator pairs with no valid response are marked ``failed``, with an error ``message``.
    """
    entries = F.coalesce("entries", F.array())
    appended_count = F.size(
        F.filter(entries, lambda entry: _is_observation(entry, years))
    )
    entry_counts = (
        valid_responses.select(
            "response_id",
            *SERIES,
            appended_count.alias("kept"),
            F.size(entries).alias("all"),
        )
        .distinct()
        .groupBy(*SERIES)
        .agg(
            F.sum("kept").alias("appended"),
            (F.sum("all") - F.sum("kept")).alias("dropped"),
        )
    )
    failed_pairs = find_missing_pairs(valid_responses, countries, catalog).withColumn(
        "message", format_fetch_failure()
    )
    return (
        entry_counts.unionByName(failed_pairs, allowMissingColumns=True)
        .select(
            *entry_counts.columns, F.isnotnull("message").alias("failed"), "message"
        )
        .fillna(0)
    )


def filter_listed(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows whose ``join_key`` value exists in ``lookup``."""
    return df.join(broadcast_if_small(lookup.select(join_key)), join_key, "left_semi")


def filter_requested(
    responses: DataFrame, countries: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Keep responses whose country is in ``countries`` and whose indicator is in ``catalog``."""
    return filter_listed(
        filter_listed(responses, countries, "country"), catalog, "indicator_id"
    )


def find_missing_pairs(
    responses: DataFrame,
    countries: DataFrame,
    catalog: DataFrame,
    block_size: int = 1000,
) -> DataFrame:
    """Return the expected country-indicator pairs that are missing from ``responses``.

    To avoid a full cross join, each indicator's received countries are subtracted from the expected
    countries in blocks of about ``block_size``. Only the missing pairs are exploded into rows.
    """
    num_blocks = max(math.ceil(countries.count() / block_size), 1)
    block = F.pmod(F.hash("country"), F.lit(num_blocks)).alias("block")
    expected = countries.groupBy(block).agg(F.collect_set("country").alias("wanted"))
    received = (
        filter_listed(responses.select(*SERIES), countries, "country")
        .groupBy("indicator_id", block)
        .agg(F.collect_set("country").alias("got"))
    )
    missing = F.array_except("wanted", F.coalesce("got", F.array()))
    return (
        catalog.select(
            "indicator_id", F.explode(F.lit(list(range(num_blocks)))).alias("block")
        )
        .join(received, ["indicator_id", "block"], "left")
        .join(broadcast_if_small(expected, MAX_BROADCAST_ROWS // block_size), "block")
        .select(F.explode(missing).alias("country"), "indicator_id")
    )


def with_attempts(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each pair's fetch attempt count and the time and status of its latest attempt."""
    attempts = responses.groupBy(*SERIES).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status_code", F.struct(*FETCH_ORDER)).alias("last_status"),
    )
    return pairs.join(attempts, list(SERIES), "left").fillna({"attempts": 0})


def build_revision_history(
    responses: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Build an SCD Type 2 history of each observation.

    Each numbered version is valid from its first fetch until the next fetch with a different value.
    """
    observations = (
        extract_observations(filter_valid_responses(responses), years)
        .groupBy(*OBSERVATION_KEY, *FETCH_ORDER)
        .agg(F.max_by("value", "position").alias("value"))
    )
    # Sample split points from the raw responses to avoid parsing; they apply equally to every year.
    response_order = SlicedOrder(SERIES, FETCH_ORDER).balanced(
        sample_split_points(responses)
    )
    observation_order = replace(response_order, keys=OBSERVATION_KEY)
    versions = observation_order.runs(
        observations,
        lambda prev: F.col("value") == prev("value"),
        {"fetched_at": F.min, "response_id": first_in_run, "value": first_in_run},
    )
    numbered_versions = observation_order.scan(
        materialize(versions, "versions"),
        version=row_number(),
        previous_value=previous(F.col("value")),
    )
    return numbered_versions.select(
        *OBSERVATION_KEY,
        F.col("version").cast("int"),
        "value",
        "previous_value",
        F.col("fetched_at").alias("valid_from"),
        F.col("followed_at").alias("valid_to"),
    )


def _is_observation(entry: Column, years: YearRange) -> Column:
    year = F.when(entry["date"].rlike(r"\A[0-9]{4}\z"), entry["date"].try_cast("int"))
    return year.between(years.first, years.last) & is_finite(entry["value"])
