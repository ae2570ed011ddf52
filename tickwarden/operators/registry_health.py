"""Reconcile symbols and time zones between the market registry and the quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import is_known_zone
from tickwarden.operators.markets import distinct_listings, explode_registry_entries
from tickwarden.operators.ticks import filter_keyed_ticks


def audit_symbols(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """Find symbols that per-market reports would drop, double-count or have no data for.

    ``finding`` is the first that applies: ``misspelled`` (listed only with different case or
    padding, shown in ``listed_as``), ``unlisted``, ``listed_twice`` or ``never_quoted``.
    """
    tick_counts = (
        filter_keyed_ticks(archive).groupBy("symbol").agg(F.count("*").alias("ticks"))
    )
    entry_counts = (
        explode_registry_entries(markets)
        .groupBy("symbol")
        .agg(F.count("*").alias("entries"))
    )
    normalized_symbol = F.upper(F.trim("symbol")).alias("spelling")
    symbol_lookup = entry_counts.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("listed_as")
    )
    is_unlisted = F.col("entries") == 0
    finding = (
        F.when(is_unlisted & F.col("listed_as").isNotNull(), "misspelled")
        .when(is_unlisted, "unlisted")
        .when(F.col("entries") > 1, "listed_twice")
        .when(F.col("ticks") == 0, "never_quoted")
    )
    return (
        tick_counts.join(entry_counts, "symbol", "full")
        .fillna(0)
        .select("*", normalized_symbol)
        .join(symbol_lookup, "spelling", "left")
        .select(
            "symbol",
            finding.alias("finding"),
            "entries",
            "ticks",
            F.when(is_unlisted, F.col("listed_as")).alias("listed_as"),
        )
        .where(F.col("finding").isNotNull())
    )


def find_timezone_mismatches(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """For each listed symbol, find tick time zones that match none of the markets listing it.

    The detector drops ticks with an unknown time zone. A valid but incorrect zone is worse: it
    shifts the event time by hours and can advance the watermark past all other symbols' quotes.
    """
    listed_zones = distinct_listings(markets).select(
        "symbol", F.col("timezone").alias("zone_name")
    )
    return (
        filter_keyed_ticks(archive)
        .groupBy("symbol", "zone_name")
        .agg(
            F.count("*").alias("ticks"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .join(listed_zones, "symbol", "left_semi")
        .join(listed_zones, ["symbol", "zone_name"], "left_anti")
        .withColumn("is_known", is_known_zone("zone_name").eqNullSafe(True))
    )
