"""Analyses of the current economic indicator values.

Each series has at most one row per year, so window partitions over a full series stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.operators.indicators import OBSERVATION_KEY, SERIES, filter_listed
from tickwarden.settings import DEFAULT_YEARS, YearRange


def yearly_growth(current_values: DataFrame) -> DataFrame:
    """Compute year-over-year growth and five-year CAGR, each null if its base year is missing."""
    series_window = Window.partitionBy(*SERIES).orderBy("year")

    def growth_ratio(lag_years: int) -> Column:
        base = F.max("value").over(series_window.rangeBetween(-lag_years, -lag_years))
        return F.when(base > 0, F.col("value") / base)

    return current_values.select(
        *OBSERVATION_KEY,
        "value",
        (growth_ratio(1) - 1).alias("growth"),
        F.when(F.col("value") > 0, F.pow(growth_ratio(5), 1 / 5) - 1).alias(
            "five_year_growth"
        ),
    )


def fill_gaps(current_values: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Return one row per series and year, linearly interpolating between observations.

    The ``origin`` column marks each value as observed, interpolated or missing.
    """
    year = F.col("year")
    series = current_values.groupBy(*SERIES).agg(
        F.collect_list(F.struct(year, "value")).alias("points")
    )
    nearest_points = {
        "before": F.array_max(F.filter("points", lambda point: point["year"] <= year)),
        "after": F.array_min(F.filter("points", lambda point: point["year"] >= year)),
    }
    before, after = F.col("before"), F.col("after")
    is_observed = before["year"] == year
    fraction = F.try_divide(year - before["year"], after["year"] - before["year"])
    interpolated = before["value"] + fraction * (after["value"] - before["value"])
    origin = F.when(is_observed, "observed").when(
        interpolated.isNotNull(), "interpolated"
    )
    return (
        series.withColumn("year", _explode_years(years))
        .withColumns(nearest_points)
        .select(
            *OBSERVATION_KEY,
            F.when(is_observed, before["value"]).otherwise(interpolated).alias("value"),
            origin.otherwise("missing").alias("origin"),
        )
    )


def top_countries(
    current_values: DataFrame, countries: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` listed countries per indicator and year, with their prior-year rank."""
    rank_window = Window.partitionBy("indicator_id", "year").orderBy(
        F.desc("value"), "country"
    )
    prior_year_window = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(-1, -1)
    return (
        filter_listed(current_values, countries, "country")
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(prior_year_window))
        .where(F.col("place") <= top_n)
        .select("indicator_id", "year", "place", "country", "value", "previous_place")
    )


def linear_trends(
    current_values: DataFrame, target_year: int = 2025, min_years: int = 3
) -> DataFrame:
    """Return each series' least-squares slope, R-squared and forecast for ``target_year``."""
    value = F.col("value")
    year_offset = F.col("year") - target_year
    return (
        current_values.groupBy(*SERIES)
        .agg(
            F.count("*").alias("years"),
            F.regr_slope(value, year_offset).alias("slope"),
            F.regr_intercept(value, year_offset).alias("forecast"),
            F.when(F.min(value) < F.max(value), F.regr_r2(value, year_offset)).alias(
                "r_squared"
            ),
        )
        .where(F.col("years") >= min_years)
    )


def real_gdp_panel(
    current_values: DataFrame,
    countries: DataFrame,
    gdp_id: str,
    cpi_id: str,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return GDP, inflation and real GDP at first-year prices per listed country and year.

    Once inflation after the base year is missing or at most -100%, the price level is null for
    that year and all later years.
    """
    pivoted = current_values.groupBy("country", "year").agg(
        F.max(_indicator_value(gdp_id, "value")).alias("gdp"),
        F.max(_indicator_value(cpi_id, "value")).alias("cpi"),
    )
    cpi = F.col("cpi")
    factor = F.when(F.col("year") == years.first, 1.0).when(cpi > -100, 1 + cpi / 100)
    running_window = Window.partitionBy("country").orderBy("year")
    has_no_gaps = F.bool_and(factor.isNotNull()).over(running_window)
    return (
        countries.select("country", _explode_years(years).alias("year"))
        .join(pivoted, ["country", "year"], "left")
        .withColumn(
            "price_level", F.when(has_no_gaps, F.product(factor).over(running_window))
        )
        .withColumn("real_gdp", F.try_divide("gdp", "price_level"))
    )


def with_latest_figures(
    market_rows: DataFrame,
    current_values: DataFrame,
    countries: DataFrame,
    gdp_id: str,
    cpi_id: str,
) -> DataFrame:
    """Add each country's latest GDP and inflation, joining ``market`` to the country name."""
    agg_exprs = []
    for name, indicator_id in (("gdp", gdp_id), ("cpi", cpi_id)):
        year = _indicator_value(indicator_id, "year")
        agg_exprs += [
            F.max(year).alias(f"{name}_year"),
            F.max_by("value", year).alias(name),
        ]
    latest = current_values.groupBy("country").agg(*agg_exprs)
    country_lookup = countries.select(F.col("country_name").alias("market"), "country")
    matched = country_lookup.join(market_rows, "market")
    return matched.join(latest, "country", "left").select(
        *matched.columns, *latest.columns[1:]
    )


def _explode_years(years: YearRange) -> Column:
    return F.explode(F.sequence(F.lit(years.first), F.lit(years.last)))


def _indicator_value(indicator_id: str, column: str) -> Column:
    return F.when(F.col("indicator_id") == indicator_id, F.col(column))
