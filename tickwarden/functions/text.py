"""Formatters for alerts and audit lines, including their numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.binding import let

# Downstream log parsers depend on these exact formats.
ALERT_FORMAT = "Anomaly detected: %s at %s with price %s"
FAILURE_FORMAT = "Failed to fetch new data for %s, %s"
AUDIT_FORMAT = "Symbol: %s, Price: %s, Timestamp: %s, Timestamp UTC: %s, Percent Change: %s, Is Anomaly: %s"

_AUDIT_TICK, _AUDIT_FLAG = AUDIT_FORMAT.rsplit(", ", 1)
_DOUBLE_DIGITS = 17


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format ``instant`` in UTC with second precision, e.g. ``2025-03-01 12:00:00``."""
    since_epoch = F.expr("INTERVAL 1 SECOND") * F.unix_seconds(instant)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def plain_decimal(value: Column) -> Column:
    """Format a finite ``value`` as its shortest round-trip decimal, e.g. ``0.0005`` or ``70.0``."""

    def to_fixed_point(text: Column) -> Column:
        expanded = let(_shortest_scientific(F.abs(value)), _expand_exponent)
        sign = F.when(value < 0, "-").otherwise("")
        return F.when(text.contains("E"), F.concat(sign, expanded)).otherwise(text)

    return let(value.cast("string"), to_fixed_point)


def format_alert() -> Column:
    """Format an alert message from the ``symbol``, ``timestamp`` and ``price`` columns."""
    return _format_template(
        ALERT_FORMAT,
        F.col("symbol"),
        format_utc_timestamp("timestamp"),
        plain_decimal(F.col("price")),
    )


def format_fetch_failure() -> Column:
    """Format the error message for a ``country`` and ``indicator_id`` with no valid response."""
    return _format_template(FAILURE_FORMAT, F.col("country"), F.col("indicator_id"))


def format_audit_prefix() -> Column:
    """Format the audit line up to the anomaly flag. All verdicts for a tick share this prefix."""
    return _format_template(
        _AUDIT_TICK,
        F.col("symbol"),
        plain_decimal(F.col("price")),
        format_utc_timestamp("timestamp"),
        format_utc_timestamp("timestamp_utc"),
        plain_decimal(F.col("percent_change")),
    )


def format_audit_line(prefix: Column, is_anomaly: Column) -> Column:
    """Append the anomaly flag to a ``prefix`` built by ``format_audit_prefix``."""
    return _format_template(
        f"%s, {_AUDIT_FLAG}", prefix, F.when(is_anomaly, "True").otherwise("False")
    )


def _format_template(template: str, *values: Column) -> Column:
    """Substitute ``values`` for the ``%s`` placeholders, rendering null as ``None``."""
    prefix, *literals = template.split("%s")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [F.coalesce(value, F.lit("None")), F.lit(literal)]
    return F.concat(*parts)


def _shortest_scientific(magnitude: Column) -> Column:
    def refine_precision(text: Column, precision: Column) -> Column:
        candidate = F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), magnitude
        )
        return F.when(text.cast("double") == magnitude, text).otherwise(candidate)

    precisions = F.sequence(F.lit(0), F.lit(_DOUBLE_DIGITS - 1))
    return F.aggregate(precisions, F.lit(None).cast("string"), refine_precision)


def _expand_exponent(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), integer_digits + 1), "0")
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -integer_digits), digits)
    with_point = F.overlay(padded, F.lit("."), integer_digits + 1, 0)
    return F.when(integer_digits <= 0, below_one).otherwise(with_point)
