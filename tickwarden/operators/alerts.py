"""Build alerts from detector verdicts and rate-limit the resulting notifications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import SECONDS_PER_DAY, period_number
from tickwarden.functions.text import format_alert
from tickwarden.operators.ordered import propagate_block_states

_NEVER_SENT_SECOND = -(2**62)


def build_alerts(verdicts: DataFrame) -> DataFrame:
    """Return an alert with a formatted message for each flagged row of ``verdicts``."""
    flagged = verdicts.where("is_anomaly")
    return flagged.select(
        "symbol", "timestamp", "price", format_alert().alias("message")
    )


def compute_alert_changes(verdicts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``alerts`` for newer ``verdicts``, which must have unique keys.

    A flagged verdict creates or replaces the alert for its key, and a normal verdict withdraws it.
    """
    active_alerts = filter_active_alerts(alerts).select(
        "symbol", "timestamp", F.struct("*").alias("raised")
    )
    is_anomaly = F.col("is_anomaly")
    return (
        verdicts.join(active_alerts, ["timestamp", "symbol"], "left")
        .where(is_anomaly | F.isnotnull("raised"))
        .select(
            "symbol",
            "timestamp",
            F.when(is_anomaly, F.col("price"))
            .otherwise(F.col("raised.price"))
            .alias("price"),
            F.when(is_anomaly, format_alert())
            .otherwise(F.col("raised.message"))
            .alias("message"),
            (~is_anomaly).alias("withdrawn"),
        )
    )


def filter_active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have not been withdrawn."""
    return alerts.where(~F.col("withdrawn")).drop("withdrawn")


def with_cooldown(
    flagged: DataFrame, prior_notifications: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Emit a notification for a flagged tick only if its symbol's cooldown has elapsed.

    Args:
        flagged: New flagged ticks.
        prior_notifications: Previous output of this function whose cooldown may overlap
            ``flagged``. Ticks already counted there are ignored, so replays are idempotent.
        cooldown_seconds: Minimum time between notifications. Suppressed ticks do not extend it.

    Returns:
        The prior and new notifications. ``held_back`` is the number of ticks suppressed during
        each one's cooldown, up to the ``counted_through`` timestamp.
    """
    high_water_marks = prior_notifications.groupBy("symbol").agg(
        F.max("counted_through").alias("counted_through")
    )
    new_ticks = (
        flagged.join(high_water_marks, "symbol", "left")
        .where(F.coalesce(F.col("quote_time") > F.col("counted_through"), F.lit(True)))
        .withColumns({"held_back": F.lit(0), "counted_through": F.col("quote_time")})
    )
    second = F.unix_seconds("quote_time").alias("second")
    day = period_number("quote_time", SECONDS_PER_DAY).alias("day")
    candidates = _merge_notifications(
        new_ticks.unionByName(prior_notifications), day, second
    )

    send_times = _compute_send_times(candidates, cooldown_seconds)
    day_window = Window.partitionBy("symbol", "day").orderBy("second")
    assigned = (
        candidates.unionByName(send_times, allowMissingColumns=True)
        .withColumn("sent_at", F.max("sent_at").over(day_window))
        .where(F.col("tick_id").isNotNull())
    )
    return _merge_notifications(assigned, F.col("sent_at")).drop("sent_at")


def _merge_notifications(notifications: DataFrame, *group_cols: Column) -> DataFrame:
    """Keep the earliest notification per symbol and group, counting the rest as suppressed."""
    sort_key = F.struct("quote_time", "tick_id")
    return notifications.groupBy("symbol", *group_cols).agg(
        *[
            F.min_by(name, sort_key).alias(name)
            for name in ("tick_id", "quote_time", "price")
        ],
        (F.sum(F.col("held_back") + 1) - 1).alias("held_back"),
        F.max("counted_through").alias("counted_through"),
    )


def _compute_send_times(candidates: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Return send times in epoch seconds per symbol and day, plus the last one before that day.

    Each send decision depends on the previous one. However, a cooldown carried over from the prior
    day expires early, leaving only a few possible first send times. Each day precomputes its last
    send time for each of them, and only those outcomes are chained across days.
    """

    def update_last_sent(last_sent: Column, second: Column) -> Column:
        return F.when(second >= last_sent + cooldown_seconds, second).otherwise(
            last_sent
        )

    def compute_outcome(first_sent: Column) -> Column:
        last_sent = F.aggregate("seconds", first_sent, update_last_sent)
        return F.struct(first_sent.alias("first_sent"), last_sent.alias("last_sent"))

    def advance_state(last_sent: Column, day: Column) -> Column:
        eligible = F.filter(
            day["outcomes"],
            lambda outcome: outcome["first_sent"] >= last_sent + cooldown_seconds,
        )
        return F.coalesce(F.get(eligible, 0)["last_sent"], last_sent)

    def append_if_due(send_times: Column, second: Column) -> Column:
        is_due = second >= F.element_at(send_times, -1) + cooldown_seconds
        return F.when(is_due, F.concat(send_times, F.array(second))).otherwise(
            send_times
        )

    days = candidates.groupBy("symbol", "day").agg(
        F.sort_array(F.collect_list("second")).alias("seconds")
    )
    early_seconds = F.filter(
        "seconds",
        lambda second: second < F.col("day") * SECONDS_PER_DAY + cooldown_seconds,
    )
    first_send_candidates = F.slice("seconds", 1, F.size(early_seconds) + 1)
    outcomes = days.select(
        "symbol",
        "day",
        F.transform(first_send_candidates, compute_outcome).alias("outcomes"),
    )
    incoming_states = propagate_block_states(
        outcomes, "symbol", "day", F.lit(_NEVER_SENT_SECOND), advance_state
    )
    sent_at = F.explode(F.aggregate("seconds", F.array("incoming"), append_if_due))
    return (
        days.join(incoming_states, ["symbol", "day"])
        .select("symbol", "day", sent_at.alias("sent_at"))
        .withColumn("second", F.col("sent_at"))
    )
