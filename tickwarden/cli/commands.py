"""CLI subcommands. Each builds a job's sources and sinks from the options, then runs the job."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwarden.cli import options as given
from tickwarden.jobs import indicators, ticks, verdicts
from tickwarden.learning.classifier import ModelStore, train
from tickwarden.operators.panels import price_series
from tickwarden.plans.catalog import PLANS
from tickwarden.sinks import layouts
from tickwarden.sinks.folders import KeyedFolderTable
from tickwarden.sources import defaults, schemas
from tickwarden.sources.streams import FolderSource
from tickwarden.streaming import alerts, detector, feed, learned, quotes, silence


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish each raw quote response to the topic if its market was open."""
    run = given.build_stream_run(spark, options)
    markets_df = given.markets(spark, options)
    _await_any_termination(
        feed.start_feed(run, _polls_source(options), markets_df, given.topic(options))
    )


def detect(spark: SparkSession, options: Namespace) -> None:
    """Detect anomalies in the topic's quotes and upsert the scores."""
    run = given.build_stream_run(spark, options)
    topic = given.topic(options)
    table = given.build_keyed_table(spark, options, layouts.TICK_SCORES)
    _await_any_termination(
        detector.start_detector(
            run, topic, table, given.build_detector_settings(options)
        )
    )


def publish_and_detect(spark: SparkSession, options: Namespace) -> None:
    """Run publish and detect together."""
    streaming_queries = feed.start_feed_and_detector(
        given.build_stream_run(spark, options),
        _polls_source(options),
        given.markets(spark, options),
        given.topic(options),
        given.build_keyed_table(spark, options, layouts.TICK_SCORES),
        given.build_detector_settings(options),
    )
    _await_any_termination(*streaming_queries)


def alert(spark: SparkSession, options: Namespace) -> None:
    """Maintain an alerts table for the topic's quotes that are currently flagged as anomalies."""
    run = given.build_stream_run(spark, options)
    table = given.build_keyed_table(spark, options, layouts.ALERTS)
    _await_any_termination(
        alerts.start_alerts(
            run, given.topic(options), table, given.build_detector_settings(options)
        )
    )


def window_stats(spark: SparkSession, options: Namespace) -> None:
    """Append each symbol's mean and standard deviation as windows over the topic close."""
    run = given.build_stream_run(spark, options)
    topic = given.topic(options)
    _await_any_termination(
        detector.start_window_stats(
            run, topic, options.output, given.build_detector_settings(options)
        )
    )


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the topic's quotes and append them to the output table."""
    run = given.build_stream_run(spark, options)
    table = KeyedFolderTable(spark, options.output, layouts.DISTINCT_QUOTES)
    _await_any_termination(
        quotes.start_distinct_quotes(run, given.topic(options), table)
    )


def board(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of the latest price for each symbol in the topic."""
    table = given.build_keyed_table(spark, options, layouts.LATEST_QUOTES)
    _await_any_termination(
        quotes.start_latest_quotes(
            given.build_stream_run(spark, options), given.topic(options), table
        )
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """Write every score for incoming ticks to the audit log, including provisional scores."""
    run = given.build_stream_run(spark, options)
    audit_log = alerts.get_audit_log(spark, options.output)
    _await_any_termination(
        alerts.start_audit(
            run,
            _archive_source(options),
            audit_log,
            given.build_detector_settings(options),
        )
    )


def notify(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of tick anomaly notifications, at most one per symbol per cooldown period."""
    run = given.build_stream_run(spark, options)
    settings = given.build_detector_settings(options)
    table = given.build_keyed_table(spark, options, layouts.NOTIFICATIONS)
    _await_any_termination(
        alerts.start_notifications(
            run, _archive_source(options), table, settings, options.pause
        )
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of feed gaps, where a symbol's ticks stop arriving during market hours."""
    gap_query = silence.start_gap_monitor(
        given.build_stream_run(spark, options),
        _archive_source(options),
        given.markets(spark, options),
        given.build_keyed_table(spark, options, layouts.FEED_GAPS),
        options.patience,
        wall_clock=options.wall_clock,
    )
    _await_any_termination(gap_query)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Score the tick archive in batch and upsert the results."""
    table = given.build_keyed_table(spark, options, layouts.TICK_SCORES)
    verdicts.backfill(
        _archive_source(options).read(spark),
        table,
        given.build_detector_settings(options),
    )


def replay(spark: SparkSession, options: Namespace) -> None:
    """Publish the tick archive to the topic as quote messages."""
    ticks.replay_archive(_archive_source(options).read(spark), given.topic(options))


def extract(spark: SparkSession, options: Namespace) -> None:
    """Append the topic's valid quotes to a table of typed ticks."""
    ticks.extract_ticks(
        given.topic(options).read(spark), given.build_append_table(spark, options)
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Append the topic's invalid messages and quotes to a table, with the rejection reason."""
    ticks.quarantine_rejects(
        given.topic(options).read(spark), given.build_append_table(spark, options)
    )


def learn(spark: SparkSession, options: Namespace) -> None:
    """Train the anomaly classifier on the labelled archive and save it as the latest version."""
    labels_df = FolderSource(options.labels, schemas.TICK_LABELS).read(spark)
    archive_df = _archive_source(options).read(spark)
    ModelStore(spark, options.models).save(
        train(archive_df, archive_df.join(labels_df, "tick_id"))
    )


def classify(spark: SparkSession, options: Namespace) -> None:
    """Score the topic's quotes with the latest classifier and upsert the predictions."""
    run = given.build_stream_run(spark, options)
    model_store = ModelStore(spark, options.models)
    table = given.build_keyed_table(spark, options, layouts.MODEL_SCORES)
    event_time_limits = options.lateness_seconds, options.max_lead_seconds
    _await_any_termination(
        learned.start_model_scoring(
            run, given.topic(options), model_store, table, *event_time_limits
        )
    )


def load_indicators(spark: SparkSession, options: Namespace) -> None:
    """Append yearly values from raw responses to the history table and report on each series."""
    indicators.load_history(
        _responses_source(options).read(spark),
        *given.load_countries_and_indicators(spark, options),
        given.build_append_table(spark, options),
        given.build_report_table(spark, options),
        given.years(options),
    )


def merge_indicators(spark: SparkSession, options: Namespace) -> None:
    """Merge raw indicator responses into a table with one current value per series and year."""
    table = given.build_keyed_table(spark, options, layouts.CURRENT_INDICATORS)
    indicators.merge_current(
        _responses_source(options).read(spark), table, given.years(options)
    )


def prices(spark: SparkSession, options: Namespace) -> None:
    """Read the selected markets' prices and anomaly flags from the score table, in local time."""
    table = given.build_keyed_table(spark, options, layouts.TICK_SCORES)
    prices_df = price_series(
        verdicts.scan_verdicts(table, options.between, options.flagged_only),
        given.markets(spark, options),
        *options.between,
        options.only_markets,
        options.only_symbols,
        time="timestamp",
    )
    _write_or_show(prices_df, options)


def flags(spark: SparkSession, options: Namespace) -> None:
    """Read stored detector results by market, including unlisted symbols, without rescoring."""
    scores_df = verdicts.read_verdicts(
        given.build_keyed_table(spark, options, layouts.TICK_SCORES),
        given.markets(spark, options),
        options.only_markets,
        options.only_symbols,
        options.between,
        options.flagged_only,
    )
    _write_or_show(scores_df, options)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a keyed folder table and print the superseded commit folders eligible for cleanup."""
    table = KeyedFolderTable(
        spark, options.table, layouts.LAYOUTS_BY_NAME[options.layout]
    )
    table.compact()
    for commit_dir in table.superseded_commits():
        print(commit_dir)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a folder of raw tables."""
    _write_or_show(PLANS[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _polls_source(options: Namespace) -> FolderSource:
    return given.build_folder_source(options, options.polls, schemas.QUOTE_POLLS)


def _archive_source(options: Namespace) -> FolderSource:
    return given.build_folder_source(options, options.archive, schemas.TICK_ARCHIVE)


def _responses_source(options: Namespace) -> FolderSource:
    return FolderSource(options.responses, schemas.INDICATOR_RESPONSES, spread=True)


def _await_any_termination(*streams: StreamingQuery) -> None:
    """Block until any streaming query terminates, then stop the others and propagate any failure."""
    try:
        while not any(stream.awaitTermination(timeout=1) for stream in streams):
            continue
    finally:
        for stream in streams:
            stream.stop()


_POLLS_OPTION = given.folder_option("--polls", "landed answers of the quote service")
_ARCHIVE_OPTION = given.folder_option("--archive", "flat ticks as they arrived")
_RESPONSES_OPTION = given.folder_option(
    "--responses", "landed answers of the statistics service"
)
_MODELS_OPTION = given.folder_option("--models", "the versions of the classifier")
_REQUIRED_OUTPUT_OPTION = given.folder_option("--output", "where the result goes")
_OPTIONAL_OUTPUT_OPTION = given.option(
    "--output",
    metavar="FOLDER",
    help="write all rows as Parquet instead of showing the first",
)
_VERDICT_TABLE_OPTIONS = given.add_table(defaults.SCORE_TABLE)
_TOPIC_STREAM_OPTIONS = (given.add_topic, given.add_run)
_ARCHIVE_STREAM_OPTIONS = (_ARCHIVE_OPTION, given.add_run)

COMMANDS = {
    publish: (_POLLS_OPTION, given.add_markets, *_TOPIC_STREAM_OPTIONS),
    detect: (*_TOPIC_STREAM_OPTIONS, _VERDICT_TABLE_OPTIONS, given.add_detector),
    publish_and_detect: (
        _POLLS_OPTION,
        given.add_markets,
        *_TOPIC_STREAM_OPTIONS,
        _VERDICT_TABLE_OPTIONS,
        given.add_detector,
    ),
    alert: (*_TOPIC_STREAM_OPTIONS, given.add_table("alerts"), given.add_detector),
    window_stats: (*_TOPIC_STREAM_OPTIONS, _REQUIRED_OUTPUT_OPTION, given.add_detector),
    deduplicate: (*_TOPIC_STREAM_OPTIONS, _REQUIRED_OUTPUT_OPTION),
    board: (*_TOPIC_STREAM_OPTIONS, given.add_table("quote_board")),
    audit: (*_ARCHIVE_STREAM_OPTIONS, _REQUIRED_OUTPUT_OPTION, given.add_detector),
    notify: (
        *_ARCHIVE_STREAM_OPTIONS,
        given.add_table("notifications"),
        given.add_detector,
        given.option(
            "--pause", type=int, default=alerts.COOLDOWN_SECONDS, metavar="SECONDS"
        ),
    ),
    watch: (
        *_ARCHIVE_STREAM_OPTIONS,
        given.add_markets,
        given.add_table("silences"),
        given.option(
            "--patience",
            type=int,
            default=silence.GAP_THRESHOLD_SECONDS,
            metavar="SECONDS",
        ),
        given.option(
            "--wall-clock", action="store_true", help="also alert if no symbol arrives"
        ),
    ),
    backfill: (_ARCHIVE_OPTION, _VERDICT_TABLE_OPTIONS, given.add_detector),
    replay: (_ARCHIVE_OPTION, given.add_topic),
    extract: (given.add_topic, given.add_table("ticks")),
    quarantine: (given.add_topic, given.add_table("quarantine")),
    learn: (
        _ARCHIVE_OPTION,
        given.folder_option("--labels", "confirmed and rejected ticks"),
        _MODELS_OPTION,
    ),
    classify: (
        *_TOPIC_STREAM_OPTIONS,
        _MODELS_OPTION,
        given.add_table("learned_verdicts"),
        given.add_allowances,
    ),
    load_indicators: (
        _RESPONSES_OPTION,
        given.add_series,
        given.add_years,
        given.add_table(defaults.HISTORY_TABLE),
        given.add_report,
    ),
    merge_indicators: (
        _RESPONSES_OPTION,
        given.add_years,
        given.add_table("current_indicators"),
    ),
    prices: (
        _VERDICT_TABLE_OPTIONS,
        given.add_markets,
        given.add_selection,
        _OPTIONAL_OUTPUT_OPTION,
    ),
    flags: (
        _VERDICT_TABLE_OPTIONS,
        given.add_markets,
        given.add_selection,
        _OPTIONAL_OUTPUT_OPTION,
    ),
    compact: (
        given.folder_option("--table", "the keyed table"),
        given.option(
            "--layout",
            choices=layouts.LAYOUTS_BY_NAME,
            required=True,
            help="what it holds",
        ),
    ),
    query: (
        given.option(
            "name", choices=sorted(PLANS), metavar="NAME", help="one of: %(choices)s"
        ),
        given.folder_option("--data", "the landed tables, each as NAME.parquet"),
        _OPTIONAL_OUTPUT_OPTION,
    ),
}
