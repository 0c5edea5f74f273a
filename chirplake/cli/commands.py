"""CLI subcommands. Each function's name and docstring are used as the command name and help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, time, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from chirplake import schemas
from chirplake.cli import options
from chirplake.cli.options import (
    bronze_store_from_args,
    bronze_options,
    date_option,
    lake_from_args,
    lake_options,
    message_log_from_args,
    log_options,
    option,
    progress_from_args,
    stream_options,
    gold_tables_from_args,
    tables_option,
)
from chirplake.jobs import (
    catalog,
    daily,
    gold,
    landing,
    learning,
    maintenance,
    reports,
    retention,
    silver,
)
from chirplake.jobs.dashboards import build_dashboards
from chirplake.operators import history, messages
from chirplake.operators.cleaning import flatten
from chirplake.operators.decoding import decode
from chirplake.plans.index import discover_queries
from chirplake.sources.extracts import read_parquet, stream_parquet
from chirplake.streaming import aggregates, layers, publishing, scoring
from chirplake.streaming.progress import await_all
from chirplake.workspace import temporary_workspace

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[Command, tuple[options.Options, ...]] = {}
SHARED_SILVER_OPTION = option(
    "--shared-silver",
    action="store_true",
    help="silver also holds rows that other jobs added",
)


def command(*command_options: options.Options) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = command_options
        return handler

    return register


@command(
    option("records", help="Parquet table of nested records"), options.sink_options
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish nested records as JSON messages keyed by tweet id."""
    options.sink_from_args(args).publish(
        messages.encode(read_parquet(spark, args.records, schemas.RECORD))
    )


@command(
    option("records", help="growing Parquet folder of nested records"),
    options.sink_options,
    stream_options,
)
def relay(spark: SparkSession, args: Namespace) -> None:
    """Publish nested records as they arrive, preserving per-key order."""
    records = stream_parquet(spark, args.records, schemas.RECORD)
    publishing.publish_records(
        records, options.sink_from_args(args), progress_from_args(args)
    ).awaitTermination()


@command(
    lake_options,
    log_options,
    stream_options,
    option(
        "--hour-from",
        default="arrival",
        choices=get_args(messages.HourSource),
        help="what names the hour folder",
    ),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Stream a message log into bronze."""
    message_stream = message_log_from_args(args).stream(spark)
    layers.land_messages(
        message_stream, lake_from_args(args), progress_from_args(args), args.hour_from
    ).awaitTermination()


@command(lake_options, log_options)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill bronze from a full message log in one batch, partitioned by event date and hour."""
    landing.backfill(message_log_from_args(args).read(spark), lake_from_args(args))


@command(
    lake_options,
    log_options,
    option(
        "--commits",
        required=True,
        help="Parquet table of the positions that reader groups saved",
    ),
    option("--group", required=True, help="the reader group to take over"),
)
def resume(spark: SparkSession, args: Namespace) -> None:
    """Ingest a consumer group's unread messages into bronze and commit its new offsets."""
    commits = read_parquet(spark, args.commits, schemas.COMMIT)
    with temporary_workspace(spark, "resume") as workspace:
        landing.resume_consumer_group(
            message_log_from_args(args).read(spark),
            commits,
            args.group,
            lake_from_args(args),
            workspace,
        ).show()


@command(
    lake_options,
    bronze_options,
    date_option,
    tables_option,
    options.since_option,
    option(
        "--mode",
        default="merge",
        choices=get_args(silver.LoadMode),
        help="'merge' adds only unseen tweets",
    ),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Load bronze files into silver and refresh gold."""
    config = daily.RunConfig(
        args.mode,
        aggregates=gold_tables_from_args(args),
        refresh_since=args.refresh_since,
    )
    daily.run_layers(
        spark, bronze_store_from_args(args), lake_from_args(args), args.date, config
    )


@command(lake_options, log_options, tables_option)
def load(spark: SparkSession, args: Namespace) -> None:
    """Ingest a full message log into bronze, then load all landed files into silver and rebuild gold."""
    daily.land_and_run(
        message_log_from_args(args).read(spark),
        lake_from_args(args),
        daily.RunConfig(aggregates=gold_tables_from_args(args)),
    )


@command(lake_options, tables_option, options.since_option)
def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Refresh gold from the current silver table."""
    gold.update(
        spark, lake_from_args(args), gold_tables_from_args(args), args.refresh_since
    )


@command(lake_options, log_options, stream_options, tables_option, SHARED_SILVER_OPTION)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a message log through bronze and silver into the gold tables."""
    message_stream = message_log_from_args(args).stream(spark)
    is_sole_writer = not args.shared_silver
    layers.stream_messages_to_gold(
        message_stream,
        lake_from_args(args),
        progress_from_args(args),
        gold_tables_from_args(args),
        is_sole_writer,
    ).awaitTermination()


@command(
    lake_options, bronze_options, stream_options, tables_option, SHARED_SILVER_OPTION
)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming bronze files through silver into the gold tables."""
    records = decode(bronze_store_from_args(args).stream(spark))
    is_sole_writer = not args.shared_silver
    layers.clean_records(
        records,
        lake_from_args(args),
        progress_from_args(args),
        gold_tables_from_args(args),
        is_sole_writer,
    ).awaitTermination()


@command(
    lake_options,
    stream_options,
    option(
        "--lateness",
        type=options.hours,
        metavar="HOURS",
        help="close a period this long after its end",
    ),
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update gold tables, trends and alerts from an append-only silver table."""
    await_all(
        aggregates.follow(
            spark, lake_from_args(args), progress_from_args(args), args.lateness
        )
    )


@command(lake_options, bronze_options, date_option)
def tabulate(spark: SparkSession, args: Namespace) -> None:
    """Build the flat bronze table from bronze files."""
    landing.build_bronze_table(
        spark, bronze_store_from_args(args), lake_from_args(args), args.date
    )


@command(lake_options, bronze_options, date_option)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small bronze files into larger ones."""
    landing.compact(
        spark,
        bronze_store_from_args(args),
        lake_from_args(args),
        args.date,
        keep_origin=args.layout != "lines",
    )


@command(lake_options, bronze_options, date_option)
def rejects(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the corrupt, invalid and duplicate bronze documents that a run skips."""
    documents = options.documents_from_args(spark, args)
    lake = lake_from_args(args)
    landing.quarantine_corrupt(documents, lake)
    silver.quarantine(
        decode(documents).filter("NOT corrupt"), lake.rejected_records, args.date
    )


@command(lake_options, bronze_options, date_option, tables_option)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert bronze into silver, applying the latest counters and inserting new tweets, then refresh gold."""
    records = decode(options.documents_from_args(spark, args))
    with temporary_workspace(spark, "upsert") as workspace:
        maintenance.upsert(
            records, lake_from_args(args), gold_tables_from_args(args), workspace
        ).groupBy("action").count().show()


@command(lake_options, tables_option)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate tweets in silver and refresh gold."""
    with temporary_workspace(spark, "repair") as workspace:
        maintenance.deduplicate_lake(
            lake_from_args(args), gold_tables_from_args(args), workspace
        ).show()


@command(
    lake_options,
    options.retention_options,
    option("--today", type=options.day, default="today"),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old partitions and list their folders, which can then be deleted."""
    for expired in retention.expire_lake(
        spark, lake_from_args(args), args.today, options.retention_from_args(args)
    ).values():
        for folder in expired.folders:
            print(folder)


@command(
    lake_options, bronze_options, date_option, tables_option, options.retention_options
)
def maintain(spark: SparkSession, args: Namespace) -> None:
    """Apply retention, deduplicate and upsert in one run, keeping gold consistent."""
    records = decode(options.documents_from_args(spark, args))
    maintenance.run_maintenance(
        records,
        lake_from_args(args),
        gold_tables_from_args(args),
        retention=options.retention_from_args(args),
    )


@command(
    lake_options,
    option("number", type=int, help="as 'report versions' lists it"),
    options.output_option,
)
def version(spark: SparkSession, args: Namespace) -> None:
    """Read silver as of a given version, where each append is one version."""
    options.output(
        history.as_of_version(
            lake_from_args(args).silver_tweets.read(spark), args.number
        ),
        args,
    )


@command(
    lake_options,
    option("target", help="a new folder"),
    option(
        "--secret-file",
        type=Path,
        required=True,
        help="local file with the key of the pseudonyms",
    ),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export silver with pseudonymised user identifiers."""
    secret = args.secret_file.read_text().strip()
    silver.export_pseudonymised(
        lake_from_args(args).silver_tweets.read(spark), args.target, secret
    )


@command(
    lake_options,
    option("statement", nargs="?", help="by default, count every table and view"),
    option("--prefix", default="", help="put before the names of the namespaces"),
    options.output_option,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Set up the SQL namespaces, tables and views, and run a statement."""
    lake = lake_from_args(args)
    catalog.set_up_catalog(spark, lake, args.prefix)
    result = (
        spark.sql(args.statement)
        if args.statement
        else catalog.count_catalog_rows(spark, lake, args.prefix)
    )
    options.output(result, args)


@command(
    lake_options,
    option(
        "--now",
        type=datetime.fromisoformat,
        help="the moment to show; by default the present",
    ),
)
def charts(spark: SparkSession, args: Namespace) -> None:
    """Print the data for each dashboard chart."""
    for dashboard, dashboard_charts in build_dashboards(
        spark, lake_from_args(args), args.now
    ).items():
        for name, chart in dashboard_charts.items():
            print(f"{dashboard}: {name}")
            chart.show(120, truncate=False)


@command(
    lake_options,
    option("name", choices=reports.REPORTS, metavar="name", help="one of: %(choices)s"),
    options.output_option,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Report on the health or the content of the stored layers."""
    with temporary_workspace(spark, "report") as workspace:
        options.output(reports.report(args.name, lake_from_args(args), workspace), args)


@command(
    lake_options,
    option(
        "model",
        choices=["sentiment", "content", "virality", "volume", "segments", "topics"],
    ),
    option(
        "folder", help="a new folder for the model, its predictions and their quality"
    ),
    option(
        "--until",
        type=options.day,
        default="today",
        help="the first day to predict rather than learn from",
    ),
    option("--labels", help="for content: Parquet table of tweet_id and topic"),
    option(
        "--days",
        type=int,
        default=15,
        help="for volume: the number of days to learn from",
    ),
)
def learn(spark: SparkSession, args: Namespace) -> None:
    """Train a model on silver and save it with its predictions."""
    tweets = lake_from_args(args).silver_tweets.read(spark)
    training_cutoff = datetime.combine(args.until, time.min)
    match args.model:
        case "sentiment":
            learning.train_and_score_sentiment(tweets, args.folder, training_cutoff)
        case "content" if not args.labels:
            raise SystemExit("Content classes are learned from --labels.")
        case "content":
            learning.train_and_classify_content(
                tweets,
                read_parquet(spark, args.labels, schemas.LABEL),
                args.folder,
                training_cutoff,
            )
        case "virality":
            learning.train_and_predict_virality(tweets, args.folder, training_cutoff)
        case "volume":
            learning.forecast_volume(
                tweets, args.folder, args.until - timedelta(days=args.days), args.until
            )
        case "segments":
            learning.segment_users(tweets, args.folder)
        case "topics":
            learning.discover_topics(tweets, args.folder)


@command(
    lake_options,
    log_options,
    stream_options,
    option("folder", help="the folder that 'learn sentiment' filled"),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the sentiment of the tweets in a message log as they arrive."""
    tweets = flatten(
        decode(message_log_from_args(args).stream(spark), column="msg_value"),
        carried=[],
    )
    model_path = learning.model_path(args.folder)
    scoring.score_sentiment(
        tweets, model_path, lake_from_args(args), progress_from_args(args)
    ).awaitTermination()


@command(
    option(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    ),
    option("data_dir", help="folder with one Parquet file or folder per table"),
    options.output_option,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of extracts."""
    options.output(discover_queries()[args.name](spark, args.data_dir), args)
