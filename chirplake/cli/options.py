"""Shared CLI options and helpers that build objects from their parsed values."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chirplake.jobs import catalog, gold
from chirplake.jobs.retention import RetentionPolicy
from chirplake.sources.bronze import BronzeStore, JsonLines, ObjectFiles, PackedObjects
from chirplake.sources.lake import Lake
from chirplake.sources.topics import (
    KafkaTopic,
    ParquetMessageLog,
    MessageLog,
    MessageSink,
    Outbox,
)
from chirplake.streaming.progress import Progress

Options = Callable[[ArgumentParser], object]

BRONZE_LAYOUTS = {"lines": JsonLines, "files": ObjectFiles, "packed": PackedObjects}
GOLD_SETS = {"full": gold.FULL_TABLES, "core": gold.CORE_TABLES, "none": ()}


def option(name: str, **kwargs: object) -> Options:
    """Return a callable that adds one argument to a parser, forwarding `kwargs` to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, **kwargs)


def day(text: str) -> date:
    """Parse an ISO date, or 'today' as the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


def lake_options(parser: ArgumentParser) -> None:
    """Add options for the lake root and per-layer location overrides."""
    parser.add_argument(
        "--lake", required=True, help="folder that holds the three layers"
    )
    for layer in catalog.LAYERS:
        parser.add_argument(
            f"--{layer}", help=f"location of {layer}, if not below --lake"
        )


def lake_from_args(args: Namespace) -> Lake:
    """Build the lake specified by `lake_options`."""
    return Lake(
        *(getattr(args, layer) or f"{args.lake}/{layer}" for layer in catalog.LAYERS),
        args.format,
    )


def log_options(parser: ArgumentParser) -> None:
    """Add options for the source message log."""
    _add_kafka_or_folder_options(
        parser, "--log-files", "a message log archived as Parquet"
    )


def message_log_from_args(args: Namespace) -> MessageLog:
    """Build the message log specified by `log_options`."""
    return (
        KafkaTopic(args.kafka, args.topic)
        if args.kafka
        else ParquetMessageLog(args.log_files)
    )


def sink_options(parser: ArgumentParser) -> None:
    """Add options for the message sink."""
    _add_kafka_or_folder_options(
        parser, "--outbox", "a folder that collects the messages"
    )


def sink_from_args(args: Namespace) -> MessageSink:
    """Build the message sink specified by `sink_options`."""
    return KafkaTopic(args.kafka, args.topic) if args.kafka else Outbox(args.outbox)


def bronze_options(parser: ArgumentParser) -> None:
    """Add options for the source bronze store."""
    parser.add_argument("--source", help="a bronze store other than the lake's own")
    parser.add_argument(
        "--layout",
        default="lines",
        choices=BRONZE_LAYOUTS,
        help="how --source holds its documents",
    )


def bronze_store_from_args(args: Namespace) -> BronzeStore:
    """Build the bronze store specified by `bronze_options`."""
    return (
        BRONZE_LAYOUTS[args.layout](args.source)
        if args.source
        else lake_from_args(args).landed
    )


def date_option(parser: ArgumentParser) -> None:
    """Add the option that selects the bronze date partition to read."""
    parser.add_argument(
        "--date", type=day, help="an ISO date or 'today'; by default all dates"
    )


def documents_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the documents selected by `bronze_options` and `date_option`."""
    return bronze_store_from_args(args).read(spark, [args.date] if args.date else None)


def stream_options(parser: ArgumentParser) -> None:
    """Add options for a stream's checkpoint location and trigger interval."""
    parser.add_argument(
        "--progress",
        required=True,
        help="shared folder in which the stream saves its progress",
    )
    parser.add_argument(
        "--every",
        help="keep running, with a batch every so often, such as '30 seconds'",
    )


def progress_from_args(args: Namespace) -> Progress:
    """Build the checkpoint and trigger settings specified by `stream_options`."""
    return Progress(args.progress, args.every)


def tables_option(parser: ArgumentParser) -> None:
    """Add the option that selects the gold tables to maintain."""
    parser.add_argument(
        "--tables", default="full", choices=GOLD_SETS, help="which gold tables to keep"
    )


def gold_tables_from_args(args: Namespace) -> Sequence[gold.Aggregate]:
    """Return the gold tables selected by `tables_option`."""
    return GOLD_SETS[args.tables]


def since_option(parser: ArgumentParser) -> None:
    """Add the option that sets the high-water mark for an incremental gold refresh."""
    help_text = "start of the last completed run; recompute only the gold periods that changed since"
    parser.add_argument(
        "--refresh-since", type=datetime.fromisoformat, metavar="TIME", help=help_text
    )


def retention_options(parser: ArgumentParser) -> None:
    """Add options for each layer's retention period."""
    for layer in catalog.LAYERS:
        parser.add_argument(
            f"--{layer}-days",
            type=int,
            default=getattr(RetentionPolicy, layer),
            help="default: %(default)s",
        )


def retention_from_args(args: Namespace) -> RetentionPolicy:
    """Build the retention policy specified by `retention_options`."""
    return RetentionPolicy(args.bronze_days, args.silver_days, args.gold_days)


def output_option(parser: ArgumentParser) -> None:
    """Add the option for the output path."""
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )


def output(df: DataFrame, args: Namespace) -> None:
    """Write `df` as Parquet if `--output` is set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _add_kafka_or_folder_options(
    parser: ArgumentParser, folder_option: str, help_text: str
) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    group.add_argument(folder_option, metavar="PATH", help=help_text)
    parser.add_argument("--topic", default=KafkaTopic.name, help="default: %(default)s")
