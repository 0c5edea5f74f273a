"""CLI with one subcommand per job. Errors terminate the process with a traceback and a non-zero exit code."""

import argparse
import logging
from collections.abc import Sequence

from chirplake.cli.commands import COMMANDS
from chirplake.session import ObjectStore, build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chirplake").setLevel(logging.INFO)
    object_store = ObjectStore(args.s3_endpoint) if args.s3_endpoint else None
    args.run(
        build_session(
            f"chirplake {args.command}", args.master, object_store, args.format
        ),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="chirplake", description="Bronze, silver and gold layers for social posts."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "delta"],
        help="table format",
    )
    parser.add_argument(
        "--s3-endpoint", help="address of the S3-compatible store behind s3a:// paths"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in options:
            add_options(subparser)
    return parser
