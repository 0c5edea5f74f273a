"""CLI for the corpus operators. Each subcommand reads a source directory and writes to a new target directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chirplake.cli.options import Options, option
from chirplake.llm import (
    chat,
    languages,
    mixing,
    near_duplicates,
    packing,
    repeated_lines,
    repetition,
    toxicity,
    warc,
)
from chirplake.llm.fingerprints import OrderMinHash
from chirplake.llm.similarity import Similarity
from chirplake.session import build_session
from chirplake.sources import folders
from chirplake.workspace import Workspace, temporary_workspace

# A command returns the DataFrame to write, or None if it has written the target itself.
Command = Callable[[SparkSession, Namespace, Workspace], DataFrame | None]

COMMANDS: dict[Command, tuple[Options, ...]] = {}
DOCUMENTS_OPTION = option("source", help="Parquet table with doc_id and text")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in `argv`, failing fast if the target already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"corpus {args.command}", args.master)
    if folders.exists(spark, args.target):
        parser.error(f"{args.target} exists; name a new folder")
    with temporary_workspace(spark, args.command) as workspace:
        if (result := args.run(spark, args, workspace)) is not None:
            result.write.parquet(args.target)


def command(*options: Options) -> Callable[[Command], Command]:
    """Register a function as a subcommand, using its name as the command name and its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


def source_weight(text: str) -> tuple[str, float]:
    """Parse 'name=number' into a (source, weight) pair."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


@command(DOCUMENTS_OPTION)
def fingerprint(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Add to every document a fingerprint that changes with the edit distance."""
    return spark.read.parquet(args.source).withColumn(
        "fingerprint", OrderMinHash().fingerprint()
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--labels", required=True, help="Parquet table with doc_id and toxic, 0 or 1"
    ),
)
def tag_toxicity(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Learn from the labelled documents, and add to all a toxicity score and the offending spans."""
    docs = spark.read.parquet(args.source)
    return toxicity.score(docs, toxicity.train(docs, spark.read.parquet(args.labels)))


@command(
    DOCUMENTS_OPTION,
    option(
        "--examples", help="Parquet table with text and lang; by default the source"
    ),
)
def tag_language(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Add to every document its likeliest language, and whether that is too close to call."""
    dictionaries = languages.train_dictionaries(
        spark.read.parquet(args.examples or args.source)
    )
    return languages.identify_languages(spark.read.parquet(args.source), dictionaries)


@command(
    DOCUMENTS_OPTION,
    option(
        "--report",
        action="store_true",
        help="keep all documents and add measures and verdicts",
    ),
)
def drop_repetitive(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    transform = (
        repetition.measure_repetition if args.report else repetition.keep_unrepetitive
    )
    return transform(spark.read.parquet(args.source))


@command(
    DOCUMENTS_OPTION,
    option(
        "--min-documents",
        type=int,
        default=10,
        help="how many documents must share a line",
    ),
    option(
        "--even-first", action="store_true", help="drop a line's first occurrence too"
    ),
)
def drop_lines(spark: SparkSession, args: Namespace, workspace: Workspace) -> DataFrame:
    """Drop the repeats of lines that many documents share."""
    docs = spark.read.parquet(args.source)
    return repeated_lines.drop_repeated_lines(
        docs, workspace, args.min_documents, keep_first=not args.even_first
    )


@command(
    DOCUMENTS_OPTION,
    option("--words", type=int, default=Similarity.words, help="words per shingle"),
    option(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="least Jaccard index of near copies",
    ),
    option(
        "--report",
        action="store_true",
        help="write every document's group instead of the kept documents",
    ),
)
def drop_copies(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Keep one document of each group of near copies."""
    transform = (
        near_duplicates.group_near_duplicates
        if args.report
        else near_duplicates.drop_near_duplicates
    )
    return transform(
        spark.read.parquet(args.source), workspace, Similarity(args.words, args.percent)
    )


@command(
    option("source", help="Parquet table with doc_id, text and source"),
    option(
        "--weight",
        type=source_weight,
        action="append",
        required=True,
        help="as in web=3; other sources give none",
    ),
    option(
        "--ratio",
        type=float,
        default=mixing.Mix.ratio,
        help="words of the mix per word of the corpus",
    ),
    option(
        "--max-epochs",
        type=int,
        default=mixing.Mix.max_epochs,
        help="how often a document may be taken",
    ),
    option(
        "--seed",
        type=int,
        default=mixing.Mix.seed,
        help="fixes which documents are taken first",
    ),
)
def mix(spark: SparkSession, args: Namespace, workspace: Workspace) -> DataFrame:
    """Repeat or leave out documents until each source gives its weighted share of words."""
    weights = spark.createDataFrame(args.weight, "source string, weight double")
    config = mixing.Mix(args.ratio, args.max_epochs, args.seed)
    return mixing.mix_documents(
        spark.read.parquet(args.source), weights, workspace, config
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--tokenizer",
        required=True,
        help="a tokenizers JSON file that every executor has",
    ),
    option("--end-id", type=int, required=True, help="the id that ends a document"),
)
def pack(spark: SparkSession, args: Namespace, workspace: Workspace) -> DataFrame:
    """Tokenize documents and pack them into training sequences, grouped into balanced steps."""
    return packing.join_sequences(
        packing.pack_documents(
            spark.read.parquet(args.source), args.tokenizer, args.end_id
        )
    )


@command(
    option("source", help="Parquet table with conv_id, turn, role and text"),
    option(
        "--ranks", required=True, help="a tiktoken rank file that every executor has"
    ),
)
def format_chats(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Turn conversations into token ids with a loss mask over what the assistant says."""
    return chat.format_conversations(
        spark.read.parquet(args.source), chat.Template(args.ranks), workspace
    )


@command(option("source", help="Parquet table with page_id, url and html"))
def archive(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Write pages as .warc.gz files, with revisit records for repeated payloads."""
    warc.write_archives(spark.read.parquet(args.source), args.target)


@command(option("source", help="folder of plain or gzipped WARC files"))
def salvage(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Store every record that archives still hold, and sum up the quarantined gaps."""
    _, gaps = warc.ingest_archives(spark, args.source, args.target)
    gaps.selectExpr(
        "count(*) AS gaps",
        "zeroifnull(sum(length)) AS bytes",
        "count(DISTINCT file) AS files",
    ).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m chirplake.llm",
        description="Prepare text for training language models.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in (
            *options,
            option("target", help="a new folder for the result"),
        ):
            add_option(subparser)
    return parser
