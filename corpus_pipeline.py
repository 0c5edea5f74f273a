"""Convert raw documents to packed training sequences in five stages, materializing the output of each.

Every stage except the last preserves its input columns, regardless of their names, and modifies only text and
n_chars. An empty input passes through all stages and produces an empty result.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake.llm import mixing, near_duplicates, packing, repeated_lines, repetition
from chirplake.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    TOKENIZER_FILENAME,
    read_table,
)
from chirplake.llm.tokens import get_tokenizer_path
from chirplake.session import build_session
from chirplake.workspace import Workspace, temporary_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than 50 words, including those with null or empty text."""
    return repetition.keep_unrepetitive(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more rows, keeping the first occurrence so that one copy remains.

    All rows are retained, even if their text becomes empty. Null text stays null.
    """
    return _recompute_char_count(
        repeated_lines.drop_repeated_lines(
            docs, Workspace(spark, "lines"), keep_first=True
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest doc_id, per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words are not clustered and are always retained.
    """
    return near_duplicates.drop_near_duplicates(
        docs, Workspace(spark, "near-duplicates")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, contributes its weighted share of words.

    A document sampled twice yields two rows with the same doc_id. Documents with no words are dropped.
    """
    workspace = Workspace(spark, "mix")
    return _recompute_char_count(
        mixing.mix_documents(
            docs,
            mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS, workspace),
            workspace,
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens and an end-of-document token, even for null text. Return the pieces with token IDs."""
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir)
    with temporary_workspace(spark, "corpus-stages") as temp_workspace:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            output_workspace = (
                temp_workspace
                if stage_number < len(STAGES)
                else Workspace(spark, "corpus")
            )
            docs = output_workspace.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.join_sequences(
        run(build_session("corpus pipeline"), args.source)
    ).write.parquet(args.target)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.zeroifnull(F.length("text")).cast("long"))


if __name__ == "__main__":
    main()
