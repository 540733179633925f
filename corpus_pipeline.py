"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor only reruns tasks of the current stage, never an earlier one.
All stages except the last preserve their input columns. See the underlying operators for how
nulls, empty texts and duplicate rows are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.llm.documents import read_documents
from rxsieve.llm.language_id import drop_rejected, train_identifier
from rxsieve.llm.packing import assemble_sequences, pack_documents
from rxsieve.llm.queries import BYTE_TOKENIZER, PACKED_END_ID, SEQUENCE_LENGTH
from rxsieve.llm.simhash import drop_near_duplicates
from rxsieve.llm.suffix_dedup import PASSAGE_BYTES, strip_duplicate_passages
from rxsieve.llm.tokenizer import tokenizer_path
from rxsieve.session import build_session
from rxsieve.sources.tables import write_table
from rxsieve.workspace import materialize_result

PASSAGE_WORDS = 50
# Prose of more than PASSAGE_WORDS words is longer than this, even if the words are short.
MIN_PASSAGE_BYTES = 240


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop texts that match no language."""
    return drop_rejected(docs, train_identifier(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicate passage that has over 50 words or at least 400 bytes."""

    def is_long(passage: Column) -> Column:
        word_count = F.regexp_count(passage, F.lit(r"\S+"))
        return (F.octet_length(passage) >= PASSAGE_BYTES) | (word_count > PASSAGE_WORDS)

    return strip_duplicate_passages(docs, MIN_PASSAGE_BYTES, only=is_long)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of 1024-token sequences, with token ids and a checksum."""
    chunks = pack_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, PACKED_END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream, (_, stage) = stages
        # A stage's input is deleted as soon as its output is materialized.
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="path at which to store the sequences"
    )
    args = parser.parse_args(arguments)
    chunks = run(build_session(), args.data)
    write_table(
        assemble_sequences(chunks, SEQUENCE_LENGTH, pad_id=PACKED_END_ID), args.output
    )


if __name__ == "__main__":
    main()
