"""Queries that run each operator with production parameters on the full tables in a data directory.

For operators that return text or token ids, the query reports their sizes and digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.llm.bpe import encode_texts
from rxsieve.llm.documents import held_out, read_documents
from rxsieve.llm.fingerprints import fingerprint_documents
from rxsieve.llm.language_id import identify_languages, train_identifier
from rxsieve.llm.lm_scoring import score_texts, train_language_model
from rxsieve.llm.nearest_neighbours import nearest_neighbours
from rxsieve.llm.packing import pack_documents
from rxsieve.llm.simhash import near_duplicate_groups
from rxsieve.llm.suffix_dedup import remove_duplicate_substrings
from rxsieve.llm.token_counts import count_tokens
from rxsieve.llm.token_store import read_token_store, write_token_store
from rxsieve.llm.tokenizer import tokenizer_path
from rxsieve.sources.tables import read_table
from rxsieve.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_LENGTH = 1024
PACKED_END_ID = 0
STORED_END_ID = 1
LANGUAGE_FOLDS = 4
SCORING_FOLDS = 7
QUERY_ID_MODULUS = 100


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_documents(spark, data_dir)
    identifier = train_identifier(docs.filter(~held_out(LANGUAGE_FOLDS)))
    predictions = identify_languages(docs, identifier)
    is_held_out = held_out(LANGUAGE_FOLDS).alias("held_out")
    return predictions.select("doc_id", is_held_out, *predictions.columns[1:])


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 512-token limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes of three-word shingles and group documents within Hamming distance 2."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes.

    Returns per-document removal counts and a digest of the remaining text.
    """
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_weighted_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for estimating weighted word overlap."""
    return fingerprint_documents(read_documents(spark, data_dir))


def run_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, excluding the ``held_out`` seventh from training."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out(SCORING_FOLDS)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(SCORING_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def run_mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack 1024-token sequences that match the corpus's source mixture; return a row per piece."""
    docs = read_documents(spark, data_dir)
    pieces = pack_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, PACKED_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to binary token files, then read back offsets, token counts and checksums."""
    path = new_scratch_path(spark, "token-store")
    docs = read_documents(spark, data_dir)
    write_token_store(docs, path, tokenizer_path(WORD_TOKENIZER), STORED_END_ID)
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_texts(docs, tokenizer_path(BYTE_TOKENIZER), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
