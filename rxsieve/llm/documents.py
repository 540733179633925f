"""The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

No constraints are assumed. Every column is nullable, and ids and entire rows may be duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return read_table(spark, data_dir, "documents")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the document text, or an empty string if null. Invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same document id."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash"))


def held_out(num_folds: int, test_fold: int = 2) -> Column:
    """Check whether the document id hashes to ``test_fold``; false for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == test_fold, F.lit(False)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
