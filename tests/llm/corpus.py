"""Synthetic test documents built from random syllables and deliberately malformed text."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string())
    | dict(n_chars=pa.int64())
)

SYLLABLES = {
    "aa": "ka ri to mu na shi ke ro ya wa".split(),
    "bb": "str ung ach ver ein lich ge st ber tz".split(),
    "cc": "ou lé ment que oi eau la ri che on".split(),
    "dd": "жи ка но ст ра вы ло пе де ни".split(),
}

# Fragments that can expose bugs in splitting, normalization or special-token handling.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0",
    *map(chr, [0x0301, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000, 0xFEFF]),
    *".,;:!?'-|<>aZs7é日Σİß\N{GRINNING FACE}",
    *[
        "  ",
        " the",
        "'ll",
        "'s",
        "ing",
        "2024",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ],
]

# Intermediate and output column names used by the operators.
_CONFLICTING_COLUMNS = """
    key spans bytes copies fingerprint ids score start length count place block terms ends pass
    verdict rejected n_tokens text_hash origin digest row word shard query rank
""".split()


def prose(seed, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed}{language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words)


def make_garbled_text(seed, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def make_document(doc_id, text, lang="aa", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return dict(doc_id=doc_id, text=text, lang=lang, source=source, n_chars=n_chars)


def make_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls, empty and very long texts, extreme ids and duplicate ids/rows."""
    long_doc = make_document(7, prose("long", 40_000), source="books")
    return [
        dict.fromkeys(SCHEMA.names),
        make_document(None, prose("no id", 90)),
        make_document(-(2**63), None),
        make_document(2**63 - 1, "", None, None),
        make_document(1, " \t\n "),
        make_document(2, "One", source=""),
        make_document(3, "12 34 ?!"),
        make_document(4, make_garbled_text(4, 600), None),
        *[make_document(5, prose("twice", 120))] * 2,
        make_document(5, prose("same id", 80), source=None),
        make_document(6, "ab" * 20_000),
        long_doc,
        long_doc,
    ]


def create_df(spark, rows: list[dict], partitions: int = 3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("someone else's")))


def write_documents(folder: Path, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "documents.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
