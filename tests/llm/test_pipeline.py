"""Test that each pipeline stage removes its target defects and leaves clean documents unchanged."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rxsieve.llm import queries
from rxsieve.llm.__main__ import main as run_query
from tests.llm import corpus

SHORT_WORDS = " ".join(
    word for word in corpus.prose("short", 900).split() if len(word) == 4
)


def _make_planted_texts() -> dict[str, str | None]:
    def wrap_passage(name, passage):
        return f"{corpus.prose(name, 60)} {name[0]}{passage}{name[0]} {corpus.prose(name * 2, 60)}"

    texts = {f"clean {n}": corpus.prose(n, 20 + n) for n in range(150)}
    texts |= {"foreign": corpus.prose(0, 99, "dd"), "null": None, "digits": "12 34"}
    texts |= {
        "copy": texts["clean 3"],
        "near copy": texts["clean 99"].upper().replace(" ", "  "),
    }
    passages = [corpus.prose("long", 90), SHORT_WORDS[:274], SHORT_WORDS[300:544]]
    for index, passage in enumerate(passages):
        texts |= {
            f"{side} {index}": wrap_passage(f"{side}{index}", passage)
            for side in ("one", "two")
        }
    return texts


def test_each_stage_changes_only_targeted_documents(spark, tmp_path, byte_bpe):
    texts = _make_planted_texts()
    names = list(texts)
    rows = corpus.make_documents(texts.values())
    rows[names.index("foreign")]["lang"] = None
    docs = input_docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))

    changed = []
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_name}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert docs.dtypes == input_docs.dtypes
        previous_texts, texts = texts, {
            names[row.doc_id]: row.text for row in docs.collect()
        }
        changed.append({name for name, _ in previous_texts.items() - texts.items()})
    assert changed == [
        {"foreign", "null", "digits"},
        {"copy", "near copy"},
        {"one 0", "two 0", "one 1", "two 1"},
    ]

    _, pack = corpus_pipeline.STAGES[-1]
    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(byte_bpe)
    for segment in pack(spark, docs, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[names[segment.doc_id]] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {
        name: tokenizer.decode(ids[:-1]) for name, ids in ids_by_doc.items()
    } == texts


def test_pipeline_handles_edge_cases_and_cleans_up_intermediate_data(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    segments = corpus_pipeline.run(
        spark, corpus.write_documents(tmp_path, corpus.make_edge_case_documents())
    )
    packed_ids = [segment.doc_id for segment in segments.filter("start = 0").collect()]
    assert [packed_ids.count(doc_id) for doc_id in (None, 1, 3, 5, 6, 7)] == [
        1,
        0,
        0,
        2,
        0,
        1,
    ]
    assert len(set(checkpoint_dir.glob("scratch-*")) - existing_dirs) == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_invalid_utf8(spark, tmp_path, name, stage):
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, corpus.make_edge_case_documents())
    )
    # Simulate corruption by appending a byte that is never valid in UTF-8.
    corrupted = F.concat(F.col("text").cast("binary"), F.lit(b"\xff")).cast("string")
    docs = docs.withColumn(
        "text", F.when(F.isnull("doc_id"), corrupted).otherwise(F.col("text"))
    )
    result = stage(
        spark, docs.withColumn("a.map", F.create_map(F.lit(1), "lang")), str(tmp_path)
    )
    assert None in {row.doc_id for row in result.collect()}
    assert name == "packing" or result.columns == [*docs.columns, "a.map"]


def test_cli_commands_write_results(spark, tmp_path):
    rows = corpus.make_documents(corpus.prose(n, 99) for n in range(9))
    data_args = ["--data", corpus.write_documents(tmp_path, rows)]
    corpus_pipeline.main([*data_args, "--output", f"{tmp_path}/sequences"])
    run_query(["token_counts", *data_args, "--output", f"{tmp_path}/counts"])
    sequences, counts = map(
        spark.read.parquet, [f"{tmp_path}/sequences", f"{tmp_path}/counts"]
    )
    num_full, remainder = divmod(
        sum(row.n_tokens + 1 for row in counts.collect()), 1024
    )
    assert [row.n_tokens for row in sorted(sequences.collect())] == [
        1024
    ] * num_full + [remainder]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.run_language_id,
        queries.run_token_counts,
        queries.run_simhash_groups,
        queries.run_repeated_passages,
        queries.run_weighted_fingerprints,
        queries.run_lm_scores,
        queries.run_mixture_packing,
        queries.run_token_store,
        queries.run_bpe_round_trip,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, corpus.write_documents(tmp_path, [])).collect() == []
