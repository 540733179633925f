"""Document fingerprints via consistent weighted sampling, using only built-in Spark functions.

A text is treated as a set of lowercase words, each weighted 1 + ln(count). Two fingerprints match
on a sample with probability sum(min weights) / sum(max weights), the generalised Jaccard similarity
(Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010).

Term frequencies are computed within each row, and the minimum draws are aggregated map-side, so
only one fingerprint per document is shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.documents import document_text

SAMPLES = 32
SAMPLE_DIGITS = 6

# Draw samples in passes: the generated code for all samples at once is too large to compile.
_SAMPLES_PER_PASS = 8
_SAMPLE_BITS = 4 * SAMPLE_DIGITS
_SAMPLE_MASK = (1 << _SAMPLE_BITS) - 1
# In long texts the selected term's first uniform variate is tiny, so it gets the most bits.
_UNIFORM_BITS = (28, 12, 12, 12)
_RANK_RESOLUTION = 2.0**34


def _weighted_terms(texts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per distinct word of each text, hashed as ``term`` (0 if it has no words)."""
    words = F.array_remove(F.split(F.lower("text"), r"\s"), "")
    terms, run_ends = F.col("terms"), F.col("ends")

    def is_run_end(position: Column) -> Column:
        return ~F.get(terms, position).eqNullSafe(F.get(terms, position - 1))

    def encode_run(end: Column, run_idx: Column) -> Column:
        count = end - F.zeroifnull(F.get(run_ends, run_idx - 1))
        return F.struct(F.get(terms, end - 1).alias("term"), count.alias("count"))

    return (
        texts_df.withColumn(
            "terms", F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
        )
        .withColumn("ends", F.filter(F.sequence(F.lit(1), F.size(terms)), is_run_end))
        .select(
            *keys,
            F.posexplode_outer(F.transform(run_ends, encode_run)).alias(
                "term_no", "run"
            ),
        )
        .select(
            *keys,
            (F.zeroifnull("term_no") == 0).alias("is_first"),
            F.zeroifnull("run.term").alias("term"),
            (1 + F.zeroifnull(F.ln("run.count"))).alias("weight"),
        )
    )


def _uniforms(random_bits: Column) -> Iterator[Column]:
    """Yield four independent Uniform(0, 1) variates from 64 random bits."""
    for width, shift in zip(_UNIFORM_BITS, accumulate(_UNIFORM_BITS, initial=0)):
        yield (
            F.shiftright(random_bits, shift).bitwiseAND((1 << width) - 1) + 0.5
        ) * 0.5**width


def _weighted_minhash_draw(random_bits: Column) -> Column:
    """Pack a term's rank (high bits) and value (low bits); the lowest-ranked value is the sample.

    r = -ln(u1 u2) and c = -ln(u3 u4) are Gamma(2, 1) variables, and b = -ln(u2) / r is uniform and
    independent of both. The value is the term XOR its level t = floor(ln(weight) / r + b), and the
    rank is c / exp(r (t - b + 1)) = c u1 (u1 u2)^t. The common case t = 0 is detected without
    computing a logarithm.
    """
    u1, u2, u3, u4 = _uniforms(random_bits)
    weight, c = F.col("weight"), -F.ln(u3 * u4)
    level = (F.ln(u2 / weight) / F.ln(u1 * u2)).cast("long")

    def pack_draw(rank: Column, value: Column) -> Column:
        quantized_rank = (rank * _RANK_RESOLUTION).cast("long")
        return F.shiftleft(quantized_rank, _SAMPLE_BITS).bitwiseOR(
            value.bitwiseAND(_SAMPLE_MASK)
        )

    nonzero_level_draw = pack_draw(
        c * u1 * F.pow(u1 * u2, level), F.col("term").bitwiseXOR(level)
    )
    return F.when(weight * u1 < 1, pack_draw(c * u1, F.col("term"))).otherwise(
        nonzero_level_draw
    )


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of the full ``text`` for each row of ``docs``.

    ``samples`` must be a multiple of 8. A fingerprint has six hex digits per sample and depends
    only on the text. Null, empty and blank texts share one fingerprint, distinct from all others.
    Null keys and duplicate rows are processed like any other row, extra columns are ignored, and
    empty input produces empty output.
    """
    if samples < 1 or samples % _SAMPLES_PER_PASS:
        raise ValueError(f"samples must be a positive multiple of {_SAMPLES_PER_PASS}")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    group_keys = [*key_aliases, "text_hash"]
    texts_df = docs.select(*keys, F.xxhash64("text"), document_text()).toDF(
        *group_keys, "text"
    )

    pass_offsets = F.explode(F.lit(list(range(0, samples, _SAMPLES_PER_PASS))))
    seed = F.col("term").bitwiseXOR(F.col("pass"))
    hash_cols = {
        f"bits_{i}": F.xxhash64(seed.bitwiseXOR(i)) for i in range(_SAMPLES_PER_PASS)
    }
    minhashes = (
        F.min(_weighted_minhash_draw(F.col(name))).bitwiseAND(_SAMPLE_MASK)
        for name in hash_cols
    )
    hex_samples = (F.lpad(F.hex(minhash), SAMPLE_DIGITS, "0") for minhash in minhashes)
    ordered_samples = F.sort_array(F.collect_list(F.struct("pass", "entries")))[
        "entries"
    ]
    return (
        _weighted_terms(texts_df, group_keys)
        .withColumn("pass", pass_offsets)
        .withColumns(hash_cols)
        .groupBy(*group_keys, "pass")
        .agg(
            F.count_if("is_first").alias("copies"),
            F.concat(*hex_samples).alias("entries"),
        )
        .groupBy(*group_keys, "copies")
        .agg(F.lower(F.array_join(ordered_samples, "")).alias("fingerprint"))
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*key_aliases, "fingerprint")
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    pattern = F.lit(f"(.{{{SAMPLE_DIGITS}}})")
    left_samples = F.regexp_extract_all(left, pattern)
    right_samples = F.regexp_extract_all(right, pattern)
    matches = F.zip_with(
        left_samples, right_samples, lambda x, y: (x == y).cast("double")
    )
    return F.aggregate(matches, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        left_samples
    )
