"""Language identification using the cross-entropy of character n-gram models.

Texts are lowercased, and each run of non-letters is collapsed to a single space. Each language has
a Kneser-Ney model, and the one with the lowest per-character cross-entropy is predicted. Held-out
labelled texts calibrate both the confidence score and the thresholds for rejecting texts that fit
no known language.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.llm.arrays import lengths_to_offsets, pack, segment_sums, unpack
from rxsieve.llm.documents import doc_id, document_text
from rxsieve.llm.kneser_ney import CharacterModel, GramBatch, gram_hashes
from rxsieve.llm.tasks import (
    PORTION_BYTES,
    Batches,
    split_batches,
    map_batches,
    make_text_udf,
)
from rxsieve.workspace import scratch_scope, scratch_table

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SPACE = ord(" ")
_CALIBRATION_FOLDS = 4
_SHARPNESS_GRID = np.geomspace(1e-3, 1, 31)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps others to space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for code_point in range(0x40000):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _to_code_points(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and offsets, left-padding texts with ``order - 1`` spaces."""
    joined = "".join(f"{' ' * (order - 1)}{text} " for text in texts)
    offsets = lengths_to_offsets([len(text) + order for text in texts])
    code_points = _case_fold_table().take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
    return code_points[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def _iter_ngram_batches(
    code_points: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each batch's start offset, distinct n-grams, and the n-gram id at each position."""
    for start in range(0, len(code_points) - order + 1, PORTION_BYTES):
        ngrams = sliding_window_view(code_points, order)[start : start + PORTION_BYTES]
        encoded = pa.array(gram_hashes(ngrams)).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        position_by_id = np.empty(len(encoded.dictionary), np.intp)
        position_by_id[ngram_ids] = np.arange(len(ngram_ids))
        yield start, ngrams[position_by_id], ngram_ids


def _within_text(ngrams: np.ndarray) -> np.ndarray:
    return np.any(ngrams[:, -2:] != _SPACE, axis=1)


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its normalized length."""
    code_points, offsets = _to_code_points(texts, order)
    total_bits = np.zeros((len(texts), len(models)))
    for start, ngrams, ngram_ids in _iter_ngram_batches(code_points, order):
        batch = GramBatch(ngrams)
        within_text = _within_text(ngrams)
        bounds = np.clip(offsets - start, 0, len(ngram_ids))
        for model_idx, model in enumerate(models):
            surprisal = -np.log2(batch.probabilities(model)) * within_text
            total_bits[:, model_idx] += segment_sums(
                surprisal.take(ngram_ids), bounds, np.float64
            )
    lengths = np.maximum(np.diff(offsets) - (order - 1), 1)
    return total_bits / lengths[:, None], lengths


@dataclass(frozen=True)
class Calibration:
    """Cross-entropy statistics for each model, estimated on held-out texts.

    A text of n characters in the model's own language has about ``usual`` bits per character, with
    variance ``between_texts + per_character / n``. The nearest other language has ``foreign``.
    """

    usual: np.ndarray
    foreign: np.ndarray
    between_texts: float
    per_character: float
    deviations: float
    sharpness: float

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_reject_rate: float,
    ) -> "Calibration":
        """Fit the calibration. A language with no correctly classified texts never rejects."""
        languages = range(entropies.shape[1])
        is_correct = entropies.argmin(axis=1) == labels
        medians = np.full((len(languages), len(languages)), np.inf)
        for language in np.unique(labels[is_correct]):
            medians[language] = np.median(
                entropies[is_correct & (labels == language)], axis=0
            )
        native_entropy = medians.diagonal().copy()
        np.fill_diagonal(medians, np.inf)
        foreign_entropy = np.where(
            np.isfinite(medians.min(axis=0)), medians.min(axis=0), native_entropy
        )
        if not is_correct.any():
            return cls(native_entropy, foreign_entropy, 0.0, 0.0, 0.0, 1.0)

        residuals = (
            entropies[is_correct].min(axis=1) - native_entropy[labels[is_correct]]
        )
        design_matrix = np.column_stack(
            [np.ones(len(residuals)), 1 / lengths[is_correct]]
        )
        variance_coefs = np.maximum(
            np.linalg.lstsq(design_matrix, residuals**2)[0], 1e-4
        )
        z_threshold = max(
            np.quantile(
                residuals / np.sqrt(design_matrix @ variance_coefs),
                1 - false_reject_rate,
            ),
            NormalDist().inv_cdf(1 - false_reject_rate),
        )

        def brier_loss(sharpness: float) -> float:
            posterior = _posterior(entropies, lengths, sharpness)
            return np.sum((posterior - np.eye(len(languages))[labels]) ** 2)

        return cls(
            native_entropy,
            foreign_entropy,
            *variance_coefs,
            z_threshold,
            min(_SHARPNESS_GRID, key=brier_loss),
        )

    def limits(self, languages: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return rejection thresholds: the max of the outlier bound and native/foreign midpoint."""
        stddev = np.sqrt(self.between_texts + self.per_character / lengths)
        midpoint = (self.usual + self.foreign) / 2
        return np.maximum(
            self.usual[languages] + self.deviations * stddev, midpoint[languages]
        )


def _posterior(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    excess_bits = (entropies - entropies.min(axis=1, keepdims=True)) * lengths[:, None]
    odds = np.exp2(-sharpness * excess_bits)
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A calibrated language classifier with one character model per language."""

    order: int
    languages: tuple[str, ...] = ()
    models: tuple[CharacterModel, ...] = ()
    calibration: Calibration | None = None

    def judge(self, texts: Sequence[str]) -> pa.Array:
        """Predict the language of each text. See :func:`identify_languages` for the fields."""
        has_no_letters = np.array(
            [not any(map(str.isalpha, text)) for text in texts], bool
        )
        best_idx = np.zeros(len(texts), int)
        rejected = has_no_letters
        score = entropy = np.zeros(len(texts))
        if self.models:
            entropies, lengths = cross_entropies(self.models, texts, self.order)
            best_idx = entropies.argmin(axis=1)
            entropy = entropies.min(axis=1)
            score = _posterior(entropies, lengths, self.calibration.sharpness).max(
                axis=1
            )
            rejected = has_no_letters | (
                entropy > self.calibration.limits(best_idx, lengths)
            )
        best_idx[has_no_letters] = len(self.languages)
        predictions = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": np.where(has_no_letters, 0.0, score),
            "cross_entropy": pa.array(entropy, mask=best_idx == len(self.languages)),
            "rejected": rejected,
        }
        return pa.record_batch(predictions).to_struct_array()

    def verdict(self, spark: SparkSession) -> Column:
        """Return a struct column with the language prediction for the ``text`` column."""
        broadcast = spark.sparkContext.broadcast(self)
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        predict_udf = make_text_udf(
            spark, lambda texts: broadcast.value.judge(texts.to_pylist()), schema
        )
        return predict_udf(document_text())


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    texts_per_language: int = 2_000,
    ngrams_per_language: int = 100_000,
    false_reject_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and non-null ``lang`` values of ``docs``.

    Up to ``texts_per_language`` distinct texts per language are sampled by hash. Three quarters
    train a model on the ``ngrams_per_language`` most frequent n-grams, which bounds the broadcast
    size. The rest calibrate the thresholds so that roughly ``false_reject_rate`` of valid texts are
    rejected at most. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    if order < 2:
        raise ValueError("order must be at least 2")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            for language in pc.unique(batch["lang"]):
                texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                for _, ngrams, ngram_ids in _iter_ngram_batches(
                    _to_code_points(texts, order)[0], order
                ):
                    columns = {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": pack(
                            ngrams.ravel(), order * np.arange(len(ngrams) + 1)
                        ),
                        "uses": np.bincount(ngram_ids),
                    }
                    yield pa.record_batch(columns).filter(_within_text(ngrams))

    with scratch_scope(docs.sparkSession):
        sample_df = scratch_table(_sample_labelled_texts(docs, texts_per_language))
        is_holdout = F.col("place") % _CALIBRATION_FOLDS == 0
        train_df = sample_df.filter(~is_holdout)
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
        counts = (
            map_batches(train_df, count_ngrams, "lang string, gram binary, uses long")
            .groupBy("lang", "gram")
            .agg(F.sum("uses").alias("uses"))
            .withColumn("place", F.row_number().over(frequency_window))
            .filter(F.col("place") <= ngrams_per_language)
            .toArrow()
        )
        languages = sorted(pc.unique(counts["lang"]).to_pylist())
        if not languages:
            return LanguageIdentifier(order)
        models = [
            _fit_character_model(counts.filter(pc.field("lang") == lang), order)
            for lang in languages
        ]
        holdout_df = sample_df.filter(is_holdout & F.col("lang").isin(languages))
        calibration = Calibration.fit(
            *_score_labelled_texts(holdout_df, languages, models, order),
            false_reject_rate,
        )
    return LanguageIdentifier(order, tuple(languages), tuple(models), calibration)


def _sample_labelled_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts with letters per language, numbered in ``place``."""
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), document_text()
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    text_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")

    # Downsample first so the shuffle scales with the sample size rather than the corpus size.
    fractions = F.map_from_arrays(
        F.lit([language for language, _ in text_counts]).cast("array<string>"),
        F.lit([1.25 * size / count for _, count in text_counts]).cast("array<double>"),
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    sample_df = labelled_df.filter(sample_key < fractions[F.col("lang")]).distinct()
    return sample_df.withColumn("place", row_number).filter(F.col("place") <= size)


def _fit_character_model(counts: pa.Table, order: int) -> CharacterModel:
    ngrams, _ = unpack(counts["gram"].combine_chunks(), np.uint32)
    return CharacterModel.fit(ngrams.reshape(-1, order), counts["uses"].to_numpy())


def _score_labelled_texts(
    texts_df: DataFrame, languages: list[str], models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect cross-entropies, lengths and label indices for a bounded set of labelled texts."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            entropies, lengths = cross_entropies(
                broadcast.value, batch["text"].to_pylist(), order
            )
            packed = pack(entropies.ravel(), len(languages) * np.arange(len(batch) + 1))
            yield pa.record_batch(
                {"lang": batch["lang"], "length": lengths, "entropies": packed}
            )

    scores = map_batches(
        texts_df, score_batches, "lang string, length long, entropies binary"
    ).toArrow()
    entropies, _ = unpack(scores["entropies"].combine_chunks(), np.float64)
    labels = pc.index_in(scores["lang"], pa.array(languages)).to_numpy()
    return entropies.reshape(-1, len(languages)), scores["length"].to_numpy(), labels


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``doc_id`` and a language prediction based only on its full text.

    ``lang_pred`` is the most likely trained language (ties are broken by name), ``score`` is its
    calibrated probability among the trained languages, and ``cross_entropy`` is its bits per
    character. ``rejected`` is true if even the best match exceeds its cross-entropy threshold.

    Null texts and texts without letters are ``und``, score 0 and are rejected. An identifier with
    no trained languages predicts ``und`` for every text, but rejects only those texts. Null ids and
    duplicate rows are processed like any other row, extra columns are ignored, and empty input
    produces empty output.
    """
    prediction = identifier.verdict(docs.sparkSession).alias("verdict")
    return docs.select(doc_id(), prediction).select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    return docs.filter(~identifier.verdict(docs.sparkSession)["rejected"])
