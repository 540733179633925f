"""Count-based probabilistic classifier used by the label and rejection models.

Claims are grouped into cells by a few integer-encoded features. Each cell's class frequencies are
recursively smoothed towards those of its parent cell, which omits the last feature, so rare and
unseen cells back off to coarser estimates. Training takes a single aggregation and is fully
deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.functions.text import index_in_choices
from rxsieve.sources.tables import write_table

# Caps the data collected during training and broadcast during scoring, regardless of input size.
MAX_CELLS = 100_000


@dataclass(frozen=True)
class Feature:
    """A feature column encoded as integers from 0 to ``size - 1``."""

    code: Column
    size: int


def yes_no(condition: Column) -> Feature:
    """Encode ``condition`` as a binary feature, treating null as false."""
    return Feature(condition.eqNullSafe(True).cast("int"), 2)


def categorical_feature(column: str, categories: Sequence[str]) -> Feature:
    """Index-encode a column against ``categories``, with an extra code for all other values."""
    return Feature(index_in_choices(F.col(column), categories), len(categories) + 1)


def binned_feature(value: Column, thresholds: Sequence[float]) -> Feature:
    """Bin ``value`` by the number of ``thresholds`` it exceeds, with an extra bin for null."""
    bin_index = sum((value > threshold).cast("int") for threshold in thresholds)
    return Feature(
        F.coalesce(bin_index, F.lit(len(thresholds) + 1)), len(thresholds) + 2
    )


class FrequencyModel:
    """Classifier that predicts ``target`` among ``classes``. List the strongest features first.

    ``prior_claims`` is the smoothing strength: the pseudocount for the parent cell's frequencies.
    """

    def __init__(
        self,
        features: Sequence[Feature],
        target: str,
        classes: Sequence[str],
        prior_claims: float = 20,
    ):
        self._sizes = [feature.size for feature in features]
        if math.prod(self._sizes) > MAX_CELLS:
            raise ValueError(f"The features form more than {MAX_CELLS} cells")
        self._cell = F.lit(0)
        for feature in features:
            self._cell = self._cell * feature.size + feature.code
        self._target = target
        self._classes = classes
        self._prior_claims = prior_claims

    def train(self, claims: DataFrame, path: str) -> None:
        """Train on the claims with a known class and write the model to ``path``."""
        class_aggs = [
            F.count_if(F.col(self._target) == name).alias(name)
            for name in self._classes
        ]
        observed = claims.groupBy(self._cell.alias("cell")).agg(*class_aggs).toArrow()
        counts = np.zeros((math.prod(self._sizes), len(self._classes)))
        counts[observed["cell"].to_numpy()] = np.column_stack(
            [observed[name] for name in self._classes]
        )

        probabilities = np.full((1, len(self._classes)), 1 / len(self._classes))
        for size in [1, *self._sizes]:
            prior = self._prior_claims * np.repeat(probabilities, size, axis=0)
            posterior = prior + counts.reshape(len(prior), -1, len(self._classes)).sum(
                axis=1
            )
            probabilities = posterior / posterior.sum(axis=1, keepdims=True)

        cell_ids = np.arange(len(counts), dtype=np.int32)
        model = pa.table({"cell": cell_ids, "probabilities": list(probabilities)})
        write_table(claims.sparkSession.createDataFrame(model).coalesce(1), path)

    def score(self, claims: DataFrame, path: str) -> DataFrame:
        """Add per-class ``probabilities`` using the model stored at ``path``."""
        reader = claims.sparkSession.read.schema(
            "cell INT, probabilities ARRAY<DOUBLE>"
        )
        model = F.broadcast(reader.parquet(path))
        return claims.join(model, self._cell == F.col("cell"), "left").drop("cell")
