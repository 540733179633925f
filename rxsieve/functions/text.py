"""Predicates and helpers for string columns. Comparisons are case- and whitespace-sensitive."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_digits(text: Column, length: int) -> Column:
    """Check whether ``text`` is exactly ``length`` ASCII digits; a trailing newline fails."""
    return text.rlike(rf"\A[0-9]{{{length}}}\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or only spaces. Tabs and other whitespace are not blank."""
    return F.rtrim(text) == ""


def normalize_text(text: Column) -> Column:
    """Trim spaces from ``text`` and lowercase its ASCII letters, regardless of locale."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def index_in_choices(value: Column, choices: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``choices``; unknowns and nulls sort last."""
    index_expr = F.when(value == choices[0], 0)
    for index, choice in enumerate(choices[1:], start=1):
        index_expr = index_expr.when(value == choice, index)
    return index_expr.otherwise(len(choices))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of the true conditions into one row each."""
    return F.explode(
        F.split(F.nullif(concat_matching_names(conditions), F.lit("")), ",")
    )
