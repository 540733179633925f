"""Normalize claim codes and identifiers to their canonical form.

Checks and reports use exact string matching, so ``PAID`` is treated as a separate status and
bypasses every rule for paid claims. Normalizing first prevents this. Only formatting changes:
values that do not map unambiguously to a valid one are left for the checks to flag.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.text import normalize_text, is_digits, concat_matching_names
from rxsieve.schema import CLAIM_COLUMNS, CODE_LISTS, NDC_DIGITS, NPI_DIGITS
from rxsieve.sources.tables import read_claims

_IDENTIFIERS = ("claim_id", "member_id", "member_state", "pharmacy_id")
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# An NDC has labeler, product and package segments. On drug labels, one may be a digit short.
_NDC_PART_WIDTHS = (5, 4, 2)
_DASHED_NDC = r"\A[0-9]{4,5}-[0-9]{3,4}-[0-9]{1,2}\z"


def standardize_claims(claims: DataFrame) -> DataFrame:
    """Normalize the coded columns and list those that changed in ``respelled_columns``.

    Leading and trailing Unicode whitespace is trimmed. Known codes are converted to their canonical
    case, and states and claim, member and pharmacy IDs are uppercased. NDCs have their dashes
    removed and short segments zero-padded.
    """
    normalized = {
        name: _normalize_code(F.col(name), codes) for name, codes in CODE_LISTS.items()
    }
    normalized |= {name: _normalize_uppercase(F.col(name)) for name in _IDENTIFIERS}
    normalized["ndc_code"] = _normalize_ndc(F.col("ndc_code"))
    normalized["prescriber_npi"] = _extract_padded_digits(
        F.col("prescriber_npi"), NPI_DIGITS
    )

    temp_names = {
        name: f"_standard_{name}" for name in CLAIM_COLUMNS if name in normalized
    }
    changed = concat_matching_names(
        {name: F.isnotnull(temp_names[name]) for name in temp_names}
    )
    return (
        claims.withColumns({temp_names[name]: normalized[name] for name in temp_names})
        .withColumns({name: F.coalesce(temp_names[name], name) for name in temp_names})
        .select(*claims.columns, changed.alias("respelled_columns"))
    )


def _normalize_code(text: Column, codes: Sequence[str]) -> Column:
    """Map ``text`` to its canonical form in ``codes``; null if already canonical or unmatched."""
    code_lookup = F.map_from_arrays(
        F.lit([code.lower() for code in codes]), F.lit(list(codes))
    )
    return F.when(
        ~text.isin(*codes), code_lookup[normalize_text(_trim_whitespace(text))]
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _normalize_uppercase(text: Column) -> Column:
    """Trim ``text`` and uppercase its ASCII letters; null if unchanged."""
    normalized = F.translate(
        _trim_whitespace(text), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.when(text.rlike("[^A-Z0-9]"), F.nullif(normalized, text))


def _extract_padded_digits(text: Column, num_digits: int) -> Column:
    """Trim a whitespace-padded string of ``num_digits`` digits; null for any other value."""
    trimmed = _trim_whitespace(text)
    return F.when(
        (F.octet_length(text) > num_digits) & is_digits(trimmed, num_digits), trimmed
    )


def _normalize_ndc(text: Column) -> Column:
    """Convert a whitespace-padded or dashed NDC to 11-digit format; null for any other value."""
    code = _trim_whitespace(text)
    segments = [
        F.lpad(F.split_part(code, F.lit("-"), F.lit(segment_no)), width, "0")
        for segment_no, width in enumerate(_NDC_PART_WIDTHS, start=1)
    ]
    is_dashed = (F.octet_length(code) > NDC_DIGITS) & code.rlike(_DASHED_NDC)
    return F.when(is_dashed, F.concat(*segments)).otherwise(
        _extract_padded_digits(text, NDC_DIGITS)
    )


def run_standardize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the codes of every claim to their canonical form."""
    return standardize_claims(read_claims(spark, data_dir))
