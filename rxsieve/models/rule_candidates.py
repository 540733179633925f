"""Generate candidate row-level validation rules from a data profile of the clean claims."""

import string
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.functions.rules import is_flagged
from rxsieve.operators.profiling import format_value, value_counts
from rxsieve.scaling import ordered
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import (
    AMOUNT_COLUMNS,
    CLAIM_COLUMNS,
    DATE_COLUMNS,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
)
from rxsieve.session import execute_concurrently
from rxsieve.workspace import checkpoint, scratch_table

# The label selects the training rows, so no rules are mined for it.
_COLUMNS = tuple(name for name in CLAIM_COLUMNS if name != "data_quality_flag")
_COUNT_COLUMNS = tuple(
    name for name in TYPED_COLUMNS if name not in DATE_COLUMNS + AMOUNT_COLUMNS
)

# A fixed date range would fail every future claim, so ranges are learned on date differences.
_DATE_DIFF_EXPRS = {
    "submission_lag_days": "datediff(claim_submission_date, dispensing_date)",
    "member_age_days": "datediff(dispensing_date, member_dob)",
}

_CHARACTER_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]"}


@dataclass(frozen=True)
class CandidateRule:
    """A row-level validation rule. A claim fails if the Spark SQL ``condition`` is false."""

    rule_kind: str
    column_name: str
    condition: str
    related_column: str | None = None


class CleanProfile:
    """Value-count profile of the clean claims, allowing a ``tolerance`` fraction of outliers."""

    def __init__(self, claims: DataFrame, tolerance: float):
        self._clean = claims.filter(~is_flagged())
        self._tolerance = tolerance
        derived_columns = {
            "flagged": is_flagged(),
            **{name: F.expr(expr) for name, expr in _DATE_DIFF_EXPRS.items()},
        }
        counts = value_counts(
            claims.withColumns(derived_columns),
            [*_COLUMNS, *_DATE_DIFF_EXPRS],
            ["flagged"],
        )
        self._all_counts = checkpoint(counts)
        self._counts = self._all_counts.filter(~F.col("flagged"))
        stats_by_column = {
            row.column_name: row for row in _column_stats(self._counts).collect()
        }
        self._filled = _lookup_by_column_name(
            {name: stats.filled for name, stats in stats_by_column.items()}
        )
        self._sizes = {
            name: stats
            for name, stats in stats_by_column.items()
            if name not in _DATE_DIFF_EXPRS
        }

    def candidates(self) -> list[CandidateRule]:
        """Return the unevaluated candidate rules suggested by the profile, excluding allowlists."""
        optional_columns = [
            name
            for name, stats in self._sizes.items()
            if stats.filled < (1 - self._tolerance) * stats.rows
        ]
        rule_builders = [
            self._range_rules,
            *(partial(self._presence_rules, name) for name in optional_columns),
        ]
        return [
            *(
                CandidateRule("NOT_NULL", name, f"{name} IS NOT NULL")
                for name in _COLUMNS
            ),
            *_arithmetic_rules(set(self._sizes) - set(optional_columns)),
            *(
                rule
                for rules in execute_concurrently(
                    self._clean.sparkSession, rule_builders
                )
                for rule in rules
            ),
        ]

    def list_entries(self) -> DataFrame:
        """Return each text column's values and formats, with their support and a ``listed`` flag.

        An entry is treated as noise if its clean claim count is below ``tolerance`` times that of
        the column's typical entry. Singletons are not allowlisted either: their share estimates the
        share of future claims with an unseen value (Good, 1953), so they count as failures.
        """
        entry_by_kind = F.create_map(
            F.lit("VALUE_LIST"), "text", F.lit("FORMAT"), format_mask(F.col("text"))
        )
        row_count = F.col("row_count")
        clean_count = F.col("clean_claims")
        entries = checkpoint(
            self._all_counts.filter(F.isnotnull("text"))
            .select("*", F.explode(entry_by_kind).alias("rule_kind", "entry"))
            .groupBy("rule_kind", "column_name", "entry")
            .agg(
                F.sum(F.when(~F.col("flagged"), row_count).otherwise(0)).alias(
                    "clean_claims"
                ),
                F.sum(F.when(F.col("flagged"), row_count).otherwise(0)).alias(
                    "flagged_claims"
                ),
                F.count_if(~F.col("flagged")).alias("clean_values"),
            )
        )
        typical_support = F.exp(
            F.try_divide(F.sum(clean_count * F.log(clean_count)), F.sum(clean_count))
        ).alias("typical")
        allowlist_stats = entries.groupBy("rule_kind", "column_name").agg(
            typical_support
        )
        is_allowed = (clean_count > 1) & (
            clean_count >= self._tolerance * F.col("typical")
        )
        entries_with_stats = entries.join(
            F.broadcast(allowlist_stats), ["rule_kind", "column_name"]
        )
        return entries_with_stats.withColumn("listed", is_allowed).drop("typical")

    def key_columns(self) -> list[str]:
        """Return the text columns that vary and have duplicates, and so could be determinants."""
        return [
            name
            for name in self.varying_columns()
            if name in TEXT_COLUMNS
            and self._sizes[name].filled > self._sizes[name].values
        ]

    def is_nearly_unique(self, key: str) -> bool:
        """Return whether the cardinality of ``key`` implies it is unique for most clean claims."""
        return 4 * self._sizes[key].values > 3 * self._sizes[key].filled

    def claims_that_share(self, key: str) -> DataFrame:
        """Return the clean claims whose ``key`` value also occurs in another clean claim."""
        duplicate_counts = self._counts.filter(
            (F.col("column_name") == key) & (F.col("row_count") > 1)
        )
        duplicate_keys = checkpoint(duplicate_counts.select(F.col("text").alias(key)))
        return scratch_table(
            lookup_join(self._clean, duplicate_keys, [key], "left_semi")
        )

    def varying_columns(self) -> list[str]:
        """Return all but the near-constant columns, which any key would trivially determine."""
        max_mode_share = 1 - 3 * self._tolerance
        return [
            name
            for name, stats in self._sizes.items()
            if stats.commonest < max_mode_share * stats.filled
        ]

    def _range_rules(self) -> list[CandidateRule]:
        """Build range rules for numbers and date differences, trimming tolerance / 6 per tail."""
        row_count = F.col("row_count")
        number = F.col("number")
        cumulative_count = F.col("reached")
        is_date = F.col("column_name").isin(*DATE_COLUMNS)
        running_totals = ordered.with_group_windows(
            checkpoint(self._counts.filter(number.isNotNull() & ~is_date)),
            keys=["column_name"],
            order=["number"],
            functions={"reached": ordered.running_sum(row_count)},
        )
        tail_count = self._filled * self._tolerance / 6
        null_text = F.lit(None).cast("string")
        bounds = (
            running_totals.filter(
                (cumulative_count > tail_count)
                & (cumulative_count - row_count < self._filled - tail_count)
            )
            .groupBy("column_name")
            .agg(
                format_value(null_text, F.min(number)),
                format_value(null_text, F.max(number)),
            )
        )
        return [
            CandidateRule(
                "RANGE",
                name,
                f"{_DATE_DIFF_EXPRS.get(name, name)} BETWEEN {low} AND {high}",
            )
            for name, low, high in bounds.collect()
        ]

    def _presence_rules(self, optional_column: str) -> list[CandidateRule]:
        """Build a FILLED_WHEN rule from each other text column's top co-occurring value."""
        other_columns = [
            name
            for name in _COLUMNS
            if name in TEXT_COLUMNS and name != optional_column
        ]
        modes = (
            value_counts(
                self._clean.filter(F.isnotnull(optional_column)), other_columns
            )
            .filter(F.isnotnull("text"))
            .groupBy("column_name")
            .agg(F.max(F.struct("row_count", "text"))["text"])
        )
        return [
            CandidateRule(
                "FILLED_WHEN",
                optional_column,
                f"({optional_column} IS NOT NULL) = ({related_column} = {_quote_sql_string(value)})",
                related_column,
            )
            for related_column, value in modes.collect()
        ]


def _column_stats(counts: DataFrame) -> DataFrame:
    has_value = F.isnotnull("text") | F.isnotnull("number")
    non_null_count = F.when(has_value, F.col("row_count")).otherwise(0)
    return counts.groupBy("column_name").agg(
        F.sum("row_count").alias("rows"),
        F.sum(non_null_count).alias("filled"),
        F.max(non_null_count).alias("commonest"),
        F.count_if(has_value).alias("values"),
    )


def _lookup_by_column_name(value_by_column: dict[str, int]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("column_name") == name, value)
            for name, value in value_by_column.items()
        ),
        F.lit(0),
    )


def format_mask(text: Column) -> Column:
    """Replace digits in ``text`` with 9, uppercase letters with A and lowercase letters with a."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return F.translate(text, characters, "9" * 10 + "A" * 26 + "a" * 26)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_to_regex(shape: str) -> str:
    """Convert a format mask such as AA9999 to a regular expression."""
    runs = ((symbol, len(list(run))) for symbol, run in groupby(shape))
    return "".join(
        _CHARACTER_CLASSES.get(symbol, rf"\x{{{ord(symbol):x}}}") + f"{{{length}}}"
        for symbol, length in runs
    )


def allowlist_condition(rule_kind: str, column: str, entries: Sequence[str]) -> str:
    """Build a Spark SQL predicate that checks ``column`` against the allowed values or formats."""
    if rule_kind == "VALUE_LIST":
        return f"{column} IN ({', '.join(map(_quote_sql_string, entries))})"
    pattern = rf"\A({'|'.join(map(_format_to_regex, entries))})\z"
    return f"{column} RLIKE {_quote_sql_string(pattern)}"


def _arithmetic_rules(required_columns: Container[str]) -> Iterator[CandidateRule]:
    """Yield ORDER and SUM rules for ``required_columns`` only, since null operands never fail."""
    date_columns, count_columns, amount_columns = (
        [name for name in column_group if name in required_columns]
        for column_group in (DATE_COLUMNS, _COUNT_COLUMNS, AMOUNT_COLUMNS)
    )
    for comparable_columns in (date_columns, count_columns, amount_columns):
        for low, high in permutations(comparable_columns, 2):
            yield CandidateRule("ORDER", low, f"{low} <= {high}", high)
    for total in amount_columns:
        for addends in combinations(
            [name for name in amount_columns if name != total], 2
        ):
            yield CandidateRule("SUM", total, f"{total} = {' + '.join(addends)}")
