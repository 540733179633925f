"""Case tracking for the triage team: when each rule violation began and what resolved it.

A claim's history is a sequence of *states*: first the aggregate of its loaded rows, then each of
its message versions. A *case* is a maximal run of consecutive states that violate the same rule.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.rules import all_not_null, violates_any_rule, broken_rules
from rxsieve.operators.messages import (
    VERSION_ORDER,
    is_type,
    is_version,
    split_by_arrival,
)
from rxsieve.scaling import ordered
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import MESSAGE_SCHEMA
from rxsieve.session import execute_concurrently
from rxsieve.sources.batch_tables import BATCH_NO, BatchTable, UpsertTable
from rxsieve.sources.tables import read_claims, read_messages
from rxsieve.workspace import checkpoint, new_scratch_path

_STATE_SCHEMA = """
    claim_id STRING, sent_at TIMESTAMP, message_id BIGINT, message_type STRING, broken ARRAY<STRING>
"""
_CASE_SCHEMA = """
    claim_id STRING, rule_name STRING, case_no INT, opened_at TIMESTAMP,
    failed_corrections BIGINT, closed_at TIMESTAMP, closed_by STRING
"""
_CLAIM_KEY = ["claim_id"]
_CASE_KEY = ["claim_id", "rule_name", "case_no"]


def _broken_rule_names(conditions: dict[str, Column]) -> Column:
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names).alias("broken")


def find_cases(states: DataFrame) -> DataFrame:
    """Derive cases from ``states``, the full deduplicated history of a set of claims.

    The state from the initial load has a null ``sent_at``.
    """
    with_previous = ordered.with_group_windows(
        states, _CLAIM_KEY, VERSION_ORDER, {"before": ordered.previous("broken")}
    )
    previous_violations = F.coalesce("before.broken", F.array())
    is_violation = F.col("breaks")
    opens_case = F.col("opens")
    transitions = checkpoint(
        with_previous.withColumn(
            "rule_name", F.explode(F.array_union("broken", previous_violations))
        )
        .withColumn("breaks", F.array_contains("broken", F.col("rule_name")))
        .withColumn("opens", ~F.array_contains(previous_violations, F.col("rule_name")))
        .drop("broken", "before")
    )
    case_no = {"case_no": ordered.running_sum(opens_case.cast("int"))}
    return (
        ordered.with_group_windows(
            transitions, ["claim_id", "rule_name"], VERSION_ORDER, case_no
        )
        .groupBy(*_CASE_KEY)
        .agg(
            F.min(F.when(opens_case, F.col("sent_at"))).alias("opened_at"),
            F.count_if(is_violation & ~opens_case & is_type("CORRECT")).alias(
                "failed_corrections"
            ),
            F.min(F.when(~is_violation, F.col("sent_at"))).alias("closed_at"),
            F.min(F.when(~is_violation, F.col("message_type"))).alias("closed_by"),
        )
    )


class CaseStore:
    """A table of cases, stored in ``folder`` and updated incrementally from message batches.

    A late-arriving message may split a case, so each batch recomputes the cases of the affected
    claims from their stored states. Adding a state never reduces the number of cases, so the upsert
    overwrites every existing case of an affected claim.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str, keys: list[str]) -> UpsertTable:
            return UpsertTable(
                spark, f"{folder}/{name}", schema, keys, parted_by=_CLAIM_KEY
            )

        self._spark = spark
        self._states = make_table("states", _STATE_SCHEMA, ["claim_id", "message_id"])
        self._cases = make_table("cases", _CASE_SCHEMA, _CASE_KEY)
        self._set_aside = BatchTable(spark, f"{folder}/set_aside", MESSAGE_SCHEMA)

    def create(self, claims: DataFrame) -> None:
        """Write the cases found in ``claims`` as batch 0. No-op if already initialized."""
        if self._cases.batches():
            return
        empty_messages = self._set_aside.read([]).drop(BATCH_NO)
        violations = empty_messages.unionByName(claims, allowMissingColumns=True)
        violations = violations.filter(violates_any_rule())
        violated_rules = _broken_rule_names(
            {name: F.bool_or(condition) for name, condition in broken_rules().items()}
        )
        states = violations.filter(all_not_null("claim_id"))
        states = states.groupBy("claim_id", *VERSION_ORDER, "message_type").agg(
            violated_rules
        )
        self._add(states, violations, 0)

    def apply(self, messages: DataFrame, batch_no: int) -> None:
        """Apply a message batch unless already applied. Batch numbers must increase from 1."""
        applied_batches = self._cases.batches()
        if batch_no in applied_batches:
            return
        if batch_no < max(applied_batches, default=0):
            raise ValueError(
                f"Batch {batch_no} comes after batch {applied_batches[-1]} was applied"
            )
        not_void = ~is_type("VOID")
        violated_rules = _broken_rule_names(
            {name: not_void & condition for name, condition in broken_rules().items()}
        )
        versions = messages.filter(is_version())
        states = versions.select(
            *_CLAIM_KEY, *VERSION_ORDER, "message_type", violated_rules
        ).distinct()
        self._add(states, messages.filter(not_void & violates_any_rule()), batch_no)

    def read(self) -> DataFrame:
        """Return one row per case. ``closed_at`` and ``closed_by`` are null for open cases."""
        return self._cases.read()

    def set_aside(self) -> DataFrame:
        """Return claims and messages that violate a rule but have no claim id to track them by."""
        quarantined = self._set_aside.read(self._cases.batches()).drop(BATCH_NO)
        is_message = F.isnotnull("message_id")
        return quarantined.filter(~is_message).union(
            quarantined.filter(is_message).distinct()
        )

    def _add(self, states: DataFrame, violations: DataFrame, batch_no: int) -> None:
        states = checkpoint(states)
        affected_ids = states.select(*_CLAIM_KEY)
        previous_states = self._states.read(
            before=batch_no,
            only=lambda df: lookup_join(
                df, affected_ids.distinct(), _CLAIM_KEY, "left_semi"
            ),
            near=affected_ids,
        )
        cases, _, _ = execute_concurrently(
            self._spark,
            [
                lambda: checkpoint(
                    find_cases(
                        checkpoint(states.unionByName(previous_states).distinct())
                    )
                ),
                lambda: self._states.write(states, batch_no),
                lambda: self._set_aside.write(
                    violations.filter(F.isnull("claim_id")), batch_no
                ),
            ],
        )
        self._cases.write(cases, batch_no)


def defect_case_tracking(
    claims: DataFrame, batches: Iterable[DataFrame], folder: str
) -> DataFrame:
    """Write the cases of ``claims`` to ``folder``, apply ``batches``, and return all cases.

    Rerunning after an interruption resumes from the first unapplied batch.
    """
    store = CaseStore(claims.sparkSession, folder)
    store.create(claims)
    for batch_no, messages in enumerate(batches, start=1):
        store.apply(messages, batch_no)
    return store.read()


def run_defect_case_tracking(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Track each claim's rule violations until a message resolves them."""
    message_batches = split_by_arrival(read_messages(spark, data_dir), batches)
    return defect_case_tracking(
        read_claims(spark, data_dir), message_batches, new_scratch_path(spark, "cases")
    )
