"""Validate claims against enrolment spans and prior authorization periods.

Intervals are inclusive, and a null end date means open-ended. Overlapping or duplicate intervals
never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month, month_index_to_date, month_index
from rxsieve.functions.numbers import divide_half_up, sum_or_zero
from rxsieve.functions.rules import all_not_null, is_off_formulary, is_paid
from rxsieve.scaling.hot_keys import find_hot_keys
from rxsieve.scaling.joins import salted_join
from rxsieve.schema import FILL_KEY, PLAN_TYPES, THERAPY_KEY, TOTAL_TYPE
from rxsieve.sources.tables import read_claims, read_table
from rxsieve.workspace import checkpoint

# End value for open-ended intervals; greater than any valid day or month index.
_OPEN_END_SENTINEL = 2**31 - 2


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent integer intervals (``start``, ``end``) for each key.

    Spans with the same start are merged first, so each window partition has at most one row per
    day or month.
    """
    by_start = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.filter(F.col("start") <= F.col("end"))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > previous_max_end + 1)
        .withColumn("span_no", F.count_if("after_gap").over(by_start))
        .groupBy(*keys, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span_no")
    )


def eligibility_audit(claims: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return paid claims whose member was not enrolled in the billed plan on the dispensing date.

    The ``reason`` is UNKNOWN_MEMBER, NOT_COVERED (no active plan on that date) or OTHER_PLAN.
    """
    paid = claims.filter(
        is_paid() & all_not_null("member_id", "dispensing_date")
    ).select(
        "claim_id", "member_id", "plan_type", "dispensing_date", "plan_paid_amount"
    )
    spans = coverage.filter(all_not_null("member_id")).select(
        "member_id",
        "plan_type",
        F.unix_date("covered_from").alias("start"),
        F.coalesce(F.unix_date("covered_to"), F.lit(_OPEN_END_SENTINEL)).alias("end"),
    )
    is_active = F.unix_date("dispensing_date").between(F.col("start"), F.col("end"))
    member_key = ["member_id"]
    member_plan_key = ["member_id", "plan_type"]
    known_members = spans.groupBy(*member_key).agg(F.lit(True).alias("known"))

    hot_keys = find_hot_keys(paid, member_key)
    plan_spans = merge_spans(spans, member_plan_key)
    member_spans = merge_spans(spans, member_key)
    ineligible = salted_join(
        paid, plan_spans, member_plan_key, "left_anti", is_active, hot_keys
    )
    ineligible = salted_join(
        ineligible, member_spans, member_key, "left", is_active, hot_keys
    )
    ineligible = salted_join(
        ineligible, known_members, member_key, "left", hot=hot_keys
    )
    reason = (
        F.when(F.isnull("known"), "UNKNOWN_MEMBER")
        .when(F.isnull("start"), "NOT_COVERED")
        .otherwise("OTHER_PLAN")
    )
    return ineligible.select(*paid.columns, reason.alias("reason"))


def spend_per_member_month(
    claims: DataFrame, coverage: DataFrame, plan_types: Sequence[str] = PLAN_TYPES
) -> DataFrame:
    """Compute enrolment, spend and spend per member by plan and month over the claims' date range.

    Enrolment is a running sum of +1/-1 events, which avoids exploding spans into monthly rows.
    """
    monthly_spend = checkpoint(
        claims.filter(all_not_null("dispensing_date"))
        .groupBy(
            F.when(is_paid(), F.col("plan_type")).alias("plan_type"),
            month_index("dispensing_date").alias("month"),
        )
        .agg(measures.total_plan_paid())
    )
    calendar = (
        monthly_spend.agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
        .select(F.explode("months").alias("month"), F.lit(True).alias("in_calendar"))
        .withColumn("plan_type", F.explode(F.array(*map(F.lit, plan_types))))
    )
    is_selected_plan = F.col("plan_type").isin(*plan_types)
    spans = coverage.filter(all_not_null("member_id") & is_selected_plan).filter(
        F.col("covered_from") <= F.coalesce("covered_to", "covered_from")
    )
    spans = spans.withColumns(
        {
            "start": month_index("covered_from"),
            "end": F.coalesce(month_index("covered_to"), F.lit(_OPEN_END_SENTINEL)),
        }
    )
    start_event = F.struct(F.col("start").alias("month"), F.lit(1).alias("joined"))
    end_event = F.struct((F.col("end") + 1).alias("month"), F.lit(-1).alias("joined"))
    enrolment_events = merge_spans(spans, ["member_id", "plan_type"]).select(
        "plan_type", F.inline(F.array(start_event, end_event))
    )
    enrolled_count = F.sum("joined").over(
        Window.partitionBy("plan_type").orderBy("month")
    )
    spend_per_member = divide_half_up(
        F.col("total_plan_paid"), F.col("enrolled_members"), TOTAL_TYPE
    )
    return (
        calendar.unionByName(
            monthly_spend.filter(is_selected_plan), allowMissingColumns=True
        )
        .unionByName(enrolment_events, allowMissingColumns=True)
        .groupBy("plan_type", "month")
        .agg(
            F.bool_or("in_calendar").alias("in_calendar"),
            F.sum("joined").alias("joined"),
            sum_or_zero("total_plan_paid").alias("total_plan_paid"),
        )
        .withColumn("enrolled_members", F.zeroifnull(enrolled_count))
        .filter("in_calendar")
        .select(
            month_index_to_date(F.col("month")).alias("month_start"),
            "plan_type",
            "enrolled_members",
            "total_plan_paid",
            spend_per_member.alias("plan_paid_per_member"),
        )
    )


def prior_auth_audit(claims: DataFrame, auths: DataFrame) -> DataFrame:
    """Validate paid claims that require or report prior authorization against approved records.

    Returns the lowest covering ``auth_id`` and a ``finding``: CONFIRMED, FLAG_WITHOUT_AUTH,
    AUTH_WITHOUT_FLAG or UNAUTHORIZED.
    """
    has_auth_flag = F.col("prior_auth_flag") == "Y"
    claims_to_audit = claims.filter(
        is_paid() & (is_off_formulary() | has_auth_flag)
    ).select("claim_id", *FILL_KEY, "plan_paid_amount", "prior_auth_flag")
    auth_id = F.col("auth_id")
    finding = (
        F.when(has_auth_flag & auth_id.isNotNull(), "CONFIRMED")
        .when(has_auth_flag, "FLAG_WITHOUT_AUTH")
        .when(auth_id.isNotNull(), "AUTH_WITHOUT_FLAG")
        .otherwise("UNAUTHORIZED")
    )
    return (
        with_covering_auth(claims_to_audit, auths)
        .withColumn("finding", finding)
        .drop("prior_auth_flag")
    )


def with_covering_auth(claims: DataFrame, auths: DataFrame) -> DataFrame:
    """Add the lowest approved ``auth_id`` that covers the fill, or null if there is none."""
    claims_with_month = claims.select("*", dispensing_month())
    calendars = _authorization_calendars(claims_with_month, auths)
    auth_id = F.get("auth_by_day", F.dayofmonth("dispensing_date") - 1).alias("auth_id")
    joined = salted_join(claims_with_month, calendars, [*THERAPY_KEY, "month_start"])
    return joined.select(*claims.columns, auth_id)


def _authorization_calendars(claims: DataFrame, auths: DataFrame) -> DataFrame:
    """Build an array of each day's lowest approved auth_id per member, drug and month with claims.

    Authorizations join to months and each claim to one array, which avoids a many-to-many join.
    """
    claim_months = claims.groupBy(*THERAPY_KEY).agg(
        F.collect_set("month_start").alias("months")
    )
    approved = auths.filter(F.col("decision") == "Approved").drop("decision")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    daily_auth_ids = [
        F.min(F.when(F.lit(day).between(first_day, last_day), F.col("auth_id")))
        for day in range(31)
    ]
    return (
        salted_join(approved, claim_months, THERAPY_KEY, "inner")
        .withColumn("month_start", F.explode("months"))
        .withColumn("first_day", F.datediff("valid_from", "month_start"))
        .withColumn(
            "last_day",
            F.coalesce(
                F.datediff("valid_to", "month_start"), F.lit(_OPEN_END_SENTINEL)
            ),
        )
        .filter((first_day < 31) & (last_day >= 0))
        .groupBy(*THERAPY_KEY, "month_start")
        .agg(F.array(*daily_auth_ids).alias("auth_by_day"))
    )


def run_eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paid claims of members who were not enrolled in the billed plan."""
    coverage = read_table(spark, data_dir, "member_coverage")
    return eligibility_audit(read_claims(spark, data_dir), coverage)


def run_spend_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's spend per member per month (PMPM)."""
    coverage = read_table(spark, data_dir, "member_coverage")
    return spend_per_member_month(read_claims(spark, data_dir), coverage)


def run_prior_auth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate paid claims against prior authorization records."""
    auths = read_table(spark, data_dir, "prior_auths")
    return prior_auth_audit(read_claims(spark, data_dir), auths)
