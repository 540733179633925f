"""Member utilization metrics: medication adherence, multiple-provider use and out-of-pocket excess.

Claims are pre-aggregated by day or provider, so no single task processes all of a member's claims.
A placeholder member id is shared by many people, so its rows are flagged ``is_placeholder`` and do
not describe an individual member.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions.hashing import digest
from rxsieve.functions.numbers import decimal_literal, total, sum_or_zero
from rxsieve.functions.rules import all_not_null, invalid_ndc, is_paid, missing_npi
from rxsieve.schema import (
    CLAIM_COLUMNS,
    FILL_KEY,
    PLACEHOLDER_MEMBERS,
    THERAPY_KEY,
    TOTAL_TYPE,
)
from rxsieve.sources.tables import read_claims

# A days_supply value outside this range is treated as a data entry error.
PLAUSIBLE_SUPPLY = (1, 366)

# Medicare Part D out-of-pocket cap for covered drugs, in dollars, by year.
PART_D_CAPS = {2025: 2000, 2026: 2100}


def _is_placeholder(placeholders: Sequence[str]) -> Column:
    return F.col("member_id").isin(list(placeholders))


def medication_adherence(
    claims: DataFrame,
    pdc_threshold: float = 0.8,
    placeholders: Sequence[str] = PLACEHOLDER_MEMBERS,
) -> DataFrame:
    """Compute the proportion of days covered (PDC) per member, drug and year.

    Only groups with at least two paid fills are returned. The period runs from the year's first
    fill to year end. An early refill starts once the previous supply is exhausted, and supply
    remaining at year end is not counted. Same-day claims count as one fill with their largest
    plausible days supply. A fill with no plausible supply covers no days and is counted in
    ``unusable_supplies``. ``is_malformed_ndc`` flags codes that may represent several drugs.
    """
    day = F.col("day")
    supply = F.col("supply")
    year = F.col("year")
    valid_supply = F.when(
        F.col("days_supply").between(*PLAUSIBLE_SUPPLY), F.col("days_supply")
    )
    fills = (
        claims.filter(is_paid() & all_not_null(*FILL_KEY))
        .groupBy(
            *THERAPY_KEY, F.year("dispensing_date").alias("year"), "dispensing_date"
        )
        .agg(F.zeroifnull(F.max(valid_supply)).alias("supply"))
        .withColumn("day", F.unix_date("dispensing_date"))
    )
    # A fill starts after all supply dispensed since the last coverage gap. That gap ends at the
    # fill with the largest (day - prior supply), so the start follows from a running maximum.
    running_window = Window.partitionBy(*THERAPY_KEY, year).orderBy(day)
    supplied_before = F.col("supplied_before")
    coverage_start = supplied_before + F.max(day - supplied_before).over(running_window)
    next_year_start = F.unix_date(F.make_date(year + 1, F.lit(1), F.lit(1)))
    covered = F.greatest(F.least(supply, next_year_start - coverage_start), F.lit(0))
    covered_days = F.col("covered_days")
    period_days = F.col("period_days")
    return (
        fills.withColumn("supplied_before", F.sum(supply).over(running_window) - supply)
        .withColumn("covered", covered)
        .groupBy(*THERAPY_KEY, year)
        .agg(
            F.count("*").alias("fill_count"),
            F.min("dispensing_date").alias("first_fill_date"),
            (next_year_start - F.min(day)).alias("period_days"),
            F.sum("covered").cast("int").alias("covered_days"),
            F.count_if(supply == 0).alias("unusable_supplies"),
        )
        .filter(F.col("fill_count") >= 2)
        .withColumn("covered_share", covered_days / period_days)
        .withColumn(
            "is_adherent", covered_days >= decimal_literal(pdc_threshold) * period_days
        )
        .withColumn("is_placeholder", _is_placeholder(placeholders))
        .withColumn("is_malformed_ndc", invalid_ndc())
    )


def multiple_provider_use(
    claims: DataFrame,
    min_pharmacies: int = 3,
    min_prescribers: int = 3,
    placeholders: Sequence[str] = PLACEHOLDER_MEMBERS,
) -> DataFrame:
    """Return members who got the same drug from multiple pharmacies and prescribers in a half-year.

    No single provider sees all of these fills. This is a common early indicator of overutilization,
    or of several people being billed under one member id.
    """
    first_month = F.when(F.month("dispensing_date") <= 6, 1).otherwise(7)
    half_year_start = F.make_date(F.year("dispensing_date"), first_month, F.lit(1))
    # Explode each claim into a pharmacy row and a prescriber row. Totals use only the pharmacy row.
    providers = F.array("pharmacy_id", F.when(~missing_npi(), F.col("prescriber_npi")))
    is_pharmacy = F.col("role") == 0
    has_provider = F.isnotnull("provider")
    return (
        claims.filter(is_paid() & all_not_null(*FILL_KEY))
        .select(
            *THERAPY_KEY,
            half_year_start.alias("half_year_start"),
            "plan_paid_amount",
            F.posexplode(providers).alias("role", "provider"),
        )
        .groupBy(*THERAPY_KEY, "half_year_start", "role", "provider")
        .agg(F.count("*").alias("claims"), total("plan_paid_amount").alias("plan_paid"))
        .groupBy(*THERAPY_KEY, "half_year_start")
        .agg(
            F.count_if(is_pharmacy & has_provider).alias("pharmacy_count"),
            F.count_if(~is_pharmacy & has_provider).alias("prescriber_count"),
            F.sum(F.when(is_pharmacy, F.col("claims"))).alias("paid_claims"),
            sum_or_zero(F.when(is_pharmacy, F.col("plan_paid"))).alias(
                "total_plan_paid"
            ),
        )
        .filter(F.col("pharmacy_count") >= min_pharmacies)
        .filter(F.col("prescriber_count") >= min_prescribers)
        .withColumn("is_placeholder", _is_placeholder(placeholders))
    )


def out_of_pocket_excess(
    claims: DataFrame,
    plan_type: str = "Medicare Part D",
    caps: Mapping[int, float] = PART_D_CAPS,
    placeholders: Sequence[str] = PLACEHOLDER_MEMBERS,
) -> DataFrame:
    """Return the members of a plan whose total copay on paid claims exceeds the annual cap.

    ``excess_copay`` is the amount owed to the member, and ``cap_passed_on`` is the first dispensing
    date on which the running total exceeds the cap. Exact duplicate rows count as one payment.

    No cap applies before the first year in ``caps``. A later year without an entry falls back to
    the most recent prior cap and is flagged ``is_cap_assumed``.
    """
    year = F.year("dispensing_date")
    cap = F.col("yearly_cap")
    total_copay = F.col("total_copay")
    caps_desc = sorted(caps.items(), reverse=True)
    applicable_cap = F.coalesce(
        *(
            F.when(year >= start_year, decimal_literal(amount))
            for start_year, amount in caps_desc
        )
    )
    running_window = Window.partitionBy("member_id", "year").orderBy("dispensing_date")
    return (
        claims.filter(
            is_paid() & (F.col("plan_type") == plan_type) & (year >= min(caps))
        )
        .filter(all_not_null("member_id", "copay_amount"))
        .select("member_id", "dispensing_date", "copay_amount", digest(*CLAIM_COLUMNS))
        .distinct()
        .withColumns({"year": year, "yearly_cap": applicable_cap.cast(TOTAL_TYPE)})
        .groupBy("member_id", "year", cap, "dispensing_date")
        .agg(total("copay_amount").alias("copay"))
        .withColumn("over_cap", F.sum("copay").over(running_window) > cap)
        .groupBy("member_id", "year", cap)
        .agg(
            F.min(F.when(F.col("over_cap"), F.col("dispensing_date"))).alias(
                "cap_passed_on"
            ),
            total("copay").alias("total_copay"),
        )
        .filter(total_copay > cap)
        .withColumn("excess_copay", (total_copay - cap).cast(TOTAL_TYPE))
        .withColumn("is_cap_assumed", ~F.col("year").isin(*caps))
        .withColumn("is_placeholder", _is_placeholder(placeholders))
    )


def run_medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of days covered per member, drug and year."""
    return medication_adherence(read_claims(spark, data_dir))


def run_multiple_provider_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members who get the same drug from multiple pharmacies and prescribers."""
    return multiple_provider_use(read_claims(spark, data_dir))


def run_out_of_pocket_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Medicare Part D members who paid more than the yearly cap."""
    return out_of_pocket_excess(read_claims(spark, data_dir))
