"""Plan spend concentration, improper payments, recovery worklists and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions import rules
from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.numbers import (
    decimal_literal,
    total,
    sum_or_zero,
    integer_divide,
)
from rxsieve.operators.duplicates import DEDUP_ORDER
from rxsieve.scaling import ordered
from rxsieve.scaling.ranges import explode_range
from rxsieve.scaling.sampling import mark_sample
from rxsieve.schema import FILL_KEY, TOTAL_TYPE
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint, scratch_table

AUDIT_STRATA = ("plan_type", "drug_tier")
AUDIT_COLUMNS = (
    "claim_id",
    "member_id",
    "pharmacy_id",
    "dispensing_date",
    "plan_paid_amount",
)


def improper_payment_exposure(claims: DataFrame) -> DataFrame:
    """Sum duplicate payments, formulary conflict payments and excess copays per plan and month.

    Only paid claims are included. A conflict that is also a duplicate counts only as a duplicate,
    so the two amounts can be added without double counting.
    """
    paid = claims.filter(rules.is_paid())
    is_duplicate = F.col("place") > 1
    is_conflict = ~is_duplicate & rules.formulary_conflict()
    plan_paid = F.col("plan_paid_amount")
    overage = F.when(
        rules.copay_exceeds_paid(), F.col("copay_amount") - F.col("paid_amount")
    )
    return (
        ordered.with_sparse_group_windows(
            paid, FILL_KEY, DEDUP_ORDER, {"place": ordered.position()}
        )
        .groupBy("plan_type", dispensing_month())
        .agg(
            F.count("*").alias("paid_claims"),
            F.count_if(is_duplicate).alias("duplicate_count"),
            F.count_if(is_conflict).alias("conflict_count"),
            sum_or_zero(plan_paid).alias("total_plan_paid"),
            sum_or_zero(F.when(is_duplicate, plan_paid)).alias("duplicate_plan_paid"),
            sum_or_zero(F.when(is_conflict, plan_paid)).alias("conflict_plan_paid"),
            sum_or_zero(overage).alias("copay_overage"),
        )
    )


def recovery_worklist(claims: DataFrame, share: float = 0.8) -> DataFrame:
    """Return the fewest formulary conflicts that cover ``share`` of each pharmacy's overpayment."""
    amount = F.col("plan_paid_amount")
    conflicts = claims.filter(rules.formulary_conflict() & (amount > 0))
    ranked = ordered.with_group_windows(
        conflicts.select("pharmacy_id", "claim_id", amount),
        keys=["pharmacy_id"],
        order=[-amount, "claim_id"],
        functions={
            "work_order": ordered.position(),
            "running_amount": ordered.running_sum(amount),
            "pharmacy_amount": ordered.group_sum(amount),
        },
    )
    running_total = F.col("running_amount").cast(TOTAL_TYPE)
    pharmacy_total = F.col("pharmacy_amount").cast(TOTAL_TYPE)
    return ranked.filter(
        running_total - amount < pharmacy_total * decimal_literal(share)
    ).select(
        "pharmacy_id", "work_order", "claim_id", amount, running_total, pharmacy_total
    )


def member_spend_concentration(claims: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute plan spend and cumulative share per member percentile band, highest spend first."""
    plan_paid = F.col("plan_paid_amount")
    member_spend = checkpoint(
        claims.filter(rules.all_not_null("member_id"))
        .groupBy("member_id")
        .agg(
            sum_or_zero(plan_paid).alias("spend"),
            sum_or_zero(F.when(rules.is_high_tier(), plan_paid)).alias(
                "high_tier_spend"
            ),
        )
    )
    ranked = ordered.with_group_windows(
        member_spend,
        keys=[],
        order=[-F.col("spend"), "member_id"],
        functions={"place": ordered.position(), "members": ordered.group_sum(F.lit(1))},
    )
    band = integer_divide(F.col("place") * num_bands - 1, F.col("members")) + 1
    per_band = ranked.groupBy(band.cast("int").alias("percentile_band")).agg(
        F.count("*").alias("member_count"),
        total("spend").alias("total_plan_paid"),
        total("high_tier_spend").alias("high_tier_plan_paid"),
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    running_total = F.sum("total_plan_paid").over(Window.orderBy("percentile_band"))
    grand_total = F.sum("total_plan_paid").over(Window.partitionBy())
    return per_band.withColumn(
        "cumulative_share", F.try_divide(running_total.cast("double"), grand_total)
    )


def audit_sample(claims: DataFrame, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Draw a reproducible random sample of paid claims, stratified by plan and tier.

    Each stratum contributes ``rate`` of its rows, rounded up. Identical rows are counted and
    assigned copy numbers so that each is a separate sampling candidate.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must be from 0 to 1, not {rate}")
    paid = claims.filter(rules.is_paid()).select(*AUDIT_STRATA, *AUDIT_COLUMNS)
    row_counts = scratch_table(paid.groupBy(*paid.columns).count())
    marked = mark_sample(
        explode_range(row_counts, "copy_no", F.lit(1), F.col("count")).drop("count"),
        strata=AUDIT_STRATA,
        identity=[*AUDIT_COLUMNS, "copy_no"],
        size=lambda stratum_size: F.ceil(stratum_size * decimal_literal(rate)),
        seed=seed,
    )
    return marked.filter("selected").drop("selected", "copy_no")


def run_improper_payment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment exposure from duplicates, formulary conflicts and excess copays."""
    return improper_payment_exposure(read_claims(spark, data_dir))


def run_recovery_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments to recover first from each pharmacy."""
    return recovery_worklist(read_claims(spark, data_dir))


def run_member_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plan spend per member percentile."""
    return member_spend_concentration(read_claims(spark, data_dir))


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2 percent of the paid claims in each plan and tier."""
    return audit_sample(read_claims(spark, data_dir))
