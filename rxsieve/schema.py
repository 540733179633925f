"""The claim schema and the allowed values of its coded columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(20, 2)

# No column is guaranteed to be non-null or unique. Codes are strings to preserve leading zeros.
CLAIM_SCHEMA = StructType(
    [
        StructField("claim_id", StringType()),
        StructField("member_id", StringType()),
        StructField("member_dob", DateType()),
        StructField("member_state", StringType()),
        StructField("plan_type", StringType()),
        StructField("drug_name", StringType()),
        StructField("ndc_code", StringType()),
        StructField("drug_tier", StringType()),
        StructField("days_supply", IntegerType()),
        StructField("quantity_dispensed", IntegerType()),
        StructField("prescriber_npi", StringType()),
        StructField("pharmacy_id", StringType()),
        StructField("dispensing_date", DateType()),
        StructField("claim_submission_date", DateType()),
        StructField("paid_amount", AMOUNT_TYPE),
        StructField("copay_amount", AMOUNT_TYPE),
        StructField("plan_paid_amount", AMOUNT_TYPE),
        StructField("formulary_status", StringType()),
        StructField("prior_auth_flag", StringType()),
        StructField("claim_status", StringType()),
        StructField("rejection_code", StringType()),
        StructField("data_quality_flag", StringType()),
    ]
)
CLAIM_COLUMNS = tuple(CLAIM_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in CLAIM_SCHEMA if field.dataType == StringType()
)
DATE_COLUMNS = tuple(
    field.name for field in CLAIM_SCHEMA if field.dataType == DateType()
)
AMOUNT_COLUMNS = tuple(
    field.name for field in CLAIM_SCHEMA if field.dataType == AMOUNT_TYPE
)
TYPED_COLUMNS = tuple(name for name in CLAIM_COLUMNS if name not in TEXT_COLUMNS)

MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("message_type", StringType()),
        StructField("sent_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("prior_claim_id", StringType()),
        *CLAIM_SCHEMA,
    ]
)

# A fill is one drug dispensed to one member on one day. It should be billed once.
FILL_KEY = ("member_id", "ndc_code", "dispensing_date")

# A therapy is one member's use of one drug over time.
THERAPY_KEY = ("member_id", "ndc_code")

# Placeholder IDs used for members who could not be matched.
PLACEHOLDER_MEMBERS = ("M000000000",)

NDC_DIGITS = 11
NPI_DIGITS = 10

# Allowed values for the coded claim columns, each listed in business order.
PLAN_TYPES = ("Commercial", "Medicare Part D", "Medicaid")
DRUG_TIERS = ("Tier 1", "Tier 2", "Tier 3", "Tier 4", "Specialty")
HIGH_TIERS = ("Tier 4", "Specialty")
FORMULARY_STATUSES = ("On-Formulary", "Off-Formulary")
PRIOR_AUTH_FLAGS = ("Y", "N")
CLAIM_STATUSES = ("Paid", "Rejected", "Reversed")
REJECTION_CODES = (
    "NDC_NOT_COVERED",
    "PA_REQUIRED",
    "REFILL_TOO_SOON",
    "MEMBER_NOT_ELIGIBLE",
    "QTY_LIMIT_EXCEEDED",
    "DUPLICATE_CLAIM",
)

# The quality labels that a source may put in data_quality_flag.
CLEAN = "CLEAN"
DEFECTS = (
    "INVALID_NDC",
    "MISSING_NPI",
    "DATE_MISMATCH",
    "COPAY_EXCEEDS_PAID",
    "FORMULARY_CONFLICT",
)
LABELS = (CLEAN, *DEFECTS)

CODE_LISTS = {
    "plan_type": PLAN_TYPES,
    "drug_tier": DRUG_TIERS,
    "formulary_status": FORMULARY_STATUSES,
    "prior_auth_flag": PRIOR_AUTH_FLAGS,
    "claim_status": CLAIM_STATUSES,
    "rejection_code": REJECTION_CODES,
    "data_quality_flag": LABELS,
}

# The message types that create a new version of a claim.
VERSION_TYPES = ("SUBMIT", "CORRECT", "REVERSE", "VOID")


def require_columns(df: DataFrame, columns: Iterable[str] = CLAIM_COLUMNS) -> DataFrame:
    """Select ``columns`` in order, or raise ``ValueError`` listing all missing columns."""
    required = list(columns)
    available = set(df.columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")
    return df.select(*required)
