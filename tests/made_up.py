"""Synthetic test data. All members, prescribers, drugs and claims are fictitious."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rxsieve import schema
from rxsieve.functions.csv_fields import HEADER

_TEXT = pa.string()
_DAY = pa.date32()
_AMOUNT = pa.decimal128(10, 2)
SCHEMAS = {
    "claims": to_arrow_schema(schema.CLAIM_SCHEMA),
    "claim_messages": to_arrow_schema(schema.MESSAGE_SCHEMA),
    "claim_file_lines": pa.schema(
        {"file_name": _TEXT, "line_no": pa.int64(), "line_text": _TEXT}
    ),
    "drug_catalog": pa.schema(
        dict(
            ndc_code=_TEXT,
            drug_name=_TEXT,
            drug_tier=_TEXT,
            low_cost=_AMOUNT,
            high_cost=_AMOUNT,
        )
    ),
    "prior_auths": pa.schema(
        dict(auth_id=pa.int64(), member_id=_TEXT, ndc_code=_TEXT, decision=_TEXT)
        | dict(valid_from=_DAY, valid_to=_DAY)
    ),
    "member_coverage": pa.schema(
        dict(member_id=_TEXT, plan_type=_TEXT, covered_from=_DAY, covered_to=_DAY)
    ),
}

BASE_DATE = date(2025, 1, 10)
BASE_TIMESTAMP = datetime(2026, 1, 5, 12, tzinfo=UTC)

_VALID_CLAIM = {
    "claim_id": "C1",
    "member_id": "M1",
    "member_dob": date(1970, 1, 1),
    "member_state": "CA",
    "plan_type": "Commercial",
    "drug_name": "Alpha",
    "ndc_code": "00000000011",
    "drug_tier": "Tier 1",
    "days_supply": 30,
    "quantity_dispensed": 30,
    "prescriber_npi": "0000000001",
    "pharmacy_id": "PH1",
    "dispensing_date": BASE_DATE,
    "claim_submission_date": BASE_DATE,
    "paid_amount": "10.00",
    "copay_amount": "2.00",
    "plan_paid_amount": "8.00",
    "formulary_status": "On-Formulary",
    "prior_auth_flag": "N",
    "claim_status": "Paid",
    "rejection_code": None,
    "data_quality_flag": "CLEAN",
}


def day(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def claim(**changes) -> dict:
    """Build a claim from valid defaults, overridden by ``changes``. Amounts may be strings."""
    row = _VALID_CLAIM | changes
    for name in schema.AMOUNT_COLUMNS:
        row[name] = (
            None if row[name] is None else Decimal(row[name]).quantize(Decimal("0.01"))
        )
    return row


def message(
    message_id: int, message_type: str = "SUBMIT", minute: float = 0, **changes
) -> dict:
    """Build a claim message sent and received ``minute`` minutes after ``BASE_TIMESTAMP``."""
    sent_at = BASE_TIMESTAMP + timedelta(minutes=minute)
    envelope = dict(
        message_id=message_id, message_type=message_type, prior_claim_id=None
    )
    return claim(**envelope | dict(sent_at=sent_at, received_at=sent_at) | changes)


def csv_line(**fields) -> str:
    """Format a valid claim as a CSV line, with the overrides in ``fields`` left unescaped."""
    return ",".join(str(value or "") for value in (_VALID_CLAIM | fields).values())


def file_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def create_df(spark, rows: list[dict], table: str = "claims"):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def write_rows(path: Path, rows: list[dict], table: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], num_parts: int = 3
) -> str:
    """Write each table as ``num_parts`` Parquet files. Omitted tables are written empty."""
    for table in SCHEMAS:
        for part in range(num_parts):
            rows = tables.get(table, [])[part::num_parts]
            write_rows(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet", rows, table
            )
    return str(data_dir)


_CODES = ["00000000011", "00000000012", "00000000122", "12345678901", "00000000000"]
_BAD_CODES = [
    "0000000011",
    "00000-0000-12",
    "0000000001x",
    "00000000011 ",
    "00000000011\n",
    "",
]
_NAMES = [
    "Alpha",
    "Beta",
    " ALPHA ",
    'Gamma, 5/8"',
    "Délta\\",
    "DÉLTA\\",
    "two\nlines",
    " ",
    "",
]
_UNPARSEABLE_VALUES = [
    "2025-02-30",
    "2025-1-5",
    "0000-01-01",
    " 7",
    "+7",
    "1e3",
    "1.",
    "1.234",
    "$5",
]
# The last two sort differently by code point than in UTF-16.
_STATES = ["CA", "TX", "ca", "\N{GRINNING FACE}", "\N{HALFWIDTH WHITE CIRCLE}"]
_MEMBERS = ["M1"] * 10 + [f"M{number}" for number in range(2, 20)] + ["m1", ""]


class _DirtyDataGenerator(random.Random):
    """Sample low-cardinality values to produce frequent nulls, ties, near matches and hot keys."""

    def pick(self, *choices):
        return None if self.random() < 0.07 else self.choice(choices)

    def coded(self, values):
        return self.pick(*values * 5, values[0].lower(), values[0] + " ", "")

    def day(self):
        return self.pick(
            *map(day, [-400, -41, -10, 0, 0, 1, 3, 4, 8, 14, 15, 21, 22, 27, 28, 355])
        )

    def amount(self):
        return self.pick("0", "-5", "0.01", "2", "8", "10", "10", "33.33", "9999.99")

    def claim(self) -> dict:
        return claim(
            claim_id=self.pick(*[f"C{self.randrange(400)}"] * 6, "C7", ""),
            member_id=self.pick(*_MEMBERS),
            member_dob=self.pick(date(1900, 1, 1), date(1970, 1, 1), date(2049, 2, 28)),
            member_state=self.pick(*_STATES),
            plan_type=self.coded(schema.PLAN_TYPES),
            drug_name=self.pick(*_NAMES),
            ndc_code=self.pick(*_CODES * 3, *[_CODES[0]] * 9, *_BAD_CODES, "０" * 11),
            drug_tier=self.coded(schema.DRUG_TIERS),
            days_supply=self.pick(-30, 0, 4, 28, 30, 999),
            quantity_dispensed=self.pick(-1, 9, 30, 180),
            prescriber_npi=self.pick(
                "0000000001", "0000000002", "0000000003", "12", "", " ", "\t"
            ),
            pharmacy_id=self.pick("PH1", "PH1", "PH2", "PH3", "ph1", ""),
            dispensing_date=self.day(),
            claim_submission_date=self.day(),
            **{name: self.amount() for name in schema.AMOUNT_COLUMNS},
            formulary_status=self.coded(schema.FORMULARY_STATUSES),
            prior_auth_flag=self.coded(schema.PRIOR_AUTH_FLAGS),
            claim_status=self.coded(("Paid", *schema.CLAIM_STATUSES)),
            rejection_code=self.pick(None, None, "", "PA_REQUIRED", "REFILL_TOO_SOON"),
            data_quality_flag=self.coded((schema.CLEAN,) * 7 + schema.DEFECTS),
        )

    def message(self, message_id: int) -> dict:
        minute = self.choice(
            [0, 30, 60, 60 + 1 / 120, 100, 168 * 60]
        ) + 30 * self.randrange(40)
        payload = self.claim() | {
            "claim_id": self.pick(*[f"C{self.randrange(120)}"] * 4, "C7"),
            "prior_claim_id": self.pick(None, "C7", *[f"C{self.randrange(130)}"] * 4),
        }
        message_type = self.choice(["SUBMIT"] * 4 + [*schema.VERSION_TYPES, "submit"])
        row = message(message_id, message_type, minute)
        delay = timedelta(seconds=self.choice([-5, 1, 3600, 3601, 800_000]))
        return row | payload | {"received_at": row["sent_at"] + delay}

    def line(self) -> str:
        fields = []
        for name, value in self.claim().items():
            text = "" if value is None else str(value).replace("\n", "\r")
            if name in schema.TYPED_COLUMNS and self.random() < 0.2:
                text = self.choice(
                    [
                        *_UNPARSEABLE_VALUES,
                        "-0",
                        "007",
                        "12.5",
                        "2147483648",
                        "100000000",
                    ]
                )
            needs_quotes = "," in text or self.random() < 0.1
            fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
        full_line = ",".join(fields)
        truncated_line = full_line[: self.randrange(len(full_line))]
        malformed_lines = [
            truncated_line,
            full_line + ",",
            '"x"y' + full_line,
            "",
            " ",
            HEADER,
        ]
        return self.choice(malformed_lines) if self.random() < 0.2 else full_line


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate dirty data for all six tables while conforming to their schemas."""
    rng = _DirtyDataGenerator(seed)
    claims = [rng.claim() for _ in range(700)]
    claims += (
        rng.choices(claims, k=60) + [claim(formulary_status="Off-Formulary")] * 200
    )
    claims += [dict.fromkeys(schema.CLAIM_COLUMNS)] * 30
    messages = [
        rng.message(message_id) for message_id in rng.sample(range(10_000), 600)
    ]
    messages += rng.choices(messages, k=60)

    body = [rng.line() for _ in range(40)]
    files = {
        "a.csv": [HEADER, *body],
        "b again.csv": [HEADER, *body],
        "c+reordered 100%.csv": [HEADER, *reversed(body)],
        "d [long].csv": [HEADER, *(rng.line() for _ in range(200))],
        "e_header_only.csv": [HEADER],
        "f_no_header.csv": [csv_line(), *body],
        "g_late_header.csv": ["", HEADER, *body],
        "h_marked.csv": ["\N{BYTE ORDER MARK}" + HEADER, *body],
        "z/ünï=côde.csv": [HEADER, *body],
    }
    catalog = [
        dict(ndc_code=code, drug_name=name, drug_tier="Tier 1")
        | dict(low_cost=Decimal(2), high_cost=Decimal(10))
        for code, name in zip(_CODES, ["Alpha", "alpha", "Alpha ", "Délta\\"])
    ]
    auths = [
        dict(auth_id=auth_id, member_id=rng.pick(*_MEMBERS), ndc_code=rng.pick(*_CODES))
        | dict(decision=rng.coded(("Approved", "Denied")))
        | dict(valid_from=rng.day(), valid_to=rng.day())
        for auth_id in rng.sample(range(1000), 400)
    ]
    coverage = [
        dict(
            member_id=rng.pick(*_MEMBERS[6:-5]), plan_type=rng.coded(schema.PLAN_TYPES)
        )
        | dict(covered_from=rng.day(), covered_to=rng.day())
        for _ in range(90)
    ]
    lines = (
        file_lines(files)
        + file_lines({"i_first_line_lost.csv": [HEADER, HEADER, *body]})[1:]
    )
    tables = dict(zip(SCHEMAS, [claims, messages, lines, catalog, auths, coverage]))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
