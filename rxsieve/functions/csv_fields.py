"""The claims CSV dialect: splitting lines into fields and casting fields to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from rxsieve.schema import CLAIM_COLUMNS, CLAIM_SCHEMA, TEXT_COLUMNS

HEADER = ",".join(CLAIM_COLUMNS)

# Fields are read as strings and cast later, so one malformed value does not drop the whole row.
FIELD_SCHEMA = ", ".join(f"{name} STRING" for name in CLAIM_COLUMNS)

# Quotes inside a quoted field are escaped by doubling; there is no other escape character.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A quoted or unquoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# The only formats accepted for each type. A cast alone would also accept " 7" or "1e3".
_TYPE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType: r"-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]{1,2})?",
}


def line_parse_error(line: Column) -> Column:
    """Return an error code if ``line`` cannot be split into claim fields, otherwise null."""
    claim_pattern = (
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CLAIM_COLUMNS) - 1}}}\z"
    )
    csv_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    error_code = F.when(line.rlike(csv_pattern), "WRONG_FIELD_COUNT").otherwise(
        "BROKEN_QUOTES"
    )
    return F.when(~line.rlike(claim_pattern), error_code)


def split_line(line: Column) -> Column:
    """Parse a well-formed line into a struct of unquoted string fields."""
    return F.from_csv(line, FIELD_SCHEMA, {**QUOTE_OPTIONS, "lineSep": "\n"})


def cast_field(text: Column, column: str) -> Column:
    """Cast ``text`` to the claim ``column``'s type; null if empty, malformed or out of range."""
    if column in TEXT_COLUMNS:
        return F.nullif(text, F.lit(""))
    data_type = CLAIM_SCHEMA[column].dataType
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
