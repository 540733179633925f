"""Reference SQL statements for validating query results on another engine.

Each package keeps the statements for its queries in its ``sql`` folder, in DuckDB's dialect. They
favour readability over speed. A ``${name}`` placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match.group(1)), sql)
