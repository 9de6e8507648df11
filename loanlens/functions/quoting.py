"""SQL quoting and escaping for identifiers and literals that come from data."""

import json
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _,./()-]*")


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_column_names(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | float | bool | None) -> str:
    """Build a SQL literal. Text with special characters is hex-encoded to bypass escaping and variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    return str(value)


def constant(numbers: list, data_type: str) -> str:
    """Encode nested numeric lists and records as one typed constant, which Spark parses once regardless of size."""
    return f"from_json('{json.dumps(numbers, separators=(',', ':'))}', '{data_type}')"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array from the expressions, casting each to ``element_type``."""
    elements = ", ".join(f"CAST({sql} AS {element_type})" for sql in expressions)
    return (
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type} >)"
    )
