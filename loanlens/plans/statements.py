"""Reference DuckDB queries for the jobs' results, written independently of the Spark code to test it."""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

INPUT_WITHOUT_NAN = """
SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN NULL ELSE COLUMNS(*) END
FROM {table}
"""


def load_sql(name: str) -> str:
    """Load and expand ``<name>.sql``. The query expects views named after the input tables."""
    return expand_sql(SQL_FILES[name].read_text())


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` with the SQL file of that name, falling back to that input table with NaN as null."""
    template = Template(sql)
    subqueries = {
        name: f"({load_sql(name) if name in SQL_FILES else INPUT_WITHOUT_NAN.format(table=name)})"
        for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
