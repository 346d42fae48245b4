"""Independent reference implementations of the named queries in DuckDB SQL.

The statements live in the ``sql`` folders next to the queries and read the input tables as views.
Spark never runs them; the tests run them and compare the results with Spark's.
"""

from importlib.resources import files
from string import Template

_SQL_PACKAGES = ("housebook.plans", "housebook.streaming")
_CTE_FILES = ("csv_records", "register_stages")

# Maps each raw source to the suffix of its CTE names: `clean`, `clean_exports` and so on.
_TABLE_SUFFIXES = {
    "houses_raw": "",
    "house_exports": "_exports",
    "house_changes": "_changes",
    "file_houses": "_files",
}

# Regexes for the accepted numeric formats, quoted as SQL string literals.
_PATTERNS = {
    "plain": r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'",
    "floating": r"'(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan'",
}


def _load_sql_statements() -> dict[str, str]:
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for sql_file in files(package).joinpath("sql").iterdir()
    }


def list_specified_queries() -> list[str]:
    """Return the names of the queries that have a SQL specification."""
    return sorted(set(_load_sql_statements()) - set(_CTE_FILES))


def with_ctes(query: str) -> str:
    """Wrap a query with the shared CTE definitions, such as ``clean`` and ``published``."""
    csv_records, register_stages = (_load_sql_statements()[name] for name in _CTE_FILES)
    stage_ctes = (
        Template(register_stages).safe_substitute(
            _PATTERNS, source=source, suffix=suffix
        )
        for source, suffix in _TABLE_SUFFIXES.items()
    )
    return f"WITH {', '.join([csv_records, *stage_ctes])} SELECT * FROM (\n{query})"


def get_specification_sql(name: str) -> str:
    """Return the SQL specification for a named query, including the shared CTEs."""
    return with_ctes(_load_sql_statements()[name])
