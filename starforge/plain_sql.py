"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

Each `sql/<name>.sql` next to a query's code is one SELECT, written for clarity rather than scale,
and the tests compare the query's results against it. A file may select from other files by name,
and may use the three string macros below.
"""

import re
from functools import cache
from pathlib import Path

_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"

# Expansion order matters: `recase` and `label` both use `tidy`.
_MACROS = {
    r"\brecase\(([\w.]+)\)": rf"""CASE
        WHEN tidy($1) = upper(tidy($1)) AND length(tidy($1)) <= 3 THEN tidy($1)
        WHEN tidy($1) NOT IN (upper(tidy($1)), lower(tidy($1))) THEN tidy($1)
        ELSE array_to_string([
            upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(tidy($1), '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')
        ], '') END""",
    r"\blabel\(([\w.]+), (\[.*?\]|\w+)\)": "[m FOR m IN $2 IF lower(m) = lower(tidy($1))][1]",
    r"\btidy\(([\w.]+)\)": (
        r"trim(regexp_replace(coalesce($1, ''), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ')"
    ),
}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SELECT that includes its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return _expand_macros(f"WITH {definitions}\nSELECT * FROM {name}")


def _expand_macros(sql: str) -> str:
    for pattern, expansion in _MACROS.items():
        sql = re.sub(pattern, expansion.replace("\\", r"\\").replace("$", "\\"), sql)
    return sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
