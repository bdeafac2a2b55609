"""Reference implementations of each job in DuckDB SQL over the landing tables.

The queries live in `sql/` folders next to the jobs, one file per result. They share no logic with
the Spark code and favour readability over speed; the tests compare the two. A query may select
from any other query by name, and may use the macros below to read JSON.
"""

import re
from functools import cache
from pathlib import Path

_INTEGER_PATTERN = "'-?[0-9]{{1,18}}'"

# `@text(record.title)` reads the key `title` of the JSON value `record`, and so on.
# `@json(body)` and `@number(code)` take a text column.
_SQL_MACROS = {
    "json": r"""CASE WHEN json_valid({value}) AND NOT regexp_matches(
        regexp_replace({value}, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
        THEN {value}::JSON END""",
    "text": """CASE WHEN json_type({value}, {path}) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN json_extract_string({value}, {path}) END""",
    "integer": f"""CASE WHEN json_type({{value}}, {{path}}) IN ('BIGINT', 'UBIGINT')
        OR regexp_full_match(json_extract_string({{value}}, {{path}}), {_INTEGER_PATTERN})
        THEN try_cast(json_extract_string({{value}}, {{path}}) AS BIGINT) END""",
    "array": """CASE WHEN json_type({value}, {path}) = 'ARRAY'
        THEN json_extract(json_extract({value}, {path}), '$[*]') END""",
    "number": f"CASE WHEN regexp_full_match({{value}}, {_INTEGER_PATTERN}) THEN {{value}}::BIGINT END",
}


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_query(name: str) -> str:
    """Return executable SQL for the named reference query."""
    return render_query(definitions()[name])


def render_query(query: str) -> str:
    """Make a query executable by prepending its dependencies as CTEs and expanding macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions() and name not in dependencies:
                collect_dependencies(definitions()[name])
                dependencies[name] = definitions()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": query}.items()
    )
    return re.sub(
        r"@(\w+)\((\w+)([\w.]*)\)", _expand_macro, f"WITH {ctes}\nSELECT * FROM result"
    )


def _expand_macro(shorthand: re.Match) -> str:
    macro_name, value, key_path = shorthand.groups()
    return (
        "(" + _SQL_MACROS[macro_name].format(value=value, path=f"'${key_path}'") + ")"
    )
