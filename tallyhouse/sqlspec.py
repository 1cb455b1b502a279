"""Independent DuckDB SQL specs that define each job's expected results for testing.

Each ``sql/<name>.sql`` file next to a job contains a single query over the source tables. It may
reference other specs by name and apply the parser macros below to a column.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from tallyhouse.functions.text import MISSING_VALUES

_SPACE = r"[\x{9}-\x{D}\x{85}\p{Z}]"
_TEXT = f"CASE WHEN @ NOT IN {MISSING_VALUES} THEN @ END"
_TRIMMED = f"regexp_replace({_TEXT}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_IS_NUMBER = (
    rf"regexp_full_match({_TRIMMED}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9][0-9]?)?')"
    f" AND abs(try_cast({_TRIMMED} AS DOUBLE)) < 1e9"
)
_AS_DECIMAL = f"CASE WHEN {_IS_NUMBER} THEN try_cast({_TRIMMED} AS DECIMAL(38, 20)) END"
_IS_TIMESTAMP = (
    rf"regexp_full_match({_TRIMMED}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')"
    f" AND left({_TRIMMED}, 4) BETWEEN '1678' AND '2261'"
)
_PARSER_MACROS = {
    "as_text": _TEXT,
    "as_trimmed": _TRIMMED,
    "as_double": f"CASE WHEN {_IS_NUMBER} THEN try_cast({_TRIMMED} AS DOUBLE) END",
    "as_amount": f"round({_AS_DECIMAL}, 2)::DECIMAL(18, 2)",
    "as_whole_number": f"trunc({_AS_DECIMAL})::INTEGER",
    "as_time": f"CASE WHEN {_IS_TIMESTAMP} THEN try_cast({_TRIMMED} AS TIMESTAMP) END",
}


def list_spec_names() -> list[str]:
    """Return the names of all SQL specs."""
    return sorted(_files())


def expected_sql(name: str) -> str:
    """Return the named spec as a single statement that depends only on the source tables."""
    return expand_query(_files()[name].read_text(encoding="utf-8"))


def expand_query(query: str) -> str:
    """Prepend the specs that ``query`` depends on as CTEs, and expand the parser macros."""
    spec_queries = {}
    dependencies = {}
    pending = _find_dependencies(query)
    while pending:
        name = pending.pop()
        spec_queries[name] = _files()[name].read_text(encoding="utf-8")
        dependencies[name] = _find_dependencies(spec_queries[name])
        pending += dependencies[name]
    ctes = [
        f"{name} AS (\n{spec_queries[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
    return re.sub(
        rf"\b({'|'.join(_PARSER_MACROS)})\(([\w.]+)\)",
        lambda match: f"({_PARSER_MACROS[match[1]].replace('@', match[2])})",
        statement,
    )


def _find_dependencies(query: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in _files()
    ]


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
