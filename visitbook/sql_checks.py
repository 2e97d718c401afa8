"""DuckDB reference queries for testing the jobs against a second engine.

Each ``<name>.sql`` file sits next to the job's code and implements the same logic, favoring simplicity over scale.
It may reference the study's tables and other ``.sql`` files by name, and may use the macros below.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent

_TRIM_TEMPLATE = r"trim(#, E' \t\r\n')"
# ``after`` extracts the text after the first underscore, ``even`` rounds half to even, and ``shown`` selects all
# columns except those listed, replacing a tier's hidden fields and empty strings with NULL.
_MACROS = {
    "trim": _TRIM_TEMPLATE,
    "tidy": f"nullif({_TRIM_TEMPLATE}, '')",
    "blank": f"(coalesce({_TRIM_TEMPLATE}, '') = '')",
    "number": rf"try_cast(regexp_extract({_TRIM_TEMPLATE}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)",
    "date": rf"try_cast(regexp_extract(regexp_replace({_TRIM_TEMPLATE}, '^(2929|0000)', ''), '^\d{{4}}-\d\d-\d\d$') AS DATE)",
    "after": "CASE WHEN contains(#, '_') THEN substr(#, strpos(#, '_') + 1) END",
    "even": "CASE WHEN abs(# - trunc(#)) = 0.5 THEN 2 * round((#) / 2) ELSE round(#) END",
    "shown": (
        "if(list_contains(hidden, split_part(alias(COLUMNS(* EXCLUDE (#))), '___', 1)), NULL, "
        "nullif(COLUMNS(* EXCLUDE (#)), ''))"
    ),
}
_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlChecks:
    """The ``.sql`` files found recursively in the given directories, indexed by name."""

    def __init__(self, *folders: Path):
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a standalone query over the study's tables, with dependencies inlined as CTEs and macros expanded."""
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{self._texts[cte]})" for cte in self._steps(name)
        )
        expanded = _MACRO_PATTERN.sub(
            lambda match: _MACROS[match[1]].replace("#", match[2]), ctes
        )
        return f"WITH {expanded}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        dependencies = [
            table
            for table in _TABLE_REFERENCE_PATTERN.findall(self._texts[name])
            if table in self
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte
                        for dependency in dependencies
                        for cte in self._steps(dependency)
                    ),
                    name,
                ]
            )
        )
