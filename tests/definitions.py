"""Reference SQL definitions of the jobs, used to validate their output with DuckDB on sample data.

Each definition is a ``sql/<name>.sql`` file next to the code it describes. It may select from other
definitions by name; ``FROM fact{raw: older}`` means ``fact`` with ``older`` substituted for ``raw``.
"""

from __future__ import annotations

import re
from pathlib import Path

import ledgerhouse

_TABLE_REFERENCE_PATTERN = re.compile(
    r"(?P<keyword>\b(?:FROM|JOIN)\s+)(?P<name>\w+)(?P<swaps>\{[^}]*\})?"
)
_SUBSTITUTION_PATTERN = re.compile(r"(\w+):\s*(\w+)")

# DuckDB has no built-in title-case function, so calls are expanded inline.
_TITLE_CASE_CALL = re.compile(r"title_case\((\w+)\)")
_TITLE_CASE_SQL = r"array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(trim(lower(\1), ' '), ' ')], ' ')"


class Definitions:
    """Registry of SQL definitions loaded from the library and any extra directories."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(ledgerhouse.__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text()
            for root in search_dirs
            for file in root.glob("**/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Compile the named definition into a self-contained query over the input tables."""
        ctes: dict[str, str] = {}
        final_cte = self._add_step(name, {}, ctes)
        with_clause = ",\n".join(f"{alias} AS (\n{sql})" for sql, alias in ctes.items())
        return _TITLE_CASE_CALL.sub(
            _TITLE_CASE_SQL, f"WITH {with_clause}\nSELECT * FROM {final_cte}"
        )

    def _add_step(
        self, name: str, substitutions: dict[str, str], ctes: dict[str, str]
    ) -> str:
        """Add a definition to ``ctes`` after its dependencies and return its CTE alias."""
        if name in substitutions or name not in self:
            return substitutions.get(name, name)

        def resolve_reference(match: re.Match) -> str:
            overrides = {
                old: self._add_step(new, substitutions, ctes)
                for old, new in _SUBSTITUTION_PATTERN.findall(match["swaps"] or "")
            }
            return match["keyword"] + self._add_step(
                match["name"], substitutions | overrides, ctes
            )

        sql = _TABLE_REFERENCE_PATTERN.sub(resolve_reference, self._texts[name])
        return ctes.setdefault(sql, f"{name}_{len(ctes)}")
