"""Reference SQL, in the DuckDB dialect, that defines the expected result of each query.

A statement can select from another by its file name, after declaring the dependency with `-- uses: first, second`.
An aliased entry such as `first AS playback_events` shadows that input table for the statements that follow it.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for path in sorted(folder.rglob("*.sql"))
    }

    def resolve_dependencies(entry: str) -> list[str]:
        uses_match = re.search(
            r"^-- uses: (.*)$", sql_by_name[entry.split()[0]], re.MULTILINE
        )
        direct_deps = uses_match[1].split(", ") if uses_match else []
        return list(
            dict.fromkeys(
                dep
                for direct in direct_deps
                for dep in (*resolve_dependencies(direct), direct)
            )
        )

    def build_query(name: str) -> str:
        entries = [entry.split() for entry in (*resolve_dependencies(name), name)]
        ctes = ",\n".join(
            f"{tokens[-1]} AS MATERIALIZED (\n{sql_by_name[tokens[0]]})"
            for tokens in entries
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
