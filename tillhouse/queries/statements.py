"""Reference SQL that defines the expected results of the predefined queries without Spark.

The statements are written for DuckDB and run against views named after the tables. An
``-- include NAME`` line expands to the common table expressions in ``sql/shared/NAME.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statements(package: str = __package__) -> dict[str, str]:
    """Load the statements in a package's ``sql`` directory, keyed by query name."""
    shared_dir = files(__package__) / "sql" / "shared"

    def expand_includes(sql: str) -> str:
        return re.sub(
            r"-- include (\w+)",
            lambda match: expand_includes((shared_dir / f"{match[1]}.sql").read_text()),
            sql,
        )

    sql_files = (
        file
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): expand_includes(file.read_text())
        for file in sql_files
    }
