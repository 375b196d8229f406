"""Reference SQL for DuckDB, one ``.sql`` file beside the code of each query.

Each file states a query's result over the stored tables registered as views
under their table names (``requests``, ``wire_records``, ``dictionary_entries``,
``metric_samples``, ``packets``). Tests run the files in DuckDB and compare
them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {name: path.read_text() for name, path in sql_files().items()}
