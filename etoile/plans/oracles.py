"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<report>.sql`` file computes one report directly from the source
tables, registered as views under their own names; the tests compare the
Spark report with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {
    path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))
}
