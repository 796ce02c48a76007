"""Reference SQL for queries whose result can be stated directly over the landed tables.

Each ``sql/<query>.sql`` file is DuckDB SQL over the landed tables
registered as views under their own names (``listing_pages``,
``event_cards``, ``race_results``, ``wh_state`` ...). It restates what a
query returns straight from the source columns, set-based and without the
Spark code path, so the two can be compared.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
