"""DuckDB SQL stating what each batch query returns, for tests.

Each `sql/<query>.sql` file computes a query's result the straightforward
way over views named after the tables (`price_bars`, `bar_messages`,
`history_lines`).  The Spark jobs are compared against them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tickstats.plans") / "sql"
    if not folder.is_dir():
        return {}
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
